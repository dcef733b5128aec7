"""contactflow: a Spark-native customer-contact export.

The library turns landed identity and profile CSV lines into a contact export:
it validates e-mail addresses and quarantines bad lines, enriches each valid
identity line with the first profile that arrived for its id, optionally
encrypts e-mails into authenticated tokens, reshapes the result into flat or
nested contact records, and writes CSV and JSON Lines outputs.  Every step is a
DataFrame function built from Spark's own expressions, so Catalyst can prune,
push down and fuse the work and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
