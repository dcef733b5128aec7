"""The export's e-mail grammar.

An address is ``local@domain``.  Each side is one or more runs of ASCII word
characters (letters, digits, underscore) joined by single dots or hyphens, and
the domain must end in a dot followed by two or three word characters.  This
deliberately rejects '+' tags, longer top-level domains, spaces, doubled or
edge dots, a second '@' and non-ASCII letters: those addresses are quarantined.

The pattern uses possessive quantifiers and a look-behind for the final label
instead of the textbook nested optional groups.  Both accept the same strings,
but the possessive form cannot backtrack exponentially, so an address of tens of
thousands of characters is decided in linear time instead of overflowing the
regex engine's stack inside an executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex, anchored at both ends; \w is ASCII-only in Java by default.
EMAIL_PATTERN = r"\A\w++(?:[.-]\w++)*+@\w++(?:[.-]\w++)*+(?<=\.\w{2,3})\z"

# The same grammar as a plain full-match expression, for engines with RE2-style
# (linear-time) matching, such as the SQL test oracles.
EMAIL_PATTERN_FULL_MATCH = r"[A-Za-z0-9_]+([.-][A-Za-z0-9_]+)*@[A-Za-z0-9_]+([.-][A-Za-z0-9_]+)*\.[A-Za-z0-9_]{2,3}"


def is_email(value: Column, pattern: str = EMAIL_PATTERN) -> Column:
    """True when ``value`` wholly matches the grammar; false for NULL."""
    return F.coalesce(value.rlike(pattern), F.lit(False))


def email_domain(value: Column) -> Column:
    """The part after '@', lower-cased (valid addresses are ASCII)."""
    return F.lower(F.substring_index(value, "@", -1))
