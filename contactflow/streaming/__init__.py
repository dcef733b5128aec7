"""Continuous versions of the export: Structured Streaming over landed lines.

Landed-line records arrive as files in a landing folder (Parquet, one row per
file line, the landing-table schema).  Each job reads the folder as a stream,
keeps its progress and operator state in a checkpoint folder on shared
storage, and can be stopped and restarted at any point without losing or
repeating a line.
"""
