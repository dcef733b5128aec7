"""Line text and positional fields.

Landed files are comma separated with no quoting: a field is whatever lies
between two commas, spaces and quote characters included.  Splitting keeps
empty trailing fields, and reading past the last field gives NULL instead of an
error, so short lines can be detected rather than crash a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = ","


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return (files with CRLF ends)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(text: Column) -> Column:
    """All comma-separated fields of ``text`` as an array, empty ones kept."""
    return F.split(text, FIELD_SEPARATOR, -1)


def field_count(text: Column) -> Column:
    """Number of fields: commas plus one."""
    return F.size(split_fields(text)).cast("int")


def field(text: Column, index: int) -> Column:
    """Field ``index`` (from 0) of ``text``; NULL when the line is shorter."""
    return F.get(split_fields(text), index)


def named_fields(text: Column, names: list[str]) -> list[Column]:
    """One column per name, bound to the field at the same position."""
    parts = split_fields(text)
    return [F.get(parts, i).alias(name) for i, name in enumerate(names)]
