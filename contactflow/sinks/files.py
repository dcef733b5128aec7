"""File sinks.

All writers produce a folder of part files, one per task, so output scales with
the cluster; nothing is funnelled through a single writer.  The default save
mode refuses to write over an existing folder: a run writes into a folder of
its own, and a later run replaces an export by being published in its place.

CSV output keeps values byte-for-byte.  Spark's CSV writer would trim spaces
by default and, even when told not to, rewrites a CR inside a quoted cell as
the line separator.  ``write_csv`` therefore builds each CSV line with column
expressions -- a cell is quoted only when it holds a comma, quote, CR or LF,
inner quotes are doubled, an empty string or NULL is an empty cell, spaces
stay -- and writes the lines with the text writer.

A CSV folder holds a header-only first part (``part-00000``) followed by the
data parts, so concatenating the parts in name order yields one CSV file with
one header, also when there are no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def write_lines(df: DataFrame, path: str, column: str = "text", mode: str = "errorifexists") -> str:
    """One line per row, verbatim, no header.  An empty input still creates the folder."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)
    return path


def write_records(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """JSON Lines: one object per row, NULL fields omitted, non-ASCII written as UTF-8."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)
    return path


_NEEDS_QUOTES = '[",\r\n]'


def csv_cell(value: Column) -> Column:
    """One CSV cell: quoted (inner quotes doubled) only when it must be; NULL is empty."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def _plain_cell(name: str) -> str:
    if any(ch in name for ch in ',"\r\n'):
        return '"' + name.replace('"', '""') + '"'
    return name


def csv_line(cells: list[Column]) -> Column:
    # Cells are never NULL (NULL became an empty cell), so no field is skipped.
    return F.concat_ws(",", *cells)


def csv_header(columns: list[str]) -> str:
    return ",".join(_plain_cell(c) for c in columns)


def csv_lines(df: DataFrame, columns: list[str]) -> Column:
    """The CSV line of each row for ``columns``; nested cells become compact JSON text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = []
    for c in columns:
        value = F.col(c)
        if isinstance(types[c], (T.ArrayType, T.StructType, T.MapType)):
            value = F.to_json(value)
        cells.append(csv_cell(value))
    return csv_line(cells)


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, rename: dict[str, str] | None = None,
              mode: str = "errorifexists", line_sep: str = "\n") -> str:
    """CSV with a header in ``columns`` order (see the module notes on the layout)."""
    columns = columns or df.columns
    rename = rename or {}
    header = csv_header([rename.get(c, c) for c in columns])
    body = df.select(csv_lines(df, columns).alias("value"))
    header_only = df.sparkSession.range(0, 1, 1, 1).select(F.lit(header).alias("value"))
    header_only.unionByName(body).write.mode(mode).option("lineSep", line_sep).text(path)
    return path
