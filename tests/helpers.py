"""Builders for small landing tables used by the tests."""

from __future__ import annotations

import datetime as dt

from contactflow.sources.landed import LANDED_SCHEMA

IDENTITY_HEADER = "id,first_name,last_name,email,engagement,attr1"
PROFILE_HEADER = "id,sex,tier,lastcontact,pets,attr1,attr2"
BASE_TIME = dt.datetime(2026, 3, 1, 12, 0, 0)


def landed(spark, files: dict[str, list[str]], landed_minutes: dict[str, int] | None = None,
           first_id: int = 1000, copies: dict[str, int] | None = None):
    """A landing table from ``{src_file: [lines]}`` (line 0 is the header)."""
    rows = []
    next_id = first_id
    for src, lines in files.items():
        when = BASE_TIME + dt.timedelta(minutes=(landed_minutes or {}).get(src, 0))
        for no, line in enumerate(lines):
            row = (next_id, src, no, when, line)
            rows.extend([row] * (copies or {}).get(src, 1))
            next_id += 1
    return spark.createDataFrame(rows, LANDED_SCHEMA)
