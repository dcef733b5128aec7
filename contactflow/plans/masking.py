"""Landed files without personal data, to share for tests.

Every value is replaced, while everything the export decides on stays as it was: which lines are
valid, which ids match, how many lines each id has.  Replacements are keyed digests: the same secret
gives the same ones, and without it nobody can tell which value one stands for.
"""

from __future__ import annotations

import hashlib
import os
import re
import secrets
import uuid
from base64 import urlsafe_b64encode
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.crypto import drop_cipher_key, keyed_digest, with_cipher_key
from contactflow.functions.email import is_email
from contactflow.functions.text import FIELD_SEPARATOR, field, split_fields, strip_cr
from contactflow.session import scratch_dir, stored
from contactflow.sources.landed import EMAIL_INDEX, LANDED_COLUMNS, data_lines, once_per_line, read_identity_lines, read_profile_lines

IDENTITY, PROFILE = "identity", "profile"
# Profile fields that say nothing about who someone is: sex, tier, last contact and pets.
SHARED_FIELDS = {IDENTITY: [], PROFILE: [1, 2, 3, 4]}
# A domain reserved for examples; the e-mail grammar accepts it.
MASKED_DOMAIN = "@example.org"


def masked_lines(lines: DataFrame, kind: str, secret: str) -> DataFrame:
    """A landing table of ``kind`` with every non-empty field replaced, but for ``SHARED_FIELDS``.

    Equal ids have equal replacements in both kinds of lines, and so have equal e-mails.  An e-mail's
    replacement is valid if the e-mail was.  Other replacements are drawn for each line and field, so
    they don't even show which values are equal.  Headers, empty fields, the number of fields and
    line ends stay; a NULL line stays NULL.
    """
    spark = lines.sparkSession
    key_b64 = urlsafe_b64encode(hashlib.sha256(secret.encode()).digest()).decode()
    keys = spark.createDataFrame([(0, key_b64, None)], "key_id int, key_b64 string, retired_at timestamp")
    keyed, key = with_cipher_key(lines, keys)
    text = strip_cr(F.col("line"))
    email = field(text, EMAIL_INDEX)
    digests = F.struct(
        keyed_digest(F.concat(F.lit("id:"), field(text, 0)), key).alias("id"),
        keyed_digest(F.concat(F.lit("email:"), email), key).alias("email") if kind == IDENTITY else F.lit(None).alias("email"),
        is_email(email).alias("is_email"),
        keyed_digest(F.concat(F.lit(f"{kind}:"), F.coalesce(F.col("line_id").cast("string"), F.lit(""))), key).alias("line"))

    def masked(made, value, at):
        chosen = F.when((value == "") | at.isin(SHARED_FIELDS[kind]), value).when(at == 0, made["id"])
        if kind == IDENTITY:
            chosen = chosen.when(at == EMAIL_INDEX, F.concat(made["email"], F.when(made["is_email"], MASKED_DOMAIN).otherwise("")))
        return chosen.otherwise(F.concat(made["line"], F.lit("_"), at.cast("string")))

    # Inside the outer transform the digests are computed once a line, not once a field.
    joined = F.transform(F.array(digests), lambda made: F.array_join(
        F.transform(split_fields(text), lambda value, at: masked(made, value, at)), FIELD_SEPARATOR))
    ending = F.when(F.col("line").endswith("\r"), "\r").otherwise("")
    line = F.when(F.col("line_no") == 0, F.col("line")).otherwise(F.concat(F.get(joined, 0), ending))
    return drop_cipher_key(keyed.withColumn("line", line)).select(LANDED_COLUMNS)


def write_landed_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write a landing table as files at the relative paths in ``src_file``; returns ``src_file, lines``.

    Each file is written line by line by one task, from rows that Spark has sorted, so it may be
    larger than memory.  It appears under its name when it is complete.  ``out_dir`` is a path or URI
    that Arrow's file systems can open and all executors share.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(out_dir)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for name, own in groupby(rows, key=lambda row: row[0]):
            relative = re.sub(r"^\w+:/*|^/+", "", name)
            if ".." in relative.split("/"):
                raise ValueError(f"not a path below the landing folder: {name}")
            folder, base = os.path.split(os.path.join(root, relative))
            files.create_dir(folder, recursive=True)
            unfinished, count = os.path.join(folder, f".{base}.{uuid.uuid4().hex}"), 0
            with files.open_output_stream(unfinished) as out:
                for count, (_, line) in enumerate(own, 1):
                    out.write(((line or "") + "\n").encode())
            files.move(unfinished, os.path.join(folder, base))
            yield pa.RecordBatch.from_pydict({"src_file": [name], "lines": [count]})

    ordered = once_per_line(lines).repartition("src_file").sortWithinPartitions("src_file", "line_no", "line_id")
    return stored(ordered.select("src_file", "line").mapInArrow(write, "src_file string, lines bigint"), "written-files")


def mask_landed_files(spark: SparkSession, tables_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Landed lines with personal values replaced, also written as files; validity, matches and counts stay.

    Without ``secret`` one is drawn and forgotten, so nothing can be linked to the values later.  The
    files go to ``out_dir``, or else to a new folder below ``spark.checkpoint.dir``.
    """
    secret = secret or secrets.token_hex(32)
    masked = {IDENTITY: masked_lines(read_identity_lines(spark, tables_dir), IDENTITY, secret),
              PROFILE: masked_lines(read_profile_lines(spark, tables_dir), PROFILE, secret)}
    write_landed_files(masked[IDENTITY].unionByName(masked[PROFILE]), out_dir or scratch_dir(spark, "masked"))
    rows = [data_lines(lines).select(F.lit(kind).alias("source"), "line_id", "text") for kind, lines in masked.items()]
    return rows[0].unionByName(rows[1])
