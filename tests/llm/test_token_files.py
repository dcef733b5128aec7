import os
import zlib

import numpy as np
import pytest

from contactflow.llm import token_files
from contactflow.llm.token_files import ids_crc32, read_tokens, vocabulary_path, write_tokens

TEXTS = [None, "", "Hello, WORLD!", "it's the dogs' <|endoftext|> day<|endoftext|>. <|ENDOFTEXT|>", "İstanbul ΣΑΣ x́y é ≠ a≠", "a.b...c ,d 12th Ⅷ",
         "non breaking\x1cline\x85next　wide\r\n\ttab", "東京 🙂🙂 ไทย", "long words, " * 3_000, "a" * 5_000, "Hello, WORLD!", "nul\0 byte", "ends with spaces   \n"]


@pytest.fixture(params=[token_files.STRETCH, 7])
def stretch(request, monkeypatch):
    monkeypatch.setattr(token_files, "STRETCH", request.param)


def test_files_return_the_ids_of_the_tokenizer_in_order(documents, spark, workdir, stretch):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path())
    rows = [(i, t) for i, t in enumerate(TEXTS)][::-1]
    path = os.path.join(workdir, "tokens")
    write_tokens(documents(rows).repartition(3), vocabulary_path(), path)
    start, found = 0, read_tokens(spark, path).withColumn("crc", ids_crc32("ids")).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == list(range(len(TEXTS)))
    for row, text in zip(found, TEXTS, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids, row.crc) == (start, len(ids), ids.tolist(), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_stripes_are_read_by_several_tasks_and_documents_found_by_the_index(documents, spark, workdir):
    pytest.importorskip("tokenizers")
    path = os.path.join(workdir, "tokens")
    noise = np.random.default_rng(1).integers(97, 123, (3_000, 400), np.uint8)
    docs = documents([(i, bytes(x).decode()) for i, x in enumerate(noise)]).coalesce(1)
    write_tokens(docs, vocabulary_path(), path, {"orc.stripe.size": "100000", "orc.row.index.stride": "1000"})
    one = read_tokens(spark, path).where("doc_id = 1234")
    assert "EqualTo(doc_id,1234)" in one._jdf.queryExecution().toString()
    assert one.count() == 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        assert spark.read.orc(path).rdd.getNumPartitions() > len([f for f in os.listdir(path) if f.endswith(".orc")])
        assert read_tokens(spark, path).selectExpr("count(*)", "count(distinct start)").first() == (3_000, 3_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_repeated_rows_missing_ids_clashing_columns_and_an_empty_table(documents, spark, workdir):
    pytest.importorskip("tokenizers")
    docs = documents([(1, "same"), (1, "same"), (None, "no id")]).selectExpr("*", "7 as part", "8 as start", "'x' as ids")
    write_tokens(docs, vocabulary_path(), os.path.join(workdir, "a"))
    rows = read_tokens(spark, os.path.join(workdir, "a")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 1] and rows[1].ids == rows[2].ids and rows[2].start == rows[1].start + rows[1].n_tokens
    write_tokens(documents([]), vocabulary_path(), os.path.join(workdir, "b"))
    assert read_tokens(spark, os.path.join(workdir, "b")).count() == 0
