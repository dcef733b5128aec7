"""Token ids of documents in ORC files, in order of document id.

Every file holds one range of ids.  Columns of integers are stored by ORC's run-length encoding,
in stripes that separate tasks can read; a row index and a Bloom filter on ``doc_id`` in every
stripe let a reader that wants some documents skip the others without decoding them.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.llm.common import read_table, running_total
from contactflow.session import scratch_dir

END_OF_DOCUMENT = 1
# What a writer may set otherwise; a stripe holds about 16 million ids.
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
# Words whose ids a Python worker remembers; texts are tokenised in stretches of about so many characters.
CACHED_WORDS = 700_000
STRETCH = 1 << 18
# Punctuation that always ends the token before it; an apostrophe may belong to what follows.
_TAIL = string.punctuation.replace("'", "")

_FILE_ROWS = "doc_id bigint, part int, before bigint, n_tokens bigint, ids array<int>"


def stretches(text: str) -> Iterator[str]:
    """``text`` cut at spaces."""
    at = 0
    while len(text) - at > STRETCH and (cut := text.find(" ", at + STRETCH)) >= 0:
        yield text[at:cut]
        at = cut + 1
    yield text[at:]


class WordIds:
    """Token ids by a vocabulary whose tokens never reach across white space, remembered word by word."""

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> array:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _learn(self, words: Iterable[str]) -> None:
        """Remember ``words``.  Those of letters alone are encoded together, as each ends with a token of its own."""
        plain = {word: stem.lower() if stem.isascii() else stem for word in words if (stem := word.rstrip(_TAIL)).isalpha()}
        new = [stem for stem in dict.fromkeys(plain.values()) if stem not in self.known]
        ids = np.array(self._encode(" ".join(new)), np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(new):
            raw, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
            self.known.update((stem, raw[a:b]) for stem, a, b in zip(new, cuts, cuts[1:]))
        for word in words:
            if word not in self.known:
                stem = plain.get(word)
                if stem not in self.known:
                    self.known[word] = self._encode(word).tobytes()
                elif len(stem) == len(word):
                    self.known[word] = self.known[stem]
                else:
                    tail = word[len(stem):]
                    if tail not in self.known:
                        self.known[tail] = self._encode(tail).tobytes()
                    self.known[word] = self.known[stem] + self.known[tail]

    def of(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for at, text in enumerate(texts):
            for stretch in stretches(text):
                waiting.append((at, stretch.replace("\n", " ").split(" ")))
                size += len(stretch)
                if size >= STRETCH:
                    self._look_up(waiting, out)
                    waiting, size = [], 0
        self._look_up(waiting, out)
        return [b"".join(ids) for ids in out]

    def _look_up(self, stretches: list[tuple[int, list[str]]], out: list[list[bytes]]) -> None:
        held = len(self.known)
        self._learn(set().union(*(words for _, words in stretches)).difference(self.known))
        for at, words in stretches:
            out[at].append(b"".join(map(self.known.__getitem__, words)))
        while len(self.known) > max(held, CACHED_WORDS):  # forgets the newest; common words come early
            self.known.popitem()


def write_tokens(docs: DataFrame, vocabulary_file: str, path: str, options: dict[str, str] | None = None) -> None:
    """The ids of every text of ``docs``, and ``END_OF_DOCUMENT`` after each, as ORC files in the new folder ``path``.

    A null text is empty, so it has that one id.  Rows that share an id, or have none (they come
    first), are ordered by a hash of their text.  An empty table gives a folder without rows.
    ``vocabulary_file`` is read once, where the job is planned; other columns of ``docs`` are not used.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = file.read()
    end = array("I", [END_OF_DOCUMENT]).tobytes()
    # A Python worker keeps the value of a broadcast, so its tasks share the words that it has learned.
    shared = docs.sparkSession.sparkContext.broadcast({})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        if "words" not in shared.value:
            shared.value["words"] = WordIds(vocabulary)
        words, before, part = shared.value["words"], 0, TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                ids = [x + end for x in words.of(some.column("text").to_pylist())]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([
                    some.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(before + ends[:-1]), pa.array(lengths),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)], names=["doc_id", "part", "before", "n_tokens", "ids"])
                before += int(ends[-1])

    text = F.coalesce("text", F.lit(""))
    order = ["doc_id", F.xxhash64(text)]
    rows = docs.select("doc_id", text.alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(encode, _FILE_ROWS).write.options(**(ORC_OPTIONS | (options or {}))).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_tokens`` wrote: ``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before.

    A filter on ``doc_id`` reaches the files' indexes.
    """
    rows = spark.read.schema(_FILE_ROWS).orc(path)
    return running_total(rows, "part", "n_tokens", "earlier").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids")


@F.pandas_udf(T.LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """The unsigned CRC-32 of a list of ids as little-endian 32-bit integers."""
    return pd.Series([zlib.crc32(np.ascontiguousarray(x, "<i4")) for x in ids], dtype="int64")


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in the token files of all documents, with a checksum of its ids."""
    path = scratch_dir(spark, "tokens")
    write_tokens(read_table(spark, tables, "documents"), vocabulary_path(), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
