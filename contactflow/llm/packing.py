"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut into pieces of at most one sequence.  The pieces are dealt at random into
groups of bounded size, and each group is packed on its own by first-fit decreasing: pieces in
order of falling length go to the first open sequence with enough room, which a tournament tree
over the free room finds in logarithmic time.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.common import read_table, staged

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
GROUP_PIECES = 20_000
# Words whose ids a Python worker remembers.
CACHED_WORDS = 400_000

# A text that holds this has one token there, numbered after those of the rank file.
END_OF_TEXT = "<|endoftext|>"

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class TokenBytes(dict):
    """Token ids of texts as little-endian 32-bit integers, remembered word by word."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = [line.split() for line in ranks.splitlines()]
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={END_OF_TEXT: len(pairs)},
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.encode = self.encoding.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode(word)).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        # A space always begins a new word, unless it stands inside a longer run of white space.
        if re.search(r"\s (?:\s|\Z)", text):
            return array("I", self.encode(text)).tobytes()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0"))) if "\0" not in text \
            else array("I", self.encode(text)).tobytes()


def cut_documents(docs: DataFrame, ranks_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: ``doc_id, start, length, ids_crc32, doc_tokens``.

    A document's ids are those of its text and ``END_OF_DOCUMENT``; a null text is empty, so
    it has that one id.  ``ranks_file`` is read once, where the job is planned.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    end = array("I", [END_OF_DOCUMENT]).tobytes()
    step = 4 * sequence_tokens

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = TokenBytes(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokens.of(text) + end
                rows += [(doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                         for at in range(0, len(ids), step) for piece in [ids[at:at + step]]]
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; bins are numbered from 0 in the order they are opened."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[i]: the most free room below node i of the tree
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable"):
        need, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack(docs: DataFrame, ranks_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of ``cut_documents`` with the sequence and offset each is packed at.

    Repeated rows are packed like any others; an empty table gives no pieces.
    """
    pieces = staged(cut_documents(docs, ranks_file, sequence_tokens), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES)

    def pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids_crc32"], kind="stable")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), sequence_tokens)
        return group.drop(columns="pack_group").assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(1, groups)))
    return pieces.withColumn("pack_group", dealt).groupBy("pack_group").applyInPandas(
        pack_group, f"{PIECES}, sequence_id bigint, offset bigint")


def ranks_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack(read_table(spark, tables, "documents"), ranks_path())
