import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from contactflow.llm.packing import END_OF_DOCUMENT, first_fit_decreasing, pack, ranks_path

TEXTS = [None, "", "Hello world", "a  b   c \n \n d \n", "x\n y \n", " lead and trail ", "été, naïve — 東京 🙂  x", "<|endoftext|> it's", "two  <|endoftext|>  \n <|endoftext|><|endoftext|>.", "<|ENDOFTEXT|> <|endoftext",
         "tab\t here\t \t", "nul\0 byte", "long words " * 3_000, "a" * 5_000, "Hello world"]


def test_pieces_carry_the_tokenizer_ids_and_fill_sequences(documents):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack(documents(list(enumerate(TEXTS))), ranks_path()).toPandas()
    for doc_id, group in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, END_OF_DOCUMENT], "<u4")
        assert group["length"].sum() == len(ids) == group["doc_tokens"].iloc[0]
        for piece in group.itertuples():
            assert zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes()) == piece.ids_crc32
    assert len(pieces["doc_id"].unique()) == len(TEXTS)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 2048


def test_first_fit_decreasing_matches_a_linear_search():
    lengths = np.random.default_rng(3).integers(1, 101, 700)
    bins, offsets = first_fit_decreasing(lengths, 100)
    used, expected = defaultdict(int), {}
    for piece in np.argsort(-lengths, kind="stable"):
        at = next(b for b in range(len(lengths)) if used[b] + lengths[piece] <= 100)
        expected[piece] = (at, used[at])
        used[at] += lengths[piece]
    assert {i: (b, o) for i, (b, o) in enumerate(zip(bins, offsets, strict=True))} == expected


def test_repeated_rows_and_an_empty_table(documents):
    assert pack(documents([(1, "same"), (1, "same")]), ranks_path()).count() == 2
    assert pack(documents([]), ranks_path()).count() == 0
