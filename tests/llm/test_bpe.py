"""Token ids against the library's own, with cuts at every kind of place."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from reelcount.llm import bpe


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)))


def texts():
    draw = random.Random(6)
    # Runs of spaces, tabs and line breaks, contractions, digits, symbols and other scripts.
    kinds = [" ", "  ", "\n\n", "\t", " \n ", "\u00a0", "don't", "''s", "!'ll", "word", "42", "--", "é", "日本語", "'", "x" * 30, " " * 30]
    made = ["".join(draw.choices(kinds, k=draw.randrange(400))) for _ in range(250)]
    # No boundary for several chunks, one at every place, and a line break moved across a cut.
    return made + ["x" * 500, " " * 500, "!" * 300 + "'s" * 100] + ["a" * i + "\n\n" + "b c " * 40 for i in range(55, 75)]


def test_stitched_texts_have_the_tokens_of_whole_ones(spark, codec):
    rows = [None, "", "<|endoftext|>", *texts()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)] + [(5, rows[5], "x")], "doc_id LONG, text STRING, token_ids STRING")
    found = bpe.encode(docs, chunk=64, overlap=16).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert list(r.token_ids) == codec.encode(rows[r.doc_id]), repr(rows[r.doc_id])
        assert r.decoded == (rows[r.doc_id] or "").encode()
    assert bpe.encode(docs.limit(0)).isEmpty()
    for r in bpe.encoding_digests(docs, chunk=64, overlap=16).collect():
        ids, raw = codec.encode(rows[r.doc_id]), (rows[r.doc_id] or "").encode()
        digests = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), raw)]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]


def test_a_long_text_is_cut_into_pieces_on_several_tasks(spark, codec):
    text = "One line of text.\n\n" * 20_000
    docs = spark.createDataFrame([("d", text)], "digest STRING, text STRING")
    pieces = bpe.stitched_pieces(docs).collect()
    assert len(pieces) == 6 and "".join(p.text for p in sorted(pieces, key=lambda p: p.piece)) == text
    found = bpe.encode(docs, key="digest").select("token_ids", bpe.decode(spark, F.col("token_ids")).alias("raw")).first()
    assert list(found.token_ids) == codec.encode(text) and found.raw == text.encode()
