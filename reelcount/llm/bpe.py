"""Byte-level BPE encoding and decoding with a public vocabulary.

A long text is cut into overlapping chunks, which Spark spreads over tasks. Each
chunk is split into pre-tokens on its own. Two neighbouring chunks may disagree at
first, but from the first boundary that both have in their overlap, they split the
text alike, so they are stitched there. Only boundaries after a character other
than white space count, as white space is split by what follows it. The pieces
between the stitches are then encoded side by side, and a text's tokens are put
together in order. Chunks without a common boundary stay one piece. Decoding joins
the tokens' raw bytes; it is compared with the text wherever one is encoded.

Defined cases: null and empty texts have no tokens and decode to no bytes.
Strings that look like special tokens are ordinary text. Each row gets its own
result, also among rows that repeat an id or a text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcount.llm.common import read

#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
CHUNK = 65_536
OVERLAP = 1_024
#: Near the end of a chunk a pre-token may still change with what follows.
UNSURE = 4
#: Texts that are encoded before their tokens are handed on.
SLICE = 256


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token

    def encode(self, text: str | None) -> list[int]:
        return self.encoding.encode_ordinary(text) if text else []

    def decode(self, ids) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


def shared_ranks(spark: SparkSession, tokenizer_dir: str | None) -> Broadcast:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return spark.sparkContext.broadcast(load_ranks(os.path.join(folder, RANKS_FILE)))


def boundaries(body: str, start: int, end: int) -> list[int]:
    """Where pre-tokens of a chunk end between two places, counted from the first one."""
    last = min(end, len(body) - UNSURE)
    ends = (m.end() for m in regex.finditer(PATTERN, body))
    return [at - start for at in ends if start < at <= last and not body[at - 1].isspace()]


def _tokens(ids: list[list[int]], raw: list[bytes]) -> dict[str, list]:
    # As arrays, the ids take a tenth of the memory of Python numbers.
    return {"token_ids": [np.array(i, dtype=np.int32) for i in ids], "decoded": raw}


def _digests(ids: list[list[int]], raw: list[bytes]) -> dict[str, list]:
    written = [" ".join(map(str, i)).encode() for i in ids]
    hashes = [[hashlib.sha256(x).hexdigest() for x in column] for column in (written, raw)]
    return {"n_tokens": [len(i) for i in ids], "ids_sha256": hashes[0], "decoded_sha256": hashes[1]}


TOKENS = "token_ids ARRAY<INT>, decoded BINARY"
DIGESTS = "n_tokens LONG, ids_sha256 STRING, decoded_sha256 STRING"


def _encoded(rows: DataFrame, ranks: Broadcast, digests: bool = False) -> DataFrame:
    """Replaces the column ``text``, the last one, by ``TOKENS`` or, with ``digests``, by ``DIGESTS``."""
    *others, _ = rows.columns
    columns_of = _digests if digests else _tokens

    def encode_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks.value)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.iloc[at : at + SLICE]
                ids = [codec.encode(text) for text in part["text"]]
                raw = [codec.decode(i) for i in ids]
                if any(r != (text or "").encode() for r, text in zip(raw, part["text"], strict=True)):
                    raise ValueError("the tokens of a text do not decode to it; does the vocabulary hold all bytes?")
                yield part[others].assign(**columns_of(ids, raw))

    types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.mapInPandas(encode_rows, f"{types}, {DIGESTS if digests else TOKENS}")


def _spread(rows: DataFrame, *by: str) -> DataFrame:
    """Deals rows over as many tasks as the session shuffles to; a count of its own keeps them apart."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def stitched_pieces(texts: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``(digest, piece, text)``: the pieces of each distinct ``(digest, text)``, numbered in order."""

    @F.pandas_udf("head ARRAY<INT>, tail ARRAY<INT>")
    def split(bodies: pd.Series) -> pd.DataFrame:
        found = [(boundaries(b, 0, overlap), boundaries(b, chunk, chunk + overlap)) for b in bodies]
        return pd.DataFrame(found, columns=["head", "tail"])

    numbers = F.sequence(F.lit(0), F.ceil(F.length("text") / chunk).cast("int") - 1)
    bodies = F.transform(numbers, lambda i: F.substring("text", i * chunk + 1, F.lit(chunk + overlap)))
    chunks = texts.select("digest", F.posexplode(bodies).alias("at", "body")).dropDuplicates(["digest", "at"])
    in_order = Window.partitionBy("digest").orderBy("at")
    first = F.coalesce("cut", F.lit(0))
    last = F.lit(chunk) + F.coalesce(F.lead("cut").over(in_order), F.lit(0))
    return (
        _spread(chunks, "digest", "at")
        .withColumn("ends", split("body"))
        .withColumn("cut", F.array_min(F.array_intersect("ends.head", F.lag("ends.tail").over(in_order))))
        .withColumn("piece", F.count("cut").over(in_order))
        .select("digest", "piece", F.struct("at", F.substring("body", first + 1, last - first).alias("text")).alias("part"))
        .groupBy("digest", "piece")
        .agg(F.array_sort(F.collect_list("part")).alias("parts"))
        .select("digest", "piece", F.array_join("parts.text", "").alias("text"))
    )


def _short_and_long(docs: DataFrame, key: str, text: str, chunk: int) -> tuple[DataFrame, DataFrame]:
    """The rows whose text is one chunk, and the longer ones."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    return rows.where(~is_long), rows.where(is_long)


def _encoded_in_pieces(rows: DataFrame, ranks: Broadcast, chunk: int, overlap: int) -> DataFrame:
    long = rows.withColumn("digest", F.sha2("text", 256))
    pieces = _encoded(_spread(stitched_pieces(long, chunk, overlap), "digest", "piece"), ranks)
    ordered = F.array_sort(F.collect_list(F.struct("piece", "token_ids", "decoded")))
    joined = F.aggregate("pieces.decoded", F.lit(b""), lambda done, more: F.concat(done, more))
    whole = pieces.groupBy("digest").agg(ordered.alias("pieces")).select(
        "digest", F.flatten("pieces.token_ids").alias("token_ids"), joined.alias("decoded")
    )
    return long.select("key", "digest").join(whole, "digest").select("key", "token_ids", "decoded")


def encode(
    docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """``(key, token_ids, decoded)``: each text's tokens and the bytes that they decode to."""
    ranks = shared_ranks(docs.sparkSession, tokenizer_dir)
    # A text of one chunk is encoded where it lies; its chunk has nothing to be stitched to.
    short, long = _short_and_long(docs, key, text, chunk)
    return _encoded(short, ranks).union(_encoded_in_pieces(long, ranks, chunk, overlap)).withColumnRenamed("key", key)


def encoding_digests(
    docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """``(key, n_tokens, ids_sha256, decoded_sha256)``: enough to compare encodings without storing them.

    The first digest is that of the decimal ids joined by spaces. Digests of short
    texts are taken where the texts are encoded, so their tokens are not moved.
    """
    ranks = shared_ranks(docs.sparkSession, tokenizer_dir)
    short, long = _short_and_long(docs, key, text, chunk)
    written = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    of_long = _encoded_in_pieces(long, ranks, chunk, overlap).select(
        "key", F.size("token_ids").cast("long"), F.sha2(written, 256), F.sha2("decoded", 256)
    )
    return _encoded(short, ranks, digests=True).union(of_long).withColumnRenamed("key", key)


def decode(self, ids) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


def shared_ranks(spark: SparkSession, tokenizer_dir: str | None) -> Broadcast:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return spark.sparkContext.broadcast(load_ranks(os.path.join(folder, RANKS_FILE)))


def boundaries(body: str, start: int, end: int) -> list[int]:
    """Where pre-tokens of a chunk end between two places, counted from the first one."""
    last = min(end, len(body) - UNSURE)
    ends = (m.end() for m in regex.finditer(PATTERN, body))
    return [at - start for at in ends if start < at <= last and not body[at - 1].isspace()]


def _tokens(ids: list[list[int]], raw: list[bytes]) -> dict[str, list]:
    # As arrays, the ids take a tenth of the memory of Python numbers.
    return {"token_ids": [np.array(i, dtype=np.int32) for i in ids], "decoded": raw}


def _digests(ids: list[list[int]], raw: list[bytes]) -> dict[str, list]:
    written = [" ".join(map(str, i)).encode() for i in ids]
    hashes = [[hashlib.sha256(x).hexdigest() for x in column] for column in (written, raw)]
    return {"n_tokens": [len(i) for i in ids], "ids_sha256": hashes[0], "decoded_sha256": hashes[1]}


TOKENS = "token_ids ARRAY<INT>, decoded BINARY"
DIGESTS = "n_tokens LONG, ids_sha256 STRING, decoded_sha256 STRING"


def _encoded(rows: DataFrame, ranks: Broadcast, digests: bool = False) -> DataFrame:
    """Replaces the column ``text``, the last one, by ``TOKENS`` or, with ``digests``, by ``DIGESTS``."""
    *others, _ = rows.columns
    columns_of = _digests if digests else _tokens

    def encode_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks.value)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.iloc[at : at + SLICE]
                ids = [codec.encode(text) for text in part["text"]]
                raw = [codec.decode(i) for i in ids]
                if any(r != (text or "").encode() for r, text in zip(raw, part["text"], strict=True)):
                    raise ValueError("the tokens of a text do not decode to it; does the vocabulary hold all bytes?")
                yield part[others].assign(**columns_of(ids, raw))

    types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.mapInPandas(encode_rows, f"{types}, {DIGESTS if digests else TOKENS}")


def _spread(rows: DataFrame, *by: str) -> DataFrame:
    """Deals rows over as many tasks as the session shuffles to; a count of its own keeps them apart."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def stitched_pieces(texts: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``(digest, piece, text)``: the pieces of each distinct ``(digest, text)``, numbered in order."""

    @F.pandas_udf("head ARRAY<INT>, tail ARRAY<INT>")
    def split(bodies: pd.Series) -> pd.DataFrame:
        found = [(boundaries(b, 0, overlap), boundaries(b, chunk, chunk + overlap)) for b in bodies]
        return pd.DataFrame(found, columns=["head", "tail"])

    numbers = F.sequence(F.lit(0), F.ceil(F.length("text") / chunk).cast("int") - 1)
    bodies = F.transform(numbers, lambda i: F.substring("text", i * chunk + 1, F.lit(chunk + overlap)))
    chunks = texts.select("digest", F.posexplode(bodies).alias("at", "body")).dropDuplicates(["digest", "at"])
    in_order = Window.partitionBy("digest").orderBy("at")
    first = F.coalesce("cut", F.lit(0))
    last = F.lit(chunk) + F.coalesce(F.lead("cut").over(in_order), F.lit(0))
    return (
        _spread(chunks, "digest", "at")
        .withColumn("ends", split("body"))
        .withColumn("cut", F.array_min(F.array_intersect("ends.head", F.lag("ends.tail").over(in_order))))
        .withColumn("piece", F.count("cut").over(in_order))
        .select("digest", "piece", F.struct("at", F.substring("body", first + 1, last - first).alias("text")).alias("part"))
        .groupBy("digest", "piece")
        .agg(F.array_sort(F.collect_list("part")).alias("parts"))
        .select("digest", "piece", F.array_join("parts.text", "").alias("text"))
    )


def encode(
    docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """``(key, token_ids, decoded)``: each text's tokens and the bytes that they decode to."""
    ranks = shared_ranks(docs.sparkSession, tokenizer_dir)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    # A text of one chunk is encoded where it lies; its chunk has nothing to be stitched to.
    short = _encoded(rows.where(~is_long), ranks)
    long = rows.where(is_long).withColumn("digest", F.sha2("text", 256))
    pieces = _encoded(_spread(stitched_pieces(long, chunk, overlap), "digest", "piece"), ranks)
    ordered = F.array_sort(F.collect_list(F.struct("piece", "token_ids", "decoded")))
    joined = F.aggregate("pieces.decoded", F.lit(b""), lambda done, more: F.concat(done, more))
    whole = pieces.groupBy("digest").agg(ordered.alias("pieces")).select(
        "digest", F.flatten("pieces.token_ids").alias("token_ids"), joined.alias("decoded")
    )
    found = short.union(long.select("key", "digest").join(whole, "digest").select("key", "token_ids", "decoded"))
    return found.withColumnRenamed("key", key)


def decode(spark: SparkSession, ids: Column, tokenizer_dir: str | None = None) -> Column:
    """The raw bytes of each array of token ids; null gives no bytes."""
    ranks = shared_ranks(spark, tokenizer_dir)

    @F.pandas_udf("binary")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(ranks.value)
        for arrays in batches:
            yield pd.Series([codec.decode(a) if a is not None else b"" for a in arrays])

    return raw(ids)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document and returns the digests of both."""
    return encoding_digests(read(spark, folder, "documents"))
