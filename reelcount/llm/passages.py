"""Passages of 50 words or more that repeat across documents.

A full suffix array would hold one suffix per word. This one is sparse: it
keeps only suffixes that start at minimisers, the smallest hash among 26
neighbouring positions, so equal passages keep equal suffixes. The suffixes are
sorted over many tasks, and each is compared with its neighbours. Where
suffixes of different documents share their first 25 words, the match is
extended left and right: the suffixes that start up to 25 words before it are
sorted and compared by their first 50 words. Neighbouring repeated stretches
merge into one span.

Suffixes sort by a hash of their first words, then by document. Only equal
beginnings need to meet, so any fixed order of the words will do. As documents
are part of the order, a passage shared by a third of them is cut into as many
tasks as its size asks for.

Words are separated by ASCII white space, and A-Z is lower-cased. Spans count
words from 0, end exclusive.

Defined cases: null texts and texts under 50 words have no spans. Repetition
inside one document, or among rows with the same id, does not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.llm.common import read
from reelcount.llm.shingles import long_sequence_hashes, word_hashes
from reelcount.session import materialize

PASSAGE = 50
#: Any 50 words in a row hold ``PASSAGE - SEED + 1`` seeds, and the smallest of those is kept.
SEED = 25


def kept_suffixes(seeds: np.ndarray) -> np.ndarray:
    """Positions whose seed is the smallest in some stretch of ``PASSAGE`` words."""
    width = PASSAGE - SEED + 1
    if len(seeds) < width:
        return np.empty(0, dtype=np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(seeds, width).argmin(axis=1)
    return np.unique(lowest + np.arange(len(lowest)))


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            keys, places, hashes = [], [], []
            part = batch.iloc[start : start + 256]
            for key, text in zip(part["key"], part["text"], strict=True):
                seeds = long_sequence_hashes(word_hashes(text), SEED)
                kept = kept_suffixes(seeds)
                keys.append(np.full(len(kept), key))
                places.append(kept)
                hashes.append(seeds[kept].view(np.int64))
            yield pd.DataFrame({"key": np.concatenate(keys), "at": np.concatenate(places), "hash": np.concatenate(hashes)})


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for key, text, seeds in zip(batch["key"], batch["text"], batch["places"], strict=True):
            hashes = long_sequence_hashes(word_hashes(text), PASSAGE)
            around = (np.asarray(seeds)[:, None] - np.arange(PASSAGE - SEED + 1)).ravel()
            starts = np.unique(around[(around >= 0) & (around < len(hashes))])
            yield pd.DataFrame({"key": key, "at": starts, "hash": hashes[starts].view(np.int64)})


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares one task's sorted suffixes with their neighbours.

    Suffixes with equal beginnings stand in a row, smallest document first.
    Those of several documents are passed on with that document. Where such a
    row may go on in another task, its suffixes are passed on as ``open``.
    """
    held, outermost, head, shared = None, None, (None, 0), np.array([False])
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if rows.empty:
            continue
        hashes, keys = rows["hash"].to_numpy(), rows["key"].to_numpy()
        begins = np.append(True, hashes[1:] != hashes[:-1])
        starts, run = np.flatnonzero(begins), np.cumsum(begins) - 1
        first = keys[starts]
        if hashes[0] == head[0]:
            first[0] = head[1]
        shared = first < keys[np.append(starts[1:], len(keys)) - 1]
        head = hashes[-1], first[-1]
        outermost = hashes[0] if outermost is None else outermost
        opened = hashes == outermost
        # One document's suffixes wait until another document follows or the beginning changes.
        waits = (run == run[-1]) & ~shared[-1] & ~opened
        held = rows[waits]
        yield rows.assign(first_key=first[run], open=opened)[(shared[run] | opened) & ~waits]
    if held is not None and len(held):
        yield held.assign(first_key=held["key"], open=True)
    elif shared[-1] and head[0] != outermost:
        # Tells the next task which document came first; it is no suffix itself.
        yield pd.DataFrame({"key": [head[1]], "at": -1, "hash": head[0], "first_key": head[1], "open": True})


def across_documents(places: DataFrame) -> DataFrame:
    """``(key, at, first_key)`` of the places whose hash occurs under more than one key.

    ``first_key`` is the smallest of those keys.
    """
    ordered = places.repartitionByRange("hash", "key", "at").sortWithinPartitions("hash", "key", "at")
    compared = materialize(
        ordered.mapInPandas(_compared, "key LONG, at LONG, hash LONG, first_key LONG, open BOOLEAN"), "passages-compared"
    )
    left_open = compared.where("open")
    # A task leaves its first and its last hash open at most, so this has two rows for each task.
    settled = left_open.groupBy("hash").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most")
    joined = left_open.where("at >= 0").join(F.broadcast(settled), "hash").select("key", "at", F.col("least").alias("first_key"))
    return compared.where("NOT open").select("key", "at", "first_key").union(joined)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, start, end, first)``: each repeated span, and the smallest id that shares part of it."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
    places = "key LONG, at LONG, hash LONG"
    suffixes = materialize(rows.mapInPandas(_suffixes, places), "passages-suffixes")
    seeds = across_documents(suffixes).groupBy("key").agg(F.collect_list("at").alias("places"))
    stretches = materialize(rows.join(seeds, "key").mapInPandas(_stretches, places), "passages-stretches")
    # One document's starts, at most as many as it has words, are merged into spans in order.
    starts = across_documents(stretches).groupBy("key").agg(F.array_sort(F.collect_set(F.struct("at", "first_key"))).alias("starts"))

    def merge(spans, s):
        last = F.element_at(spans, -1)
        fresh = F.struct(s["at"].alias("start"), (s["at"] + PASSAGE).alias("end"), s["first_key"].alias("first"))
        grown = F.struct(last["start"].alias("start"), fresh["end"].alias("end"), F.least(last["first"], fresh["first"]).alias("first"))
        joins = (F.size(spans) > 0) & (s["at"] <= last["end"])
        return F.when(joins, F.concat(F.slice(spans, F.lit(1), F.size(spans) - 1), F.array(grown))).otherwise(
            F.concat(spans, F.array(fresh))
        )

    none = F.array().cast("array<struct<start:bigint,end:bigint,first:bigint>>")
    return starts.select(F.col("key").alias(key), F.inline(F.aggregate("starts", none, merge)))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every span of at least 50 words that a document shares with another one."""
    return repeated_passages(read(spark, folder, "documents"))
