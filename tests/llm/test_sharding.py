"""Shuffled shards: every number has one place, and shards are equally long."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelcount.llm.sharding import Shuffle, shard_documents, write_shards


@pytest.mark.parametrize("total", [1, 2, 3, 17, 101, 1023])
def test_every_number_has_one_place_and_finds_back(spark, total):
    for seed in range(2):
        shuffle = Shuffle.of(spark, total, seed)
        placed = spark.range(total).select("id", shuffle.place(F.col("id")).alias("place"))
        rows = placed.select("id", "place", shuffle.number_at(F.col("place")).alias("back")).collect()
        assert sorted(r.place for r in rows) == list(range(total))
        assert all(r.back == r.id for r in rows)


def table(spark):
    texts = [None, "", "é" * 50_000, "one", "one"] + [f"text {i}" for i in range(95)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, "text 2", "x")] * 30 + [(None, "lost", "x")]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, slot STRING")


def test_shards_are_equally_long_and_do_not_depend_on_the_layout(spark):
    docs = table(spark)
    found = shard_documents(docs, shards=7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == 131 and {len(s) for s in slots.values()} == {18, 19}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(r["size"] == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in found)
    again = shard_documents(docs.repartition(5, "text"), shards=7)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, found))
    assert Counter(map(tuple, shard_documents(docs, shards=7, seed=1).collect())) != Counter(map(tuple, found))
    assert shard_documents(docs.limit(0)).isEmpty()


def test_written_shards_hold_all_documents_in_order(spark, scratch):
    docs = table(spark)
    places = shard_documents(docs, shards=4)
    write_shards(docs, places, f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    expected = {(r.shard, r.slot): r.doc_id for r in places.collect()}
    assert {(r["shard"], r["slot"]): r.document.doc_id for r in written.collect()} == expected
    assert Counter(r.document for r in written.collect()) == Counter(docs.collect())
