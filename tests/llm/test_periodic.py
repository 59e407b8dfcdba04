"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

from reelcount.llm.periodic import periodic_runs, run_digests, runs_of, word_runs


def plain_search(words, shortest=0):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if end - start >= period and len(run) >= shortest and not smaller:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_all_runs_are_found():
    draw = random.Random(1)
    for _ in range(1000):
        numbers = draw.choices(range(1, draw.choice([1, 2, 3, 5]) + 1), k=draw.randrange(40))
        assert sorted(runs_of(numbers)) == sorted(plain_search(numbers)), numbers


def test_runs_of_words_among_others():
    draw = random.Random(2)
    for _ in range(500):
        words = [b"%d" % draw.randrange(draw.choice([2, 40])) for _ in range(draw.randrange(150))]
        for _ in range(draw.randrange(3)):
            at, period, n = draw.randrange(150), draw.randrange(1, 30), draw.randrange(80)
            words[at:at] = (draw.choices(words or [b"x"], k=period) * 80)[:n]
        assert word_runs(words) == plain_search(words, 12), words


def test_collapsed_texts_and_odd_rows(spark):
    round_about = " ".join(["a", "b", "c"] * 5)
    # A no-break space does not end a word.
    texts = [f"start {round_about} end", None, "", " \n ", "a b c d", "A a " * 6, "w\u00a0x " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[0]])], "doc_id LONG, text STRING, runs STRING")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert found[0] == found[7] == ([(1, 15, 3)], "start a b c end")
    assert found[1] == found[2] == found[3] == ([], "") and found[4] == ([], "a b c d")
    assert found[5] == ([(0, 12, 2)], "A a") and found[6] == ([(0, 20_000, 1)], "w\u00a0x")
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert digests[0][1:6] == (1, 1, 15, 3, 5000) and digests[1][1:6] == (0, None, None, None, None)
    assert run_digests(docs.limit(0)).isEmpty()
