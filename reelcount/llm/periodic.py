"""Periodic runs: stretches of a text in which the same words come round again and again.

A run repeats its first ``period`` words at least twice and has at least 12
words; it is as long as that repetition goes. All runs of a text are found in
these steps.

* A run of 12 words or more holds six words in a row that occur again in the
  text. So only the parts around such repeats are searched; each run lies in one
  of them as a whole.
* Of each part and of its reversal, Ukkonen's algorithm builds the suffix tree.
  Along an Euler tour, the lowest node between two neighbouring leaves is noted.
  The minimum over a range of leaves, found with a table of ranges, is then the
  lowest common ancestor of its ends: the length that two suffixes share.
* Every run contains the longest Lyndon word that starts at one of its places, in
  the order of words or in the opposite one, and that word is as long as the run's
  period. So each place gives two candidates, which are extended as far as the
  repetition goes, to the right in the tree and to the left in that of the reversal.

Words end at ASCII white space; case counts. Each text is one row's work, and memory
grows with its longest repeated part, not with the table.

Defined cases: null and empty texts have no runs and collapse to an empty text.
Repeated rows give a row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.llm.shingles import sequence_hashes

SHORTEST = 12
#: A run holds so many words in a row that occur again one period later.
REPEATED = SHORTEST // 2


def repeated_parts(words: list[bytes]) -> list[tuple[int, int]]:
    """The parts of a text (start, end) that can hold runs."""
    if len(words) < SHORTEST:
        return []
    hashes = sequence_hashes(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), REPEATED)
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    if not len(starts):
        return []
    # Halfway through a run that repeats just twice, fewer than REPEATED places may lack a repeat.
    cuts = np.flatnonzero(np.diff(starts) > REPEATED)
    firsts, lasts = starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)] + REPEATED
    # A part whose repeats all lie elsewhere holds no run.
    part = np.searchsorted(firsts, order, side="right")
    own = np.unique(part[same][part[same] == part[same + 1]]) - 1
    return [(int(firsts[i]), int(lasts[i])) for i in own if lasts[i] - firsts[i] >= SHORTEST]


class SuffixTree:
    """The suffix tree of a list of numbers from 1 on, followed by a closing 0."""

    def __init__(self, numbers: list[int]) -> None:
        self.text = text = [*numbers, 0]
        self.n = n = len(text)
        self.width = width = max(text) + 1
        # Nodes are numbers; a node's incoming edge reads text[start:end]. Node 0 is the root.
        start, end, link = [0], [0], [0]
        child: dict[int, int] = {}
        node, edge, length, waiting = 0, 0, 0, 0
        for i, symbol in enumerate(text):
            waiting += 1
            fresh = 0
            while waiting:
                if not length:
                    edge = i
                place = node * width + text[edge]
                below = child.get(place)
                if below is None:
                    child[place] = len(start)
                    start.append(i)
                    end.append(n)
                    link.append(0)
                    if fresh:
                        link[fresh] = node
                    fresh = 0
                else:
                    size = min(end[below], i + 1) - start[below]
                    if length >= size:
                        node, edge, length = below, edge + size, length - size
                        continue
                    if text[start[below] + length] == symbol:
                        length += 1
                        if fresh:
                            link[fresh] = node
                        break
                    split = len(start)
                    middle = start[below] + length
                    start += (start[below], i)
                    end += (middle, n)
                    link += (0, 0)
                    child[place] = split
                    child[split * width + symbol] = split + 1
                    child[split * width + text[middle]] = below
                    start[below] = middle
                    if fresh:
                        link[fresh] = split
                    fresh = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        keys = np.fromiter(child.keys(), np.int64, len(child))
        self.below = np.fromiter(child.values(), np.int64, len(child))
        self.above, self.first = keys // width, keys % width
        self.sizes = np.array(end) - np.array(start)

    def tour(self, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and the length that each shares with the one before it.

        ``backwards`` turns the order of the symbols around; the closing 0 stays the smallest.
        """
        symbol = np.where(self.first > 0, self.width - self.first, 0) if backwards else self.first
        # Children of a node stand together, the last one first, as they are taken from a stack.
        order = np.lexsort((-symbol, self.above))
        children, parents = self.below[order], self.above[order]
        nodes = len(self.sizes)
        begin = np.searchsorted(parents, np.arange(nodes + 1)).tolist()
        listed, sizes = children.tolist(), self.sizes.tolist()
        smallest = np.zeros(nodes, dtype=bool)
        smallest[children[np.append(parents[1:] != parents[:-1], True)]] = True
        leads = smallest.tolist()
        suffixes, shared = [], []
        stack, low = listed[begin[0] : begin[1]], 0
        above, n = [0] * nodes, self.n
        while stack:
            v = stack.pop()
            up = above[v]
            if not leads[v]:
                low = up
            here = up + sizes[v]
            a, b = begin[v], begin[v + 1]
            if a == b:
                suffixes.append(n - here)
                shared.append(low)
            else:
                below = listed[a:b]
                for c in below:
                    above[c] = here
                stack += below
        return np.array(suffixes), np.array(shared)


class SharedLengths:
    """How long two suffixes agree, in constant time for each pair."""

    def __init__(self, suffixes: np.ndarray, shared: np.ndarray) -> None:
        self.rank = np.empty(len(suffixes), dtype=np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.lowest = [shared.astype(np.int32)]
        while 2 << len(self.lowest) - 1 <= len(shared):
            last, half = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For places ``i`` and ``j`` that differ."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(i), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << int(k))])
        return found


def _next_smaller(rank: list[int]) -> list[int]:
    """For each suffix, the next one that is smaller: where its longest Lyndon word ends."""
    after = [0] * len(rank)
    waiting: list[int] = []
    for i, r in enumerate(rank):
        while waiting and rank[waiting[-1]] > r:
            after[waiting.pop()] = i
        waiting.append(i)
    return after


def runs_of(numbers: list[int]) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a list of numbers from 1 on, of two periods or more."""
    n = len(numbers)
    if n < 2:
        return []
    tree = SuffixTree(numbers)
    suffixes, shared = tree.tour()
    ahead = SharedLengths(suffixes, shared)
    behind = SharedLengths(*SuffixTree(numbers[::-1]).tour())
    turned = np.empty(n + 1, dtype=np.int64)
    turned[tree.tour(backwards=True)[0]] = np.arange(n + 1)
    # The closing mark is smaller than every suffix, so each of them has a smaller one after it.
    ends = [_next_smaller(rank.tolist())[:n] for rank in (ahead.rank, turned)]
    i, j = np.tile(np.arange(n), 2), np.concatenate(ends)
    right = ahead(i, j)
    left = np.zeros(2 * n, dtype=np.int64)
    inner = i > 0
    left[inner] = behind(n - i[inner], n - j[inner])
    start, length, period = i - left, j - i + left + right, j - i
    found = np.unique(np.stack([start, length, period], axis=1)[length >= 2 * period], axis=0)
    return [tuple(run) for run in found.tolist()]


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """The runs ``(start, length, period)`` of a text of at least ``SHORTEST`` words each, by start and period."""
    found = []
    for first, last in repeated_parts(words):
        numbers: dict[bytes, int] = {}
        part = [numbers.setdefault(w, len(numbers) + 1) for w in words[first:last]]
        found += [(first + s, length, p) for s, length, p in runs_of(part) if length >= SHORTEST]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The text with only the first period of each run."""
    if not runs:
        return b" ".join(words).decode("utf-8", "surrogatepass")
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(kept)).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, runs, collapsed)``: each text's runs by start and period, and the text without their repeats."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                texts = [t.encode("utf-8", "surrogatepass").split() if t else [] for t in part["text"]]
                runs = [word_runs(words) for words in texts]
                fields = ("start", "length", "period")
                yield pd.DataFrame(
                    {
                        "key": part["key"],
                        "runs": [[dict(zip(fields, run, strict=True)) for run in r] for r in runs],
                        "collapsed": [collapsed(words, r) for words, r in zip(texts, runs, strict=True)],
                    }
                )

    schema = f"key {docs.schema[key].dataType.simpleString()}, runs ARRAY<STRUCT<start: LONG, length: LONG, period: LONG>>, collapsed STRING"
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(search, schema).withColumnRenamed("key", key)


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period")))
    longest = F.array_min(order)
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[f].cast("string") for f in ("start", "length", "period")]))
    return (
        periodic_runs(docs, key, text)
        .withColumn("_longest", longest)
        .select(
            key,
            F.size("runs").cast("long").alias("n_runs"),
            F.col("_longest.start").alias("start"),
            (-F.col("_longest.n")).alias("length"),
            F.col("_longest.period").alias("period"),
            F.floor(-1000 * F.col("_longest.n") / F.col("_longest.period")).cast("long").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
