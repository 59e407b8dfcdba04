"""Language-model scores of texts from a small causal self-attention model.

A text is read as words and one end mark. Words are cut into subword ids of a
public vocabulary. What followed the current word so far, in all training
texts, gives a first guess of the next subword. Attention to the subwords before
it corrects that guess by class; within a class it stands. Texts are scored in
overlapping windows: a window's first quarter is context, already scored by the
window before, so every subword is scored once.

Counts of subwords and the model's parameters are learned from all training
texts. Training runs in rounds, each over its own share of the
texts: parts of a share are learned from side by side, and their parameters
are averaged.

Next to it stands a base score from smoothed word frequencies. Word counts
come from all training texts. Frequent words' counts travel with the code;
rare words meet their counts in a join, so neither grows without bound in one
task.

Words end at ASCII white space, and A-Z is lower-cased. Scores are base-10
logarithms.

Defined cases: null and empty texts have only the end mark. Repeated rows are
scored alike, but an id stands for one text. Without training texts the base
score treats every token as unseen and the model is untrained.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.llm.bpe import PATTERN, shared_ranks
from reelcount.llm.common import fold, read
from reelcount.llm.shingles import mixed
from reelcount.session import materialize, remove_materialized

WIDTH = 16
CLASSES = 64
WINDOW = 32
#: How far windows advance; the rest of a window is context.
STRIDE = 24
CONTEXT = WINDOW - STRIDE
SEED = 11
SMOOTHING = 0.1
#: The end mark's stand-in among word hashes and among subword ids.
END = 0
END_ID = 50_256
IDS = END_ID + 1
#: Bound on the words whose counts are sent to every executor.
FREQUENT_WORDS = 200_000
#: Windows that are learned from at once.
BATCH = 64
ROUNDS = 4
#: Subwords that one task learns from in a round, about.
SHARE = 500_000
#: Words so far are told apart by a hash of so many values.
CONTEXTS = 1 << 16
#: A subword that follows a word so far in a smaller share of all places is guessed by its own
#: frequency. This bounds the successors that are sent to every executor, to one by this share.
LEAST_SHARE = 2.0**-21
#: Texts whose pairs are counted together before they are handed on.
SLICE = 1_000
#: Neighbours are told apart by the most frequent subwords; the last mark stands for all others.
MARKS = 64
Parameters = dict[str, np.ndarray]


@dataclass
class Successors:
    """What follows the current word so far, which is given as a number below ``CONTEXTS``."""

    #: Which subwords begin a word.
    begins: np.ndarray
    class_of: np.ndarray
    #: Log probability of each subword within its class.
    within: np.ndarray
    #: Per word so far, the log probability of each class.
    classes: np.ndarray
    #: Frequent successors as word so far and subword in one number, sorted, with their log probabilities within the class.
    frequent: np.ndarray
    members: np.ndarray
    #: Per word so far and class, the logarithm of what is left for members that are no frequent successor.
    left: np.ndarray

    def member(self, context: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Log probabilities of subwords within their classes."""
        found = self.left[context, self.class_of[ids]] + self.within[ids]
        if len(self.frequent):
            pair = context * IDS + ids
            at = np.minimum(np.searchsorted(self.frequent, pair), len(self.frequent) - 1)
            found = np.where(self.frequent[at] == pair, self.members[at], found)
        return found


@dataclass
class SubwordModel:
    parameters: Parameters
    successors: Successors


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class Subwords:
    """Subword ids of a text's words, each read with a space before it."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, words: list[bytes]) -> np.ndarray:
        text = b" ".join([b"", *words]).decode("utf-8", "replace")
        return np.array([*self.encoding.encode_ordinary(text), END_ID], dtype=np.int64)


def words_so_far(stream: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each subword of a stream, a hash of its word up to there."""
    first = begins[stream]
    first[:1] = True
    start = np.maximum.accumulate(np.where(first, np.arange(len(stream)), 0))
    place = np.arange(len(stream)) - start
    sums = np.cumsum(mixed((stream * 1024 + place % 1024).astype(np.uint64)), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), sums])
    return (mixed(sums[1:] - sums[start]) >> np.uint64(48)).astype(np.int64)


_MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)
_SCALE = np.float32(WIDTH**-0.5)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(np.minimum(x, 60, out=x), out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


def _flipped(x: np.ndarray) -> np.ndarray:
    """Each window's matrix transposed and copied, which makes small products twice as fast."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _forward(p: Parameters, ids: np.ndarray, guess: np.ndarray | float = 0.0, first: int = 0) -> tuple[np.ndarray, ...]:
    """Class logits after each position from ``first`` on, as corrections of a first guess.

    Each position sees itself and what precedes it.
    """
    windows, width = ids.shape
    x = p["embed"][ids] + p["place"]
    # All windows' positions go through each matrix in one product.
    q, k, v = np.split((x.reshape(-1, WIDTH) @ p["attend"]).reshape(windows, width, -1), 3, axis=2)
    q = q[:, first:]
    attention = _softmax(q @ _flipped(k) * _SCALE + _MASK[first:])
    joined = np.concatenate([x[:, first:], attention @ v], axis=2)
    hidden = joined.reshape(-1, 2 * WIDTH) @ p["mix"]
    np.maximum(hidden, 0, out=hidden)
    logits = (hidden @ p["out"] + p["bias"]).reshape(windows, width - first, -1)
    logits += guess
    # Bounded, so their exponentials are.
    return np.clip(logits, -60, 60, out=logits), x, q, k, v, attention, joined, hidden


def _gradients(p: Parameters, ids: np.ndarray, guess: np.ndarray, targets: np.ndarray) -> Parameters:
    logits, x, q, k, v, attention, joined, hidden = _forward(p, ids, guess)
    d = _softmax(logits).reshape(-1, CLASSES)
    d[np.arange(len(d)), targets.ravel()] -= 1
    d /= np.float32(len(d))
    g = {"out": hidden.T @ d, "bias": np.ones(len(d), np.float32) @ d}
    d_hidden = d @ p["out"].T
    d_hidden *= hidden > 0
    g["mix"] = joined.reshape(-1, 2 * WIDTH).T @ d_hidden
    d_joined = (d_hidden @ p["mix"].T).reshape(joined.shape)
    d_seen = d_joined[..., WIDTH:]
    ds = d_seen @ _flipped(v)
    ds -= np.einsum("wpi,wpi->wp", d_seen, joined[..., WIDTH:])[..., None]
    ds *= attention
    ds *= _SCALE
    parts = ds @ k, ds.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ d_seen
    d_attend = np.concatenate(parts, axis=2).reshape(-1, 3 * WIDTH)
    g["attend"] = x.reshape(-1, WIDTH).T @ d_attend
    dx = (d_attend @ p["attend"].T).reshape(x.shape)
    dx += d_joined[..., :WIDTH]
    g["place"] = dx.sum(axis=0)
    # One row for each distinct id, in their order.
    order = np.argsort(ids, axis=None, kind="stable")
    flat = ids.ravel()[order]
    g["embed"] = np.add.reduceat(dx.reshape(-1, WIDTH)[order], np.flatnonzero(np.diff(flat, prepend=-1)))
    return g


def _marks(counts: np.ndarray) -> np.ndarray:
    marks = np.full(IDS, MARKS - 1)
    marks[np.argsort(-counts, kind="stable")[: MARKS - 1]] = np.arange(MARKS - 1)
    return marks


def _neighbours(pairs: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """For each pair, the cells that count its first subword's mark before the second, and the reverse."""
    first, second = pairs // IDS, pairs % IDS
    return np.stack([second * (2 * MARKS) + marks[first], first * (2 * MARKS) + MARKS + marks[second]])


def _classes(context: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Groups subwords by their neighbours: k-means on what precedes and follows them."""
    order = np.argsort(-counts, kind="stable")
    used = np.flatnonzero(context.sum(axis=1))
    points = np.sqrt(context[used] / context[used].sum(axis=1, keepdims=True))
    own = CLASSES // 2
    # The most frequent subwords are classes of their own; the rest are grouped.
    class_of = np.full(IDS, CLASSES - 1)
    rest = np.isin(used, order[:own], invert=True)
    if rest.any():
        mass = np.sqrt(counts[used[rest]] + 1.0)
        centres = points[rest][np.argsort(-mass, kind="stable")[: CLASSES - own]]
        for _ in range(12):
            nearest = (points[rest] @ centres.T * 2 - (centres**2).sum(axis=1)).argmax(axis=1)
            for c in range(len(centres)):
                if (nearest == c).any():
                    centres[c] = np.average(points[rest][nearest == c], axis=0, weights=mass[nearest == c])
        class_of[used[rest]] = own + nearest
    class_of[order[:own]] = np.arange(own)
    return class_of


def _untrained() -> Parameters:
    """Parameters that leave first guesses as they are."""
    draw = np.random.default_rng(SEED)

    def start(rows: int, columns: int, spread: float) -> np.ndarray:
        return draw.normal(0, spread, (rows, columns)).astype(np.float32)

    p = {"embed": start(IDS, WIDTH, 0.3), "place": start(WINDOW, WIDTH, WINDOW**-0.5)}
    # Query, key and value stand side by side.
    p["attend"] = np.concatenate([start(WIDTH, WIDTH, WIDTH**-0.5) for _ in range(3)], axis=1)
    p["mix"] = start(2 * WIDTH, 2 * WIDTH, (2 * WIDTH) ** -0.5)
    return p | {"out": np.zeros((2 * WIDTH, CLASSES), np.float32), "bias": np.zeros(CLASSES, np.float32)}


def _successors(
    begins: np.ndarray, counts: np.ndarray, class_of: np.ndarray, frequent: np.ndarray, n: np.ndarray, totals: np.ndarray, kinds: np.ndarray
) -> Successors:
    """From the ``frequent`` successors, each seen ``n`` times.

    After each word so far, members of each class were seen ``totals`` times in
    all, and so many ``kinds`` of them.
    """
    smoothed = counts + SMOOTHING
    of_class = np.bincount(class_of, weights=smoothed, minlength=CLASSES)
    within = np.log(smoothed / of_class[class_of])
    order = np.argsort(frequent)
    frequent, n = frequent[order], n[order]
    context, ids = frequent // IDS, frequent % IDS
    seen = np.zeros((CONTEXTS, CLASSES))
    np.add.at(seen, (context, class_of[ids]), n)
    # The more kinds follow, the less their counts tell. Rare successors leave their share to all members.
    spare, whole = kinds + totals - seen, np.maximum(totals + kinds, 1)
    cell = context, class_of[ids]
    members = np.log((n + spare[cell] * np.exp(within[ids])) / whole[cell])
    left = np.log(np.where(totals > 0, spare / whole, 1))
    several = np.maximum(kinds.sum(axis=1, keepdims=True), 1)
    classes = np.log((totals + several * np.maximum(of_class / of_class.sum(), 1e-12)) / (totals.sum(axis=1, keepdims=True) + several))
    return Successors(begins, class_of, within, classes.astype(np.float32), frequent, members.astype(np.float32), left.astype(np.float32))


class Learner:
    """Changes a copy of a model's parameters with Adam. Embeddings change only where their subword occurs."""

    def __init__(self, model: SubwordModel, rate: float = 5e-3) -> None:
        self.successors, self.rate, self.step = model.successors, rate, 0
        self.p = {n: a.copy() for n, a in model.parameters.items()}
        self.m = {n: np.zeros_like(a) for n, a in self.p.items()}
        self.s = {n: np.zeros_like(a) for n, a in self.p.items()}
        self.draw = np.random.default_rng(SEED)

    def read(self, stream: np.ndarray, pace: float = 1.0) -> None:
        """Learns from every subword of a stream but the first, in windows of random order."""
        if len(stream) <= WINDOW:
            stream = np.concatenate([np.full(WINDOW + 1 - len(stream), END_ID), stream])
        context = words_so_far(stream, self.successors.begins)
        # The last window may overlap the one before it.
        starts = np.minimum(np.arange(0, len(stream) - 1, WINDOW), len(stream) - 1 - WINDOW)
        self.draw.shuffle(starts)
        for i in range(0, len(starts), BATCH):
            at = starts[i : i + BATCH, None] + np.arange(WINDOW)
            self._change(stream[at], self.successors.classes[context[at]], self.successors.class_of[stream[at + 1]], pace)

    def _change(self, ids: np.ndarray, guess: np.ndarray, targets: np.ndarray, pace: float) -> None:
        self.step += 1
        pace *= self.rate * min(1.0, self.step / 50)
        first, second = 1 - 0.9**self.step, 1 - 0.99**self.step
        for n, g in _gradients(self.p, ids, guess, targets).items():
            rows = np.unique(ids) if n == "embed" else slice(None)
            m = self.m[n][rows] * 0.9 + 0.1 * g
            s = self.s[n][rows] * 0.99 + 0.01 * g**2
            self.m[n][rows], self.s[n][rows] = m, s
            self.p[n][rows] -= (pace / first * m / (np.sqrt(s / second) + 1e-8)).astype(np.float32)


def log_probabilities(model: SubwordModel, texts: list[np.ndarray], tiles: int = 128) -> np.ndarray:
    """The base-10 log probability of each text's subword ids."""
    # Each text starts after end marks, which are the context of its first subwords.
    lengths = np.array([len(t) for t in texts])
    windows = -(-lengths // STRIDE)
    total = np.zeros(len(texts))
    owner = np.repeat(np.arange(len(texts)), windows)
    padded = [np.concatenate([np.full(CONTEXT, END_ID), t, np.full(-len(t) % STRIDE + 1, END_ID)]) for t in texts]
    stream = np.concatenate(padded)
    successors = model.successors
    context = words_so_far(stream, successors.begins)
    begins = np.cumsum([0, *[len(t) for t in padded[:-1]]])
    number = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = begins[owner] + number * STRIDE
    left = lengths[owner] - number * STRIDE
    for i in range(0, len(owner), tiles):
        # Each position predicts the subword after it.
        at = starts[i : i + tiles, None] + np.arange(WINDOW) - 1
        ids = stream[np.maximum(at, 0)]
        targets = stream[starts[i : i + tiles, None] + CONTEXT + np.arange(STRIDE)]
        so_far = context[at[:, CONTEXT:]]
        logits = _forward(model.parameters, ids, successors.classes[so_far], CONTEXT)[0]
        picked = np.take_along_axis(logits, successors.class_of[targets][..., None], 2)[..., 0]
        norm = np.log(np.exp(logits, out=logits).sum(axis=2))
        log_p = (picked - norm + successors.member(so_far, targets)) * (np.arange(STRIDE) < left[i : i + tiles, None])
        np.add.at(total, owner[i : i + tiles], log_p.sum(axis=1))
    return total / np.log(10)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch["text"]:
            counts.update(words_of(text))
        words, n = _hashes(list(counts)), list(counts.values())
        yield pd.DataFrame({"word": np.append(words, END), "n": np.append(n, len(batch)).astype(np.int64)})


def _stream(ids: pd.Series) -> np.ndarray:
    """The subwords of some texts in a row, after an end mark."""
    return np.concatenate([[END_ID], *(np.frombuffer(x, dtype=np.uint16) for x in ids)]).astype(np.int64)


def _pair_counts(encoded: DataFrame, before: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``(pair, n)``: how often each subword follows what ``before`` makes of the stream up to there."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                stream = _stream(batch["ids"].iloc[at : at + SLICE])
                pairs, n = np.unique(before(stream)[:-1] * IDS + stream[1:], return_counts=True)
                yield pd.DataFrame({"pair": pairs, "n": n})

    counts = encoded.select("ids").mapInPandas(count, "pair LONG, n LONG").groupBy("pair").agg(F.sum("n").alias("n"))
    return materialize(counts, "lm-pairs")


def _summed(pairs: DataFrame, cells_of: Callable[[np.ndarray], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Adds up the pairs' counts, and their number, in the cells that ``cells_of`` gives them."""

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell in np.atleast_2d(cells_of(batch["pair"].to_numpy())):
                yield pd.DataFrame({"cell": cell.astype(np.int32), "n": batch["n"]})

    found = pairs.mapInPandas(cells, "cell INT, n LONG").groupBy("cell").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    rows = found.toArrow()
    sums = np.zeros((2, size))
    sums[:, rows["cell"].to_numpy()] = rows["n"].to_numpy(), rows["kinds"].to_numpy()
    return sums[0], sums[1]


def _averaged(share: DataFrame, model: SubwordModel, passes: int, pace: float) -> Parameters:
    """Learns from each partition of ``share`` on its own and averages the changes by the subwords read."""
    sent = share.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learner, seen = Learner(sent.value), np.zeros(IDS)
        for batch in batches:
            stream = _stream(batch["ids"])
            seen += np.bincount(stream, minlength=IDS)
            for _ in range(passes):
                learner.read(stream, pace)
        if learner.step:
            # An embedding counts as often as its subword was read, so rare ones are not held back.
            weight = {n: seen[:, None] if n == "embed" else seen.sum() for n in learner.p}
            change = {n: ((a - sent.value.parameters[n]) * weight[n]).astype(np.float32) for n, a in learner.p.items()}
            yield pd.DataFrame({"change": [pickle.dumps((change, seen))]})

    def add(a: tuple[Parameters, np.ndarray], b: tuple[Parameters, np.ndarray]) -> tuple[Parameters, np.ndarray]:
        return {n: a[0][n] + b[0][n] for n in a[0]}, a[1] + b[1]

    changes = share.select("ids").mapInPandas(learn, "change BINARY").rdd.map(lambda r: pickle.loads(r["change"]))
    change, seen = changes.treeAggregate(
        ({n: np.zeros_like(a) for n, a in model.parameters.items()}, np.zeros(IDS)), add, add, depth=3
    )
    sent.unpersist()
    weight = {n: np.maximum(seen[:, None] if n == "embed" else seen.sum(), 1) for n in change}
    return {n: (a + change[n] / weight[n]).astype(np.float32) for n, a in model.parameters.items()}


def encoded_texts(rows: DataFrame, ranks: Broadcast) -> DataFrame:
    """Adds the subword ``ids`` of each ``text``, two bytes each."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cut = Subwords(ranks.value)
        for texts in batches:
            yield pd.Series([cut(words_of(t)).astype(np.uint16).tobytes() for t in texts])

    return rows.withColumn("ids", encode("text"))


def fit_subwords(encoded: DataFrame, ranks: dict[bytes, int], passes: int = 1) -> SubwordModel:
    """Learns from all rows of ``encoded``, which has ``key`` and ``ids``; attention reads them ``passes`` times."""
    begins = np.zeros(IDS, dtype=bool)
    begins[[END_ID, *(rank for token, rank in ranks.items() if token.startswith(b" "))]] = True
    neighbours = _pair_counts(encoded, lambda stream: stream)
    counts, _ = _summed(neighbours, lambda pair: pair % IDS, IDS)
    marks = _marks(counts)
    around, _ = _summed(neighbours, lambda pair: _neighbours(pair, marks), IDS * 2 * MARKS)
    class_of = _classes(around.reshape(IDS, -1).astype(np.float32), counts)
    del around
    total = int(counts.sum())
    following = _pair_counts(encoded, lambda stream: words_so_far(stream, begins))
    frequent = following.where(F.col("n") >= total * LEAST_SHARE).toArrow()
    after = _summed(following, lambda pair: pair // IDS * CLASSES + class_of[pair % IDS], CONTEXTS * CLASSES)
    after = [a.reshape(CONTEXTS, CLASSES) for a in after]
    known = _successors(begins, counts, class_of, frequent["pair"].to_numpy(), frequent["n"].to_numpy(), *after)
    for table in (neighbours, following):
        remove_materialized(table)
    model = SubwordModel(_untrained(), known)
    for i in range(ROUNDS if total else 0):
        # Shares and their parts depend on the keys alone, not on how the table is stored.
        share = encoded.where(F.pmod(F.xxhash64("key", F.lit("round")), F.lit(ROUNDS)) == i)
        parts = share.repartition(max(1, total // ROUNDS // SHARE), "key").sortWithinPartitions("key")
        model.parameters = _averaged(parts, model, passes, 1 - i / ROUNDS)
    return model


def scores(
    docs: DataFrame, is_training: str, key: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None, passes: int = 1
) -> DataFrame:
    """Per document its token counts, base score and model score.

    ``is_training`` names a boolean column; both models learn from its rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(is_training).alias("training"))
    training = rows.where("training")
    counts = materialize(
        training.select("text").mapInPandas(_word_counts, "word LONG, n LONG").groupBy("word").agg(F.sum("n").alias("n")),
        "lm-word-counts",
    )
    seen = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    n_all, distinct = seen["n"] or 0, seen["words"]
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas().sort_values("word")
    ranks = shared_ranks(spark, tokenizer_dir)
    encoded = materialize(encoded_texts(training, ranks).select("key", "ids"), "lm-subwords")
    model = fit_subwords(encoded, ranks.value, passes)
    remove_materialized(encoded)
    sent = spark.sparkContext.broadcast((model, top["word"].to_numpy(), top["n"].to_numpy()))
    log_all = float(np.log10(n_all + SMOOTHING * (distinct + 1)))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, frequent, times = sent.value
        cut = Subwords(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.iloc[start : start + 64]
                texts = [words_of(t) for t in part["text"]]
                rows = []
                for key, words in zip(part["key"], texts, strict=True):
                    hashes = np.append(_hashes(words), END)
                    at = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
                    known = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), dtype=bool)
                    base = float(np.log10(times[at[known]] + SMOOTHING).sum()) if len(frequent) else 0.0
                    rows.append((key, len(hashes), int(known.sum()), base, hashes[~known]))
                out = pd.DataFrame(rows, columns=["key", "n_tokens", "frequent", "base", "rare"])
                out["score"] = log_probabilities(model, [cut(words) for words in texts])
                yield out

    schema = "key LONG, n_tokens LONG, frequent LONG, base DOUBLE, rare ARRAY<LONG>, score DOUBLE"
    first = materialize(rows.select("key", "text").mapInPandas(scored, schema), "lm-scores")
    rare = (
        first.select("key", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("key")
        .agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_base"))
    )
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * log_all
    return first.drop("rare").join(rare, "key", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and base scores of every document, learned from nine of ten folds."""
    held_out = fold(F.col("doc_id"), 10) == 0
    found = scores(read(spark, folder, "documents").withColumn("_training", ~held_out), "_training")
    return found.withColumn("held_out", held_out)
