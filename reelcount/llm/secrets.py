"""Secret scanning: known credential forms, plus strings that look random.

Three known forms are found by pattern. Other long strings of letters and
digits are put through a battery of randomness tests. Separators are taken out
first. The alphabet is inferred from the characters present: hex, letters of one
case or both, and the same with digits or with base32's. Its letters stand in the
order of their frequency in ordinary text, so that words, names and paths crowd
at its front. The tests are chi-squared uniformity over the alphabet's quarters,
the same for a trend along it, runs above and below the middle, and serial
correlation.
Within each band of lengths, Benjamini-Hochberg's procedure dismisses strings
as structured; it bounds the share of truly random strings among those
dismissed. What is not dismissed is reported as ``random``.

Spans count characters from 0, end exclusive. Only DataFrame functions run.
Spans are found inside each row, so no text is shuffled.

Defined cases: null texts have no spans. Repeated rows are scanned alike.
A ``random`` span that overlaps a known form is left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcount.llm.common import read

ASSIGNMENT = r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
NAMES = ("passw", "secret", "token", "apikey", "api_key")
ACCESS_KEY = r"(AKIA[A-Z0-9]{12,})"
HEX_RUN = r"([0-9a-f]{32,})"
#: A long string with a letter, between characters that cannot belong to it.
CANDIDATE = r"((?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2})"
#: So many letters and digits are needed to tell whether they are random.
FEWEST_TESTED = 16
KINDS = ("assign", "access", "hex", "random")
SHORTEST_ASSIGNED = 8
FALSE_DISMISSALS = 0.02

HEX = "0123456789abcdef"
#: English letters by falling frequency.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz"
DIGITS = "0123456789"
#: Alphabets by the characters that a string is made of; the first one that fits is taken.
ALPHABETS = (
    ("^[0-9a-f]+$", HEX),
    ("^[a-z]+$", LETTERS),
    ("^[a-z2-7]+$", LETTERS + "234567"),
    ("^[a-z0-9]+$", LETTERS + DIGITS),
    ("^[A-Za-z]+$", LETTERS + LETTERS.upper()),
)
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _matches(text: Column, hint: Column, pattern: str, kind: int, value_group: int = 1) -> Column:
    """All matches as spans. The text between matches gives their positions.

    ``hint`` is a cheap test that every text with a match passes.
    """
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, i: Column) -> Column:
        begin = done["at"] + F.length(F.get(between, i))
        end = begin + F.length(F.get(whole, i))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.get(value, i).alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span.cast(SPAN))).alias("spans"))

    found = F.aggregate(F.sequence(F.lit(0), F.size(whole) - 1), start, step, lambda done: done["spans"])
    return F.when(hint & text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def known_forms(text: Column) -> Column:
    """Spans of assignments, access keys and long hex runs, by start and kind."""
    named = reduce(or_, [F.contains(F.lower(text), F.lit(name)) for name in NAMES])
    assigned = F.filter(_matches(text, named, ASSIGNMENT, 0, 2), lambda s: F.length(s["value"]) >= SHORTEST_ASSIGNED)
    access = _matches(text, F.contains(text, F.lit("AKIA")), ACCESS_KEY, 1)
    return F.array_sort(F.concat(assigned, access, _matches(text, F.lit(True), HEX_RUN, 2)))


def _upper_tail(z: Column) -> Column:
    """The normal distribution's upper tail, to about seven digits (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even if it is used for each element of a list."""
    return F.transform(F.array(value), use)[0]


def _alphabet(plain: Column) -> Column:
    alphabet = F.lit(LETTERS + LETTERS.upper() + DIGITS)
    for form, letters in reversed(ALPHABETS):
        alphabet = F.when(plain.rlike(form), letters).otherwise(alphabet)
    return alphabet


def _randomness(value: Column) -> Column:
    """``(band, p)``: the length band and the p-value of the battery for a truly random string."""
    bare = F.regexp_replace(value, "[^A-Za-z0-9]", "")
    # Case says nothing where there is only one, or a single capital in front.
    plain = F.when(bare.rlike("^[A-Z]?[a-z0-9]*$|^[A-Z0-9]*$"), F.lower(bare)).otherwise(bare)

    def tested(x: Column) -> Column:
        n, k, codes = x["n"], x["k"], x["codes"]

        def in_quarter(q: int) -> Column:
            return F.size(F.filter(codes, lambda c: F.floor(4 * c / k) == q)).cast("double")

        chi2 = 4 / n * sum(in_quarter(q) * in_quarter(q) for q in range(4)) - n
        uniform = _upper_tail((F.pow(F.greatest(chi2, F.lit(0.0)) / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / math.sqrt(2 / 27))
        centre = (k - 1) / 2
        mean = F.aggregate(codes, F.lit(0.0), lambda s, c: s + c) / n
        trend = 2 * _upper_tail(F.abs(mean - centre) / F.sqrt((k * k - 1) / 12 / n))
        pairs = F.zip_with(F.slice(codes, F.lit(1), n - 1), F.slice(codes, F.lit(2), n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] * 2 < k) != (p["b"] * 2 < k)))
        runs = 2 * _upper_tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - centre) * (p["b"] - centre))
        serial = 2 * _upper_tail(F.abs(product / ((k * k - 1) / 12)) / F.sqrt(n - 1))
        p = F.greatest(F.least(F.lit(1.0), 4 * F.least(uniform, trend, runs, serial)), F.lit(1e-30))
        # Steps of one per cent, rounded up, keep the distinct values few when they are counted.
        return F.struct(F.floor(F.log2(n)).cast("int").alias("band"), F.exp(F.ceil(100 * F.log(p)) / 100).alias("p"))

    def coded(p: Column) -> Column:
        codes = F.transform(F.split(p["plain"], ""), lambda c: (F.position(c, p["alphabet"]) - 1).cast("double"))
        n, k = (F.length(p[name]).cast("double").alias(to) for name, to in (("plain", "n"), ("alphabet", "k")))
        return F.struct(n, k, codes.alias("codes"))

    known = _bound(plain, lambda p: F.struct(p.alias("plain"), _alphabet(p).alias("alphabet")))
    return _bound(_bound(known, coded), tested)


def _candidates(text: Column) -> Column:
    found = F.filter(
        _matches(text, F.lit(True), CANDIDATE, 3),
        lambda s: F.length(F.regexp_replace(s["value"], "[^A-Za-z0-9]", "")) >= FEWEST_TESTED,
    )
    return F.transform(
        found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _randomness(s["value"]).alias("test"))
    )


def dismissal_levels(docs: DataFrame, text: str = "text") -> dict[int, float]:
    """Per length band, the largest p-value at which a string is dismissed as structured.

    Strings are counted per band and p-value before they are ranked, so the
    ranking sees at most some thousand rows a band.
    """
    counted = (
        docs.select(F.explode(_candidates(F.coalesce(F.col(text), F.lit("")))["test"]).alias("t"))
        .groupBy("t.band", "t.p")
        .agg(F.count("*").alias("n"))
    )
    band = Window.partitionBy("band")
    ranked = counted.select(
        "band", "p", F.sum("n").over(band.orderBy("p")).alias("rank"), F.sum("n").over(band).alias("total")
    )
    kept = ranked.where(F.col("p") <= FALSE_DISMISSALS * F.col("rank") / F.col("total"))
    return {r["band"]: r["p"] for r in kept.groupBy("band").agg(F.max("p").alias("p")).collect()}


def secret_spans(text: Column, levels: dict[int, float]) -> Column:
    """All spans ``(start, kind, end)`` of a text, by start and kind."""
    text = F.coalesce(text, F.lit(""))
    level = F.lit(0.0)
    known = known_forms(text)

    def random_looking(c: Column) -> Column:
        limit = level
        for band, p in sorted(levels.items()):
            limit = F.when(c["test"]["band"] == band, F.lit(p)).otherwise(limit)
        clear = ~F.exists(known, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
        return (c["test"]["p"] > limit) & clear

    added = F.filter(_candidates(text), random_looking)

    def short(s: Column, kind: Column) -> Column:
        return F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"))

    return F.array_sort(
        F.concat(F.transform(known, lambda s: short(s, s["kind"])), F.transform(added, lambda s: short(s, F.lit(3))))
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans give one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        fresh = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out")
        )

    def rest(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets."""
    docs = read(spark, folder, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text"), dismissal_levels(docs)).alias("found"))
    known = F.filter("found", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in range(3)],
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
