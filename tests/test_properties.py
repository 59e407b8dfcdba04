"""The Spark parser against a plain-Python statement of the same rules, on
seeded random lines built from the characters that matter: commas, quotes,
pipes, signs, digits, parentheses, white space of every kind, accented and
non-BMP letters."""

from __future__ import annotations

import random
import re

from reelcount.functions import text as T
from reelcount.operators.catalog import build_catalog, classify_lines
from reelcount.operators.reports import word_counts

# Made-up alphabets for random catalog lines.
TITLE_CHARS = list("abcXYZ019 ()+-,\"'|\t\x0b\x0c\xa0éİ") + ["\U0001f600", "1995", " (2001)", " (0)", "(-123)"]
GENRE_CHARS = list("DramWar |,\" ") + ["Drama", "||", "(no genres listed)"]
INT64 = (-(2**63), 2**63 - 1)


def random_line(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.05:
        return "movieId," + "".join(rng.choice(TITLE_CHARS) for _ in range(rng.randint(0, 6)))
    ident = rng.choice(["", "+", "-", " ", '"']) + str(rng.choice([rng.randint(0, 10**6), 2**63, 2**63 - 1, 7]))
    if rng.random() < 0.05:
        ident = rng.choice(["x1", "1.5", "", " 7"])
    title = "".join(rng.choice(TITLE_CHARS) for _ in range(rng.randint(0, 12)))
    genres = "".join(rng.choice(GENRE_CHARS) for _ in range(rng.randint(0, 6)))
    tail = rng.choice(["", "", ",extra", ",", ",,"])
    return f"{ident},{title},{genres}{tail}"


def split_outside_quotes(line: str) -> list[str]:
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def is_malformed(line: str) -> bool:
    if line.count('"') % 2 or not re.match(r"[+-]?[0-9]+,", line):
        return True
    fields = split_outside_quotes(line)
    if not INT64[0] <= int(fields[0]) <= INT64[1]:
        return True
    return "".join(fields[2:]) == ""


def positional_year(title: str) -> int:
    units = title.encode("utf-16-le")
    n = len(units) // 2
    if n < 5:
        return 0
    try:
        four = units[(n - 5) * 2 : (n - 1) * 2].decode("utf-16-le")
    except UnicodeDecodeError:
        return 0
    return int(four) if re.fullmatch(r"[+-]?[0-9]+", four) and len(four) == 4 else 0


def genre_items(field: str) -> list[str]:
    if field == "":
        return [""]
    items = field.split("|")
    while items and items[-1] == "":
        items.pop()
    return items


def parse(line: str):
    fields = split_outside_quotes(line)
    raw = fields[1].replace('"', "")
    year = positional_year(raw)
    return int(fields[0]), raw.replace(f" ({year})", ""), year, genre_items(fields[2])


def words(title: str) -> list[str]:
    out = [re.sub(r"[^a-z0-9]", "", t.lower()) for t in re.findall(r"[^ \t\n\r\f]+", title)]
    return [w for w in out if len(w) >= 4]


def sample_lines(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [random_line(rng) for _ in range(n)]


def test_classification_matches_the_rules(spark):
    lines = sample_lines(1, 3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i long, value string")
    got = {r.i: r.kind for r in classify_lines(df).select("i", "kind").collect()}
    for i, line in enumerate(lines):
        want = "header" if line.startswith("movieId,") else ("malformed" if is_malformed(line) else "record")
        assert got[i] == want, line
    assert {"header", "record", "malformed"} <= set(got.values())


def test_parsing_matches_the_rules(spark):
    lines = [v for v in sample_lines(2, 4000) if not v.startswith("movieId,") and not is_malformed(v)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i long, value string")
    got = {r.i: (r.movie_id, r.title, r.year, list(r.genres)) for r in build_catalog(df, keep=("i",)).collect()}
    assert len(got) == len(lines) > 1000
    for i, line in enumerate(lines):
        assert got[i] == parse(line), line
    counted = {r.word: r.n for r in word_counts(build_catalog(df), "title", None).collect()}
    want: dict[str, int] = {}
    for line in lines:
        for w in words(parse(line)[1]):
            want[w] = want.get(w, 0) + 1
    assert counted == want


def test_counted_words_come_from_one_pattern(spark, capsys):
    rng = random.Random(3)
    titles = ["".join(rng.choices([*TITLE_CHARS, "night", "City", "\n"], k=rng.randint(0, 12))) for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in [*titles, None]], "title string")
    found = df.select(T.words("title").alias("every"), T.kept_words("title").alias("counted"))
    for row in found.collect():
        assert row.counted == (None if row.every is None else [w for w in row.every if len(w) >= T.MIN_WORD_LENGTH])
    found.explain()
    assert "lambda" not in capsys.readouterr().out
