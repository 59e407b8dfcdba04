"""Parsing rules of the movie table and the three reports on small catalogs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelcount.operators.catalog import build_catalog, classify_lines, drop_headers, split_records
from reelcount.operators.reports import genre_counts, tagged_report_counts, word_counts, year_counts
from tests.catalog_samples import (
    EDGE_LINES,
    FATAL_LINES,
    GOLDEN_GENRES,
    GOLDEN_LINES,
    GOLDEN_WORDS,
    GOLDEN_YEARS,
    HEADER_LINES,
)


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def as_dict(df, key):
    return {r[key]: r["n"] for r in df.collect()}


def test_golden_reports(spark):
    movies = build_catalog(lines_df(spark, GOLDEN_LINES))
    assert as_dict(genre_counts(movies), "genre") == GOLDEN_GENRES
    assert as_dict(year_counts(movies), "year") == GOLDEN_YEARS
    assert as_dict(word_counts(movies, "title", 0), "word") == GOLDEN_WORDS


def test_threshold_is_strict(spark):
    movies = build_catalog(lines_df(spark, GOLDEN_LINES))
    assert as_dict(word_counts(movies, "title", 2), "word") == {"harbor": 3, "night": 3}
    assert word_counts(movies, "title", 3).count() == 0


def test_edge_lines_parse_as_specified(spark):
    movies = build_catalog(lines_df(spark, [e[0] for e in EDGE_LINES])).collect()
    assert len(movies) == len(EDGE_LINES)
    for (line, title, year, genres, _), row in zip(EDGE_LINES, movies, strict=True):
        assert (row.title, row.year, [g.lower() for g in row.genres]) == (title, year, genres), line


def test_edge_lines_words(spark):
    df = lines_df(spark, [e[0] for e in EDGE_LINES])
    want = {}
    for *_, words in EDGE_LINES:
        for w in words:
            want[w] = want.get(w, 0) + 1
    assert as_dict(word_counts(build_catalog(df), "title", None), "word") == want


def test_ids_are_signed_64_bit(spark):
    rows = build_catalog(lines_df(spark, ["+7,A (2001),x", "007,B (2001),x", "-9223372036854775808,C,x"])).collect()
    assert [r.movie_id for r in rows] == [7, 7, -9223372036854775808]


def test_headers_anywhere_are_skipped(spark):
    values = [*GOLDEN_LINES, *HEADER_LINES, GOLDEN_LINES[1]]
    assert build_catalog(lines_df(spark, values)).count() == len(GOLDEN_LINES)


@pytest.mark.parametrize("line", FATAL_LINES)
def test_malformed_line_fails_every_report(spark, line):
    movies = build_catalog(lines_df(spark, [*GOLDEN_LINES, line]))
    for report in (genre_counts(movies), year_counts(movies), word_counts(movies)):
        with pytest.raises(Exception, match="malformed catalog line"):
            report.collect()


def test_null_line_is_malformed(spark):
    df = spark.createDataFrame([("1,A (2001),x",), (None,)], "value string")
    with pytest.raises(Exception, match="malformed catalog line"):
        build_catalog(df).count()
    kinds = sorted(r.kind for r in classify_lines(df).collect())
    assert kinds == ["malformed", "record"]


def test_validation_survives_column_pruning(spark):
    movies = build_catalog(lines_df(spark, [*GOLDEN_LINES, "x,y,z"]))
    with pytest.raises(Exception, match="malformed catalog line"):
        movies.select(F.lit(1)).count()


def test_classify_lines(spark):
    values = [*GOLDEN_LINES, *HEADER_LINES, *FATAL_LINES]
    kinds = {r.value: r.kind for r in classify_lines(lines_df(spark, values)).collect()}
    assert {v for v, k in kinds.items() if k == "header"} == {GOLDEN_LINES[0], *HEADER_LINES}
    assert {v for v, k in kinds.items() if k == "malformed"} == set(FATAL_LINES)


def test_split_records_keeps_raw_fields(spark):
    rows = split_records(lines_df(spark, ['4,"Up, The (2009)","Drama|War",x,', "2,,Drama"])).collect()
    assert [(r.movie_id, r.title_field, r.genre_field, r.n_extra) for r in rows] == [
        (4, '"Up, The (2009)"', '"Drama|War"', 1),
        (2, "", "Drama", 0),
    ]


def test_drop_headers_keeps_lowercase_header(spark):
    kept = drop_headers(lines_df(spark, ["movieId,a", "movieid,a", "1,a,b"])).collect()
    assert [r.value for r in kept] == ["movieid,a", "1,a,b"]


def test_single_pass_equals_separate_reports(spark):
    movies = build_catalog(lines_df(spark, [*GOLDEN_LINES, *[e[0] for e in EDGE_LINES]]))
    tagged = {(r.report, r.key): r.n for r in tagged_report_counts(movies, 1).collect()}
    want = {("genre", r.genre): r.n for r in genre_counts(movies).collect()}
    want |= {("year", str(r.year)): r.n for r in year_counts(movies).collect()}
    want |= {("word", r.word): r.n for r in word_counts(movies, "title", 1).collect()}
    assert tagged == want


def test_invariants_on_landed_catalog(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/catalog_lines.parquet")
    movies = build_catalog(raw)
    n_records = movies.count()
    assert year_counts(movies).agg(F.sum("n")).first()[0] == n_records
    n_items = movies.agg(F.sum(F.size("genres"))).first()[0]
    assert genre_counts(movies).agg(F.sum("n")).first()[0] == n_items
    shuffled = build_catalog(raw.repartition(7))
    assert sorted(genre_counts(shuffled).collect()) == sorted(genre_counts(movies).collect())
    low = {r.word for r in word_counts(movies, "title", 50).collect()}
    high = {r.word for r in word_counts(movies, "title", 150).collect()}
    assert high <= low


def test_report_plans_stay_in_the_jvm(spark, data_root):
    movies = build_catalog(spark.read.parquet(f"{data_root}/sf0.01/catalog_lines.parquet"))
    for report in (genre_counts(movies), year_counts(movies), word_counts(movies)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert plan.count("Exchange") == 1
        assert "ReadSchema: struct<value:string>" in plan
        assert plan.count("regexp_extract_all") == 1


def test_step_operators_compose_to_the_catalog(spark):
    from reelcount.operators.catalog import extract_years, split_genres, strip_years, unquote_titles, validate_records

    raw = split_records(lines_df(spark, [e[0] for e in EDGE_LINES]))
    steps = (
        raw.withColumnRenamed("title_field", "title")
        .transform(unquote_titles)
        .transform(extract_years)
        .transform(strip_years)
        .transform(split_genres)
    )
    got = [(r.title, r.year, [g.lower() for g in r.genres]) for r in steps.collect()]
    assert got == [(e[1], e[2], e[3]) for e in EDGE_LINES]
    assert validate_records(lines_df(spark, GOLDEN_LINES)).count() == len(GOLDEN_LINES) - 1
    with pytest.raises(Exception, match="malformed catalog line"):
        validate_records(lines_df(spark, [*GOLDEN_LINES, "bad"])).count()


def test_token_steps_compose_to_the_word_report(spark):
    from reelcount.operators.catalog import drop_genreless
    from reelcount.operators.counts import count_by_key
    from reelcount.operators.text import drop_short_words, explode_tokens, normalize_words

    movies = build_catalog(lines_df(spark, [*GOLDEN_LINES, *[e[0] for e in EDGE_LINES]]))
    words = explode_tokens(movies, "title").transform(normalize_words).transform(drop_short_words)
    assert as_dict(count_by_key(words, "word"), "word") == as_dict(word_counts(movies, "title", None), "word")
    assert drop_genreless(movies).count() == movies.count() - 1


@pytest.mark.parametrize(
    "line,title,year",
    [
        ("1,Film (-000),x", "Film (-000)", 0),
        ("2,(1995),x", "(1995)", 1995),
        ("3,1995),x", "1995)", 1995),
        ("4,995),x", "995)", 0),
        ("5,\U0001f600 (1995),x", "\U0001f600", 1995),
        ("6,Film 199\U0001f600),x", "Film 199\U0001f600)", 0),
        ("7,Tab\t(2001),x", "Tab\t(2001)", 2001),
        ('8,"Quote (19""95)",x', "Quote", 1995),
        ("9,Ascii (١٩٩٥),x", "Ascii (١٩٩٥)", 0),
    ],
)
def test_year_positions_follow_utf16_units(spark, line, title, year):
    # Made-up titles probing the positional year rule.
    row = build_catalog(lines_df(spark, [line])).first()
    assert (row.title, row.year) == (title, year)
