"""Jobs that write tables: quarantine, movie table, snapshot, model, log
compaction and the command line."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelcount.__main__ import main
from reelcount.operators.bayes import NaiveBayesModel, fit_naive_bayes, predict_naive_bayes
from reelcount.plans import lines
from tests.catalog_samples import GOLDEN_LINES


def test_quarantine_inbox_splits_in_one_write(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    source = f"{folder}/catalog_inbox.parquet"
    out = lines.quarantine_inbox(spark, source, f"{scratch}/inbox")
    good = spark.read.parquet(out["records"])
    bad = spark.read.parquet(out["quarantine"])
    total = spark.read.parquet(source)
    headers = total.where(F.col("value").startswith("movieId,")).count()
    assert good.count() + out["n_quarantined"] + headers == total.count()
    assert out["n_quarantined"] == lines.catalog_line_check(spark, folder).count() > 0
    want = lines.inbox_quarantine_build(spark, folder)
    got = good.select("path", "line_no", "movie_id", "title", "year", "genres")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_model_round_trip(spark, scratch):
    # Made-up labels and words for the test.
    ex = spark.createDataFrame([("x", ["aaaa", "bbbb"]), ("y", ["cccc"])], "label string, words array<string>")
    model = fit_naive_bayes(ex)
    model.save(f"{scratch}/model")
    loaded = NaiveBayesModel.load(spark, f"{scratch}/model")
    rows = spark.createDataFrame([(1, ["aaaa"]), (2, ["cccc", "cccc"])], "id long, words array<string>")
    got = sorted(map(tuple, predict_naive_bayes(loaded, rows, "id").collect()))
    want = sorted(map(tuple, predict_naive_bayes(model, rows, "id").collect()))
    assert got == want and [g[1] for g in got] == ["x", "y"]

def test_command_line(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(GOLDEN_LINES) + "\n")
    main(["year", f"{scratch}/in", f"{scratch}/out"])
    parts = [p for p in os.listdir(f"{scratch}/out") if p.startswith("part-")]
    assert len(parts) == 1
    assert open(f"{scratch}/out/{parts[0]}", encoding="utf-8").read() == "0\t1\n1987\t1\n1995\t2\n2001\t2\n"
    with pytest.raises(SystemExit):
        main(["decade", f"{scratch}/in", f"{scratch}/out2"])
    main(["all", f"{scratch}/in", f"{scratch}/all", "--threshold", "2"])
    assert sorted(os.listdir(f"{scratch}/all")) == ["genre", "word", "year"]
