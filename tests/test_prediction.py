"""The bugspot predictor beats chance on held-out repositories."""

import os
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from faultline.plans import prediction
from faultline.sources.tables import read_store
from tests.conftest import frame


def test_held_out_auc(spark, data_dir):
    store = read_store(spark, os.path.join(data_dir, "sf0.01"))
    data = prediction.training_set(store.commits, store.file_paths)
    held_out = F.abs(F.hash("repo")) % 3 == 0
    train, test = data.where(~held_out), data.where(held_out)
    assembler, model = prediction.fit(train)
    scored = model.transform(assembler.transform(test))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert test.count() > 0 and auc > 0.55


def test_report_shape(spark, data_dir):
    store = read_store(spark, os.path.join(data_dir, "sf0.001"))
    out = prediction.bugspot_prediction(store.commits, store.file_paths)
    rows = out.collect()
    assert rows and all(0.0 <= r["fix_probability"] <= 1.0 for r in rows)
    per_repo = {}
    for r in rows:
        per_repo.setdefault(r["repo"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_repo.values())
    assert len(rows) == store.file_paths.join(store.commits.select("repo", F.col("hash").alias("commit_hash")), ["repo", "commit_hash"]).select("repo", "name").distinct().count()
    top = prediction.bugspot_prediction(store.commits, store.file_paths, limit=3).collect()
    assert {(r["repo"], r["filename"]) for r in top} == {(r["repo"], r["filename"]) for r in rows if r["rank"] <= 3}


def test_both_windows_come_from_one_count(spark):
    """Commits and files are made up for the test; the cut falls on the fourth of five days."""
    messages = ["start", "fix a", "more", "more", "fix b"]
    commits = [("acme/app", f"c{i}", "a@x", "a@x", "", text, datetime(2024, 1, 1 + i)) for i, text in enumerate(messages)]
    held = {"a": [0, 1, 1], "b": [0, 4], "late": [4], "all": range(5)}  # one row is repeated
    files = [("acme/app", f"c{i}", name) for name, at in held.items() for i in at]
    counts = prediction.file_counts(frame(spark, commits, "commits"), spark.createDataFrame(files, "repo string, commit_hash string, name string"))
    got = {r["filename"]: (r["early"][:2], r["whole"][:2], r["label"]) for r in counts.collect()}
    assert got == {
        "a": ((2, 1), (2, 1), 0),
        "b": ((1, 0), (2, 1), 1),
        "late": ((0, 0), (1, 1), 1),
        "all": ((4, 1), (5, 2), 1),
    }
