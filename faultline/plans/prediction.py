"""Predict which files will become bugspots, learned from past fix history.

Per repository the history is split at a cut time (by default the 80th
percentile of commit times).  Features of each file are computed from commits
before the cut; the label says whether the file had an export fix after it.
A logistic regression (Spark ML, trained in parallel over all repositories)
learns from those pairs and is then applied to features over the whole
history to score each file's chance of a future fix.

Features: commits containing the file, fixes among them, the fix ratio, and a
time-weighted fix score in which fixes near the end of the window weigh most
(weight 1 / (1 + exp(-12 t + 12)) for t in [0, 1] across the window).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from faultline.functions import messages as M
from faultline.functions.formatting import epoch_seconds
from faultline.operators.ranking import position_within
from faultline.session import checkpoint_root

FEATURES = ("commits", "fixes", "fix_ratio", "recent_fix_score")


def _weight(end: str) -> Column:
    """How much a fix at ``t`` counts in the window from ``lo`` to ``end``."""
    span = F.greatest(F.col(end) - F.col("lo"), F.lit(1))
    return 1.0 / (1.0 + F.exp(-12.0 * ((F.col("t") - F.col("lo")) / span) + 12.0))


def _features(counts: DataFrame, window: str) -> DataFrame:
    """(repo, filename, label) with the features of one ``window``, for files with a commit in it."""
    out = counts.where(F.col(f"{window}.commits") > 0).select("repo", "filename", "label", f"{window}.*")
    return out.withColumn("fix_ratio", F.col("fixes") / F.col("commits"))


def file_counts(commits: DataFrame, file_paths: DataFrame, cut_quantile: float = 0.8) -> DataFrame:
    """(repo, filename, early, whole, label): each file's counts before the cut and over all time.

    Windows and weights are worked out on the commits, so the file rows are read and
    combined once for both windows.
    """
    files = file_paths.select("repo", F.col("commit_hash").alias("hash"), F.col("name").alias("filename"))
    dated = commits.groupBy("repo", "hash").agg(
        F.bool_or(M.export_fix("message")).alias("is_fix"), F.max(epoch_seconds("commit_timestamp")).alias("t")
    )
    dated = dated.where(F.col("t").isNotNull()).join(files.select("repo", "hash").distinct(), ["repo", "hash"], "left_semi")
    bounds = dated.groupBy("repo").agg(
        F.min("t").alias("lo"), F.percentile_approx("t", cut_quantile, 10000).alias("cut"), F.max("t").alias("hi")
    )
    dated = dated.join(bounds, "repo").select(
        "repo", "hash", "is_fix", (F.col("t") <= F.col("cut")).alias("is_early"), _weight("cut").alias("early"), _weight("hi").alias("whole")
    )
    rows = files.join(dated, ["repo", "hash"]).dropDuplicates(["repo", "hash", "filename"])

    def counts(name: str, inside: Column) -> Column:
        fix = inside & F.col("is_fix")
        return F.struct(
            F.count_if(inside).cast("double").alias("commits"),
            F.count_if(fix).cast("double").alias("fixes"),
            F.sum(F.when(fix, F.col(name)).otherwise(F.lit(0.0))).alias("recent_fix_score"),
        ).alias(name)

    later = F.count_if(~F.col("is_early") & F.col("is_fix")) > 0
    return rows.groupBy("repo", "filename").agg(
        counts("early", F.col("is_early")), counts("whole", F.lit(True)), later.cast("double").alias("label")
    )


def training_set(commits: DataFrame, file_paths: DataFrame, cut_quantile: float = 0.8) -> DataFrame:
    """Per file: features before the cut and ``label`` (1.0 if fixed after it)."""
    return _features(file_counts(commits, file_paths, cut_quantile), "early")


def fit(train: DataFrame, reg_param: float = 0.01):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param).fit(assembler.transform(train))
    return assembler, model


def score(assembler, model, features: DataFrame) -> DataFrame:
    scored = model.transform(assembler.transform(features))
    return scored.withColumn("fix_probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def bugspot_prediction(commits: DataFrame, file_paths: DataFrame, limit: int | None = None) -> DataFrame:
    """Per repository, every file by its chance to get a fix next, or the first ``limit`` of them."""
    checkpoint_root(commits.sparkSession)
    # One row per file; training reads it many times.
    counts = file_counts(commits, file_paths).checkpoint()
    assembler, model = fit(_features(counts, "early"))
    scored = score(assembler, model, _features(counts, "whole").drop("label"))
    top = position_within(scored, ["repo"], [F.col("fix_probability").desc(), F.col("filename").asc()])
    top = top.withColumnRenamed("position", "rank")
    if limit is not None:
        top = top.where(F.col("rank") <= limit)
    return top.select(
        "repo",
        "filename",
        F.col("commits").cast("long").alias("commits"),
        F.col("fixes").cast("long").alias("fixes"),
        "recent_fix_score",
        "fix_probability",
        "rank",
    )
