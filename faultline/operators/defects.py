"""Defects over time: how long they live, which release fixes them and whether they return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions import messages as M
from faultline.functions.formatting import epoch_seconds
from faultline.operators.graph import BLOCK_COMMITS, least_values
from faultline.operators.history import commit_records, distinct_commits
from faultline.operators.ranking import position_within, top_per_group
from faultline.operators.scoring import bugspot_order
from faultline.operators.trees import changed_files

TAGS_PREFIX = "refs/tags/"
SHORTEST_HASH = 7
# A fix or revert word, then the full or shortened hash of the commit it is about.
NAMED_COMMIT = (
    r"(?i)(?<![a-z0-9])(?:fix|fixes|fixed|revert|reverts|reverted):?\s+(?:commit\s+)?"
    r"([0-9a-f]{7,40})(?![a-z0-9])"
)


def release_fixes(
    git_refs: DataFrame, commit_log: DataFrame, commit_parents: DataFrame, block_commits: int = BLOCK_COMMITS
) -> DataFrame:
    """Per release tag, the commits and export fixes that no earlier release contains.

    Releases are ordered by the time of the tagged commit, then by name.  A release contains
    all that its commit builds on, through every parent, so a commit ships in the first
    release that reaches it.  A release without anything new has zeros; tags of commits
    outside the log are left out.
    """
    commits = commit_records(commit_log)
    tags = git_refs.where(F.col("ref").startswith(TAGS_PREFIX)).select("repo", "ref", "hash").distinct()
    tags = tags.join(commits.select("repo", "hash", F.col("commit_timestamp").alias("released_at")), ["repo", "hash"])
    releases = position_within(tags, ["repo"], [F.col("released_at").asc(), F.col("ref").asc()], name="value")
    seeds = releases.groupBy("repo", "hash").agg(F.min("value").alias("value"))
    shipped = least_values(seeds, commit_log, commit_parents, 0, block_commits)
    fixes = commits.select("repo", "hash", M.export_fix("message").alias("is_fix"))
    counts = shipped.join(fixes, ["repo", "hash"]).groupBy("repo", "value").agg(
        F.count(F.lit(1)).alias("commits"), F.count_if("is_fix").alias("fixes")
    )
    return releases.join(counts, ["repo", "value"], "left").select(
        "repo", "ref", "hash", "released_at", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("commits", "fixes")]
    )


def named_fixes(commit_log: DataFrame, commit_notes: DataFrame) -> DataFrame:
    """(repo, hash, fixed_hash): commits whose message or notes say that they fix or revert another.

    A shortened hash counts if exactly one commit of the repository begins with it.
    """
    texts = commit_log.select("repo", "hash", F.col("message").alias("text")).unionByName(
        commit_notes.select("repo", "hash", F.col("note").alias("text"))
    )
    names = texts.select(
        "repo", "hash", F.explode(F.regexp_extract_all("text", F.lit(NAMED_COMMIT), 1)).alias("name")
    ).select("repo", "hash", F.lower("name").alias("name")).distinct()
    start = F.substring("name", 1, SHORTEST_HASH).alias("start")
    known = commit_log.select("repo", F.col("hash").alias("fixed_hash")).distinct()
    known = known.withColumn("start", F.substring("fixed_hash", 1, SHORTEST_HASH))
    meant = (
        names.select("repo", "name", start)
        .distinct()
        .join(known, ["repo", "start"])
        .where(F.col("fixed_hash").startswith(F.col("name")))
        .groupBy("repo", "name")
        .agg(F.min("fixed_hash").alias("fixed_hash"), F.count(F.lit(1)).alias("n"))
        .where("n = 1")
    )
    return names.join(meant, ["repo", "name"]).select("repo", "hash", "fixed_hash").distinct()


def fix_latency(commit_log: DataFrame, commit_notes: DataFrame) -> DataFrame:
    """Per repository, the time from a commit to the first later commit that says it fixes it.

    The median comes from positions in a distributed sort, so no task holds a repository.
    """
    times = commit_records(commit_log).select("repo", "hash", epoch_seconds("commit_timestamp").alias("at"))
    fixed = times.select("repo", F.col("hash").alias("fixed_hash"), F.col("at").alias("since"))
    lives = (
        named_fixes(commit_log, commit_notes)
        .join(times, ["repo", "hash"])
        .join(fixed, ["repo", "fixed_hash"])
        .where("at > since")
        .groupBy("repo", "fixed_hash")
        .agg(F.min(F.col("at") - F.col("since")).alias("seconds"))
    )
    placed = position_within(lives, ["repo"], [F.col("seconds").asc(), F.col("fixed_hash").asc()], name="place")
    totals = placed.groupBy("repo").agg(F.count(F.lit(1)).alias("fixed_commits"), F.avg("seconds").alias("mean_seconds"))
    middle = F.abs(2 * F.col("place") - F.col("fixed_commits") - 1) <= 1
    medians = placed.join(totals, "repo").where(middle).groupBy("repo").agg(F.avg("seconds").alias("median_seconds"))
    return totals.join(medians, "repo").select("repo", "fixed_commits", "mean_seconds", "median_seconds")


def bugspot_backtest(
    commit_log: DataFrame, commit_parents: DataFrame, tree_entries: DataFrame, limit: int = 10
) -> DataFrame:
    """How many of the files named from the fixes of earlier years are fixed again in a year.

    Per repository and UTC year: the ``limit`` files with most fixes before that year are the
    forecast, and the files that the year's own fixes change are what came true.  Years
    without a forecast or without fixes have no row.
    """
    fixes = distinct_commits(commit_log).where(M.opt_in_fix("message")).select("repo", F.col("hash").alias("commit_hash"))
    years = commit_records(commit_log).select(
        "repo", F.col("hash").alias("commit_hash"), F.year("commit_timestamp").alias("year")
    )
    changes = changed_files(commit_log, commit_parents, tree_entries).select("repo", "commit_hash", "name")
    fixed = (
        changes.join(fixes.join(years, ["repo", "commit_hash"]).where("year is not null"), ["repo", "commit_hash"])
        .groupBy("repo", "year", F.col("name").alias("filename"))
        .agg(F.count(F.lit(1)).alias("fixes"))
        .checkpoint()
    )
    totals = fixed.groupBy("repo", "year").agg(F.count(F.lit(1)).alias("fixed_files"))
    # A file has one row per year, and a repository few years, so this stays a small multiple.
    past = (
        fixed.withColumnRenamed("year", "past")
        .join(totals.select("repo", "year"), "repo")
        .where("past < year")
        .groupBy("repo", "year", "filename")
        .agg(F.sum("fixes").alias("fixes_count"))
    )
    forecast = top_per_group(past, ["repo", "year"], bugspot_order(), limit)
    came_true = fixed.select("repo", "year", "filename", F.lit(1).alias("hit"))
    hits = forecast.join(came_true, ["repo", "year", "filename"], "left").groupBy("repo", "year").agg(
        F.count(F.lit(1)).alias("forecast_files"), F.count("hit").alias("hits")
    )
    return hits.join(totals, ["repo", "year"]).select(
        "repo", "year", "forecast_files", "fixed_files", "hits", (F.col("hits") / F.col("forecast_files")).alias("hit_rate")
    )
