"""Fix flags per commit and fix counts per file: the bugspots analyses.

A file's score is the share of the distinct commits containing it that are
fixes.  Plan shape (one scan per input, three exchanges):

1. commits -> one row per (repo, hash) with a fix flag per pattern
   (``bool_or``: a hash is a fix if any of its stored rows is), partially
   aggregated before the shuffle;
2. file rows join those flags on (repo, hash) - both sides hash-partitioned on
   the commit key, never on ``repo`` alone, so a very large repository spreads
   over all tasks;
3. repeated (repo, hash, path) rows collapse inside the join's partitions, and
   one aggregate per (repo, path) yields every count with ``count_if``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import messages as M
from faultline.functions.formatting import ratio
from faultline.operators.ranking import position_within, top_per_group


def commit_flags(commits: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """One row per (repo, hash) with a boolean column per entry of ``flags``.

    Each flag expression reads the commit's ``message``; a hash is flagged when
    any of its rows is.
    """
    return commits.groupBy("repo", "hash").agg(
        *[F.bool_or(F.coalesce(expr, F.lit(False))).alias(name) for name, expr in flags.items()]
    )


def commit_fix_flags(commits: DataFrame) -> DataFrame:
    """Per stored commit: its head and whether it is a report fix and an export fix."""
    return commits.groupBy("repo", "hash").agg(
        F.any_value(M.message_head("message"), ignoreNulls=True).alias("head"),
        F.bool_or(M.report_fix("message")).alias("report_fix"),
        F.bool_or(M.export_fix("message")).alias("export_fix"),
    )


def flagged_file_rows(commits: DataFrame, file_paths: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Distinct (repo, hash, filename) of stored files whose commit is stored, with flags."""
    flagged = commit_flags(commits, flags)
    files = file_paths.select("repo", F.col("commit_hash").alias("hash"), F.col("name").alias("filename"))
    return files.join(flagged, ["repo", "hash"]).dropDuplicates(["repo", "hash", "filename"])


def file_counts(rows: DataFrame, flags: Iterable[str]) -> DataFrame:
    """Per (repo, filename): all_count and, per flag, the number of flagged hashes.

    ``rows`` holds one row per distinct (repo, hash, filename).
    """
    return rows.groupBy("repo", "filename").agg(
        F.count(F.lit(1)).alias("all_count"),
        *[F.count_if(F.col(f)).alias(f) for f in flags],
    )


def _bugspot_counts(commits: DataFrame, file_paths: DataFrame, fix: Column) -> DataFrame:
    rows = flagged_file_rows(commits, file_paths, {"is_fix": fix})
    counts = file_counts(rows, ["is_fix"]).withColumnRenamed("is_fix", "fixes_count")
    return counts.where(F.col("fixes_count") >= 1).select(
        "repo",
        "filename",
        "fixes_count",
        "all_count",
        ratio("fixes_count", "all_count").alias("bug_spot_likelihood"),
    )


def bugspot_order() -> list:
    """Report order: most fixes first, then filename (binary)."""
    return [F.col("fixes_count").desc(), F.col("filename").asc()]


def bugspots(
    commits: DataFrame,
    file_paths: DataFrame,
    limit: int = 10,
    keywords: Iterable[str] | None = None,
    match: str = "substring",
    scope: str = "message",
) -> DataFrame:
    """Per repository, the ``limit`` files in the most fix commits.

    Default fix rule: 'fi', 'close' or 'revert' anywhere in the message head.
    Files without a fix are left out; ties break by filename.
    """
    fix = M.fix_predicate("message", keywords, match=match, scope=scope)
    counts = _bugspot_counts(commits, file_paths, fix)
    return top_per_group(counts, ["repo"], bugspot_order(), limit)


def bugspots_all_files(commits: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Every file with a report fix, scored as in :func:`bugspots`, with its rank."""
    counts = _bugspot_counts(commits, file_paths, M.report_fix("message"))
    ranked = position_within(counts, ["repo"], bugspot_order(), name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int")).select(
        "repo", "filename", "fixes_count", "all_count", "bug_spot_likelihood", "rank"
    )


def custom_keyword_bugspots(
    commits: DataFrame,
    file_paths: DataFrame,
    keywords: Iterable[str],
    match: str = "substring",
    scope: str = "message",
    limit: int = 10,
) -> DataFrame:
    """Bugspots with the caller's keywords; an empty keyword list gives no rows."""
    return bugspots(commits, file_paths, limit=limit, keywords=list(keywords), match=match, scope=scope)


def file_commit_counts(commits: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Per stored path: distinct commits, report and export fixes, and both scores.

    The export score is NULL when no export fix touches the file; the report
    score is 0.0 then.
    """
    rows = flagged_file_rows(
        commits, file_paths, {"report_fixes": M.report_fix("message"), "export_fixes": M.export_fix("message")}
    )
    counts = file_counts(rows, ["report_fixes", "export_fixes"])
    return counts.select(
        "repo",
        "filename",
        "all_count",
        "report_fixes",
        "export_fixes",
        ratio("report_fixes", "all_count").alias("report_score"),
        F.when(F.col("export_fixes") > 0, ratio("export_fixes", "all_count")).alias("export_score"),
    )


def fix_commit_files(commits: DataFrame, file_paths: DataFrame) -> DataFrame:
    """The files of every report-fix commit, one row per (repo, hash, filename)."""
    rows = flagged_file_rows(commits, file_paths, {"is_fix": M.report_fix("message")})
    return rows.where("is_fix").select("repo", "hash", "filename")


def author_commit_counts(commits: DataFrame) -> DataFrame:
    """Per (repo, author_email): distinct commits, report fixes and export fixes."""
    per_commit = commits.select("repo", "author_email", "hash").distinct()
    # A hash is a fix if any of its rows is, whichever email that row carries.
    any_fix = commit_flags(commits, {"rf": M.report_fix("message"), "ef": M.export_fix("message")})
    joined = per_commit.join(any_fix, ["repo", "hash"])
    return joined.groupBy("repo", "author_email").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if("rf").alias("report_fixes"),
        F.count_if("ef").alias("export_fixes"),
    )


def file_owners(commits: DataFrame, file_paths: DataFrame, top: int = 3) -> DataFrame:
    """Per stored path: the ``top`` authors with most distinct commits touching it.

    ``all_count`` is the number of distinct stored commits containing the file
    and ``share`` the author's part of them, so a fix in a hot file can be
    routed to the people who know it.  A commit whose stored rows carry several
    author emails counts for each; rows without an email count in
    ``all_count`` but name no owner.  Ties go to the smaller email.

    Both aggregates are keyed by (repo, filename[, author_email]) and partially
    combined before their shuffles; the top-``top`` cut is planned as a group
    limit before the last exchange, so a path touched by a third of all commits
    still leaves each task as one row per author.
    """
    stored = commits.select("repo", "hash").distinct()
    files = (
        file_paths.select("repo", F.col("commit_hash").alias("hash"), F.col("name").alias("filename"))
        .join(stored, ["repo", "hash"])
        .dropDuplicates(["repo", "hash", "filename"])
    )
    totals = file_counts(files, [])
    authors = commits.where(F.col("author_email").isNotNull()).select("repo", "hash", "author_email").distinct()
    per_author = (
        files.join(authors, ["repo", "hash"])
        .groupBy("repo", "filename", "author_email")
        .agg(F.count(F.lit(1)).alias("author_commits"))
    )
    ranked = top_per_group(
        per_author, ["repo", "filename"], [F.col("author_commits").desc(), F.col("author_email")], top, "rank"
    )
    return ranked.join(totals, ["repo", "filename"]).select(
        "repo",
        "filename",
        "rank",
        "author_email",
        "author_commits",
        "all_count",
        (F.col("author_commits") / F.col("all_count")).alias("share"),
    )


def monthly_fix_rate(commits: DataFrame) -> DataFrame:
    """Per (repo, calendar month of commit time): distinct commits and the export-fix share."""
    dated = commits.where(F.col("commit_timestamp").isNotNull()).select(
        "repo", "hash", F.trunc(F.to_date("commit_timestamp"), "month").alias("month")
    )
    per_commit = dated.select("repo", "month", "hash").distinct()
    # The fix flag of a hash comes from all its rows, not only this month's.
    any_fix = commit_flags(commits, {"ef": M.export_fix("message")})
    out = per_commit.join(any_fix, ["repo", "hash"]).groupBy("repo", "month").agg(
        F.count(F.lit(1)).alias("commits"), F.count_if("ef").alias("export_fixes")
    )
    return out.withColumn("fix_share", F.col("export_fixes") / F.col("commits"))


def repository_summary(commits: DataFrame, file_paths: DataFrame, collaborators: DataFrame) -> DataFrame:
    """One overview row per repository present in commits."""
    flags = commit_flags(commits, {"ef": M.export_fix("message")}).groupBy("repo").agg(
        F.count(F.lit(1)).alias("commits"), F.count_if("ef").alias("export_fix_commits")
    )
    times = commits.groupBy("repo").agg(
        F.min("commit_timestamp").alias("first_commit"), F.max("commit_timestamp").alias("last_commit")
    )
    files = (
        file_paths.where(F.col("name").isNotNull())
        .select("repo", "name")
        .distinct()
        .groupBy("repo")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    people = (
        collaborators.where(F.col("name").isNotNull() & F.col("email").isNotNull())
        .select("repo", "name", "email")
        .distinct()
        .groupBy("repo")
        .agg(F.count(F.lit(1)).alias("people"))
    )
    out = flags.join(times, "repo").join(files, "repo", "left").join(people, "repo", "left")
    return out.select(
        "repo",
        "commits",
        F.coalesce("files", F.lit(0)).alias("files"),
        "export_fix_commits",
        F.coalesce("people", F.lit(0)).alias("people"),
        "first_commit",
        "last_commit",
    )


def files_per_commit(commits: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Distinct stored paths per stored commit; 0 for commits with none."""
    stored = commits.select("repo", "hash").distinct()
    counts = (
        file_paths.select("repo", F.col("commit_hash").alias("hash"), "name")
        .distinct()
        .groupBy("repo", "hash")
        .agg(F.count("name").alias("file_count"))
    )
    return stored.join(counts, ["repo", "hash"], "left").select(
        "repo", "hash", F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count")
    )


def _step_counts(commits: DataFrame) -> DataFrame:
    """Per step from tree to tree, the commits that make it and the fixes among them."""
    return commits.groupBy("repo", "root_key").agg(
        F.count_if("is_fix").alias("fixes_count"), F.count(F.lit(1)).alias("all_count")
    )


def bugspots_changed_files(
    commit_log: DataFrame, commit_parents: DataFrame, tree_entries: DataFrame, limit: int = 10
) -> DataFrame:
    """Opt-in bugspots: files of a commit are the files it changed, and a fix is
    a whole word (fix, fixes, fixed, close, ..., reverted) of the subject line."""
    from faultline.operators.trees import tree_steps

    commits, changes = tree_steps(commit_log, commit_parents, tree_entries, is_fix=M.opt_in_fix("message"))
    counts = changes.join(_step_counts(commits), ["repo", "root_key"]).groupBy("repo", F.col("name").alias("filename")).agg(
        F.sum("fixes_count").alias("fixes_count"), F.sum("all_count").alias("all_count")
    )
    scored = counts.where(F.col("fixes_count") >= 1).select(
        "repo", "filename", "fixes_count", "all_count", ratio("fixes_count", "all_count").alias("bug_spot_likelihood")
    )
    return top_per_group(scored, ["repo"], bugspot_order(), limit)


def directory_bugspots(commit_log: DataFrame, commit_parents: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """Per directory at every depth, the commits and the fixes that change a file anywhere below it.

    Counts are exact.  A commit's files are first reduced to its folders and only those are
    raised to the folders above, so the rows follow the folders that a commit touches and not
    its files.  Merges are left out; '' is the whole repository.
    """
    from faultline.operators.trees import tree_steps

    commits, changes = tree_steps(commit_log, commit_parents, tree_entries, is_fix=M.opt_in_fix("message"))
    names = F.split("name", "/")
    folders = changes.select("repo", "root_key", F.slice(names, 1, F.size(names) - 1).alias("folder"))
    above = F.transform(F.sequence(F.lit(0), F.size("folder")), lambda depth: F.slice("folder", 1, depth))
    touched = folders.distinct().select("repo", "root_key", F.explode(above).alias("folder")).distinct()
    counts = touched.join(_step_counts(commits), ["repo", "root_key"]).groupBy("repo", "folder").agg(
        F.sum("fixes_count").alias("fixes_count"), F.sum("all_count").alias("all_count")
    )
    return counts.select(
        "repo",
        F.array_join("folder", "/").alias("directory"),
        F.size("folder").alias("depth"),
        "fixes_count",
        "all_count",
        ratio("fixes_count", "all_count").alias("bug_spot_likelihood"),
    )
