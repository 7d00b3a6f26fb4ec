"""Local branches compared with the main history: how far they parted and which fixes they lack.

All branches are walked together.  Each has a bit, and a commit's bits tell which branches hold
it; up to 62 branches share a number with the head's bit, and further ones get numbers of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions import messages as M
from faultline.operators.graph import BLOCK_COMMITS, reaching_bits
from faultline.operators.history import HEADS_PREFIX, branch_heads, commit_records
from faultline.session import stored

_BRANCHES = 62
_HEAD = 1


def _numbered(heads: DataFrame, git_refs: DataFrame, commit_log: DataFrame) -> DataFrame:
    """(repo, ref, hash, part, bit) for each local branch in the log of a repository whose head is there too."""
    known = commit_log.select("repo", "hash").distinct()
    repos = heads.join(known, ["repo", "hash"], "left_semi").select("repo")
    refs = git_refs.where(F.col("ref").startswith(HEADS_PREFIX)).select("repo", "ref", "hash").distinct()
    refs = refs.join(known, ["repo", "hash"], "left_semi").join(repos, "repo", "left_semi")
    number = F.dense_rank().over(Window.partitionBy("repo").orderBy("hash")) - 1
    return refs.select(
        "repo", "ref", "hash", F.floor(number / _BRANCHES).cast("int").alias("part"), (number % _BRANCHES + 1).alias("bit")
    )


def _reached(
    heads: DataFrame, branches: DataFrame, commit_log: DataFrame, commit_parents: DataFrame, block_commits: int
) -> DataFrame:
    """(repo, part, hash, value): each commit of the log with the bits of the head and the branches that hold it."""
    own = branches.select("repo", "part", "hash", F.expr("shiftleft(1L, bit)").alias("value"))
    main = branches.select("repo", "part").distinct().join(heads.select("repo", "hash"), "repo")
    seeds = own.unionByName(main.withColumn("value", F.lit(_HEAD).cast("long")))
    seeds = seeds.groupBy("repo", "part", "hash").agg(F.bit_or("value").alias("value"))
    found = reaching_bits(seeds, commit_log, commit_parents, block_commits)
    return found.join(commit_log.select("repo", "hash").distinct(), ["repo", "hash"], "left_semi")


def _bits(value: Column) -> Column:
    """The numbers of the branches among the bits of ``value``."""
    return F.filter(F.sequence(F.lit(1), F.lit(_BRANCHES)), lambda i: F.getbit(value, i) == 1)


def branch_divergence(
    repositories: DataFrame,
    git_refs: DataFrame,
    commit_log: DataFrame,
    commit_parents: DataFrame,
    block_commits: int = BLOCK_COMMITS,
) -> DataFrame:
    """Per local branch, the commits it is ahead of and behind the repository's head, and where they parted.

    ``merge_bases`` are the commits in both histories that no other such commit builds on.
    """
    heads = stored(branch_heads(repositories, git_refs))
    branches = stored(_numbered(heads, git_refs, commit_log))
    reached = stored(_reached(heads, branches, commit_log, commit_parents, block_commits))
    in_head = F.col("value").bitwiseAND(_HEAD) == 1
    # Few sets of branches occur, however many commits there are.
    sets = stored(reached.groupBy("repo", "part", "value").agg(F.count(F.lit(1)).alias("n")))
    counts = sets.select("repo", "part", F.explode(_bits(F.col("value"))).alias("bit"), "n", in_head.alias("shared"))
    counts = counts.groupBy("repo", "part", "bit").agg(
        F.sum(F.when(F.col("shared"), 0).otherwise(F.col("n"))).alias("ahead"),
        F.sum(F.when(F.col("shared"), F.col("n")).otherwise(0)).alias("shared"),
    )
    totals = sets.where(in_head).groupBy("repo", "part").agg(F.sum("n").alias("main"))
    # What both histories hold is no merge base if a child of it is in both too.
    common = reached.where(in_head)
    built_on = commit_parents.select("repo", "hash", "parent_hash").distinct().join(common, ["repo", "hash"])
    built_on = built_on.groupBy("repo", "part", F.col("parent_hash").alias("hash")).agg(F.bit_or("value").alias("later"))
    last = common.join(built_on, ["repo", "part", "hash"], "left")
    last = last.withColumn("value", F.col("value").bitwiseAND(F.bitwise_not(F.coalesce("later", F.lit(0).cast("long")))))
    bases = last.select("repo", "part", F.explode(_bits(F.col("value"))).alias("bit"), "hash")
    bases = bases.groupBy("repo", "part", "bit").agg(F.array_sort(F.collect_list("hash")).alias("merge_bases"))
    key = ["repo", "part", "bit"]
    return branches.join(counts, key).join(totals, ["repo", "part"]).join(bases, key, "left").select(
        "repo",
        "ref",
        "hash",
        "ahead",
        (F.col("main") - F.col("shared")).alias("behind"),
        F.coalesce("merge_bases", F.array().cast("array<string>")).alias("merge_bases"),
    )


def commit_changes(commit_log: DataFrame, commit_parents: DataFrame, diff_hunks: DataFrame) -> DataFrame:
    """(repo, hash, change) for commits with changed lines and at most one parent.

    ``change`` is equal for commits with the same changed lines in the same files, in any order
    and at any place: the number of hunks and two sums of their hashes.
    """
    merges = commit_parents.select("repo", "hash", "parent_index").distinct().groupBy("repo", "hash").count().where("count > 1")
    content = [F.col(c) for c in ("old_name", "new_name", "text_hash")]
    sums = [F.sum(F.xxhash64(F.lit(seed), *content).cast("decimal(20,0)")) for seed in (1, 2)]
    # Dealt out once for dropping repeated rows and for the sums.
    hunks = diff_hunks.repartition("repo", "hash").dropDuplicates(["repo", "hash", "old_name", "new_name", "hunk"])
    changes = hunks.groupBy("repo", "hash").agg(F.struct(F.count(F.lit(1)), *sums).alias("change"))
    known = commit_log.select("repo", "hash").distinct()
    return changes.join(known, ["repo", "hash"], "left_semi").join(merges, ["repo", "hash"], "left_anti")


def cherry_picks(commit_log: DataFrame, commit_parents: DataFrame, diff_hunks: DataFrame) -> DataFrame:
    """Commits that make the same change as another one, with the first of them and their number.

    Returns (repo, hash, original_hash, copies); the original has a row too.
    """
    dated = commit_records(commit_log).select("repo", "hash", "commit_timestamp")
    changes = stored(commit_changes(commit_log, commit_parents, diff_hunks).join(dated, ["repo", "hash"]))
    first = F.min(F.struct(F.isnull("commit_timestamp"), "commit_timestamp", "hash"))
    groups = changes.groupBy("repo", "change").agg(first["hash"].alias("original_hash"), F.count(F.lit(1)).alias("copies"))
    groups = groups.where("copies > 1")
    return changes.join(groups, ["repo", "change"]).select("repo", "hash", "original_hash", "copies")


def missing_backports(
    repositories: DataFrame,
    git_refs: DataFrame,
    commit_log: DataFrame,
    commit_parents: DataFrame,
    diff_hunks: DataFrame,
    block_commits: int = BLOCK_COMMITS,
) -> DataFrame:
    """Per local branch, the fixes of the main history that it lacks, in any commit with the same change.

    Returns (repo, ref, hash, fixed_at).
    """
    heads = stored(branch_heads(repositories, git_refs))
    branches = stored(_numbered(heads, git_refs, commit_log))
    reached = _reached(heads, branches, commit_log, commit_parents, block_commits)
    changes = commit_changes(commit_log, commit_parents, diff_hunks)
    held = stored(reached.join(changes, ["repo", "hash"]))
    fixes = commit_records(commit_log).where(M.opt_in_fix("message")).select(
        "repo", "hash", F.col("commit_timestamp").alias("fixed_at")
    )
    fixes = held.where(F.col("value").bitwiseAND(_HEAD) == 1).drop("value").join(fixes, ["repo", "hash"])
    holders = held.groupBy("repo", "part", "change").agg(F.bit_or("value").alias("value"))
    every = branches.groupBy("repo", "part").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("all"))
    lacking = fixes.join(holders, ["repo", "part", "change"]).join(every, ["repo", "part"])
    missing = _bits(F.col("all").bitwiseAND(F.bitwise_not("value")))
    lacking = lacking.select("repo", "part", "hash", "fixed_at", F.explode(missing).alias("bit"))
    return lacking.join(branches.select("repo", "part", "bit", "ref"), ["repo", "part", "bit"]).select(
        "repo", "ref", "hash", "fixed_at"
    )
