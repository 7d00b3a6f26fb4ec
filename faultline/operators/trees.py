"""File trees: snapshots and changes, walked level by level with joins.

``tree_entries`` lists each distinct directory once.  A walk starts from root
tree hashes and joins one directory level at a time (trees are only a few
levels deep, so the loop runs a handful of times; each level is persisted and
the frontier checkpointed every few levels to bound lineage).

* Snapshot: every directory reachable from a root, keyed by distinct root tree, so
  commits sharing a tree are walked once; files are looked up at the end.
* Diff: a (new tree, old tree) pair is walked in step.  Entries with equal
  object hashes are skipped without descending - an unchanged directory costs
  one row, whatever it holds - so the work follows the size of the change,
  not the size of the repository.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.formatting import rfc3339_to_utc
from faultline.operators.history import distinct_commits
from faultline.operators.ranking import top_per_group
from faultline.session import checkpoint_root, stored

_CHECKPOINT_EVERY = 4


def _key(text: str) -> Column:
    """A number that stands for a hash of the raw tables (NULL for NULL), a fraction of its size.

    It has 63 bits, so two of a million trees share one with odds of 1 to 18 million.  The lowest
    bit is free.
    """
    return F.when(F.col(text).isNotNull(), F.xxhash64(text).bitwiseAND(F.lit(-2).cast("long")))


def _trees(tree_entries: DataFrame) -> DataFrame:
    """(repo, tree, entries): each directory as one row with a map from names to content.

    Content is the key of the object, plus 1 for a directory.  Submodules are left out.  The table
    is hash-partitioned on (repo, tree) and kept for the walk, so it is shuffled once and each
    level only moves the frontier.
    """
    spark = tree_entries.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = tree_entries.where(F.col("kind").isin("blob", "tree")).select(
        "repo", _key("tree_hash").alias("tree"), "entry_name", (_key("object_hash") + (F.col("kind") == "tree").cast("long")).alias("content")
    )
    entries = entries.repartition(n, "repo", "tree").dropDuplicates(["repo", "tree", "entry_name"])
    trees = entries.groupBy("repo", "tree").agg(F.map_from_entries(F.collect_list(F.struct("entry_name", "content"))).alias("entries"))
    return trees.persist(StorageLevel.MEMORY_AND_DISK)


def _level(frontier: DataFrame, trees: DataFrame) -> DataFrame:
    """One directory level: the entries under each frontier row that differ between its sides.

    A directory that only one side has gives all its entries.  Of two directories, the new one's
    map of names is brought to the old one's, and only names that differ become rows.
    Returns (repo, root_key, path, new, old) with the content of either side.
    """
    keys = ["repo", "root_key", "prefix"]
    path = F.concat("prefix", "name").alias("path")
    is_new = F.col("new_tree").isNotNull()
    lone = frontier.where("new_tree is null or old_tree is null").select(
        *keys, is_new.alias("is_new"), F.coalesce("new_tree", "old_tree").alias("tree")
    )
    lone = lone.join(trees, ["repo", "tree"]).select(*keys, "is_new", F.explode("entries").alias("name", "content"))
    lone = lone.select(
        "repo", "root_key", path, F.when(F.col("is_new"), F.col("content")).alias("new"), F.when(~F.col("is_new"), F.col("content")).alias("old")
    )
    both = frontier.where("new_tree is not null and old_tree is not null")
    for side in ("new", "old"):
        held = trees.select("repo", F.col("tree").alias(f"{side}_tree"), F.col("entries").alias(side))
        both = both.join(held, ["repo", f"{side}_tree"], "left").drop(f"{side}_tree")
    none = F.create_map().cast("map<string,long>")
    paired = F.map_zip_with(F.coalesce("new", none), F.coalesce("old", none), lambda _, new, old: F.struct(new.alias("new"), old.alias("old")))
    changed = F.map_filter(paired, lambda _, sides: ~sides["new"].eqNullSafe(sides["old"]))
    both = both.select(*keys, F.explode(changed).alias("name", "sides"))
    return lone.unionByName(both.select("repo", "root_key", path, "sides.new", "sides.old"))


def walk_trees(roots: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """Changes between tree pairs.

    ``roots``: (repo, root_key, new_tree, old_tree) with the keys of the trees; either may be
    NULL (a NULL old tree lists every file of the new one as added).  Returns
    (repo, root_key, name, change, object) with change 'added', 'deleted' or 'modified' for
    blobs (files and symlinks) and the key of their content; submodules never appear.
    The result is stored and the per-level caches are released.
    """
    checkpoint_root(roots.sparkSession)
    trees = _trees(tree_entries)
    frontier = roots.select("repo", "root_key", F.lit("").alias("prefix"), "new_tree", "old_tree")
    frontier = frontier.where(~F.col("new_tree").eqNullSafe(F.col("old_tree")))
    outputs = []
    cached = [trees]
    level = 0
    new_file, old_file = (F.when(F.col(side).bitwiseAND(1) == 0, F.col(side)) for side in ("new", "old"))
    new_sub, old_sub = (F.when(F.col(side).bitwiseAND(1) == 1, F.col(side) - 1) for side in ("new", "old"))
    change = (
        F.when(new_file.isNotNull() & old_file.isNotNull(), F.lit("modified"))
        .when(new_file.isNotNull(), F.lit("added"))
        .otherwise(F.lit("deleted"))
    )
    while True:
        level += 1
        step = _level(frontier, trees)
        if level % _CHECKPOINT_EVERY == 0:
            step = step.checkpoint(eager=True)
        else:
            step = step.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(step)
        outputs.append(
            step.where(new_file.isNotNull() | old_file.isNotNull()).select(
                "repo", "root_key", F.col("path").alias("name"), change.alias("change"), F.coalesce(new_file, old_file).alias("object")
            )
        )
        frontier = step.select(
            "repo", "root_key", F.concat("path", F.lit("/")).alias("prefix"), new_sub.alias("new_tree"), old_sub.alias("old_tree")
        ).where(~F.col("new_tree").eqNullSafe(F.col("old_tree")))
        if frontier.isEmpty():
            break
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    # Few rows are left in each part of each level.
    out = stored(out.coalesce(int(roots.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    for df in cached:
        df.unpersist()
    return out


def _directories(roots: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """(repo, root_key, prefix, tree): every directory below each root tree, the root included.

    Trees are named by their keys, so that no whole hashes are moved.
    """
    spark = roots.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    below = tree_entries.where("kind = 'tree'").select(
        "repo", _key("tree_hash").alias("tree"), "entry_name", _key("object_hash").alias("object")
    )
    below = below.repartition(n, "repo", "tree").persist(StorageLevel.MEMORY_AND_DISK)
    level = roots.select("repo", "root_key", F.lit("").alias("prefix"), F.col("root_key").alias("tree"))
    found = None
    while found is None or not level.isEmpty():
        found = level if found is None else found.unionByName(level)
        level = level.join(below, ["repo", "tree"]).select(
            "repo", "root_key", F.concat("prefix", "entry_name", F.lit("/")).alias("prefix"), F.col("object").alias("tree")
        )
        level = stored(level)
    below.unpersist()
    return found


def file_snapshot(
    commit_log: DataFrame, tree_entries: DataFrame, with_object: bool = False, only_repos: DataFrame | None = None
) -> DataFrame:
    """Every file path in each commit's tree: (repo, commit_hash, name).

    Paths join directory names with '/'; symlinks count as files, submodules
    do not.  A commit whose root tree has no entries has no paths.

    Only directories are walked and brought to their commits; the files, many times more, are
    looked up last, so that they are never stored or shuffled as whole paths.  ``only_repos`` (a
    DataFrame with a ``repo`` column) limits the entries to those repositories when the commits
    cover only a few.
    """
    if only_repos is not None:
        tree_entries = tree_entries.join(only_repos.select("repo").distinct(), "repo", "left_semi")
    commits = distinct_commits(commit_log).select("repo", F.col("hash").alias("commit_hash"), _key("tree_hash").alias("root_key"))
    folders = _directories(commits.select("repo", "root_key").distinct(), tree_entries)
    folders = commits.join(folders, ["repo", "root_key"]).select("repo", "commit_hash", "prefix", "tree")
    columns = ["object_hash"] if with_object else []
    files = tree_entries.where("kind = 'blob'").select("repo", _key("tree_hash").alias("tree"), "entry_name", *columns)
    return folders.join(files, ["repo", "tree"]).select(
        "repo", "commit_hash", F.concat("prefix", "entry_name").alias("name"), *columns
    )


def first_parent_pairs(
    commit_log: DataFrame, commit_parents: DataFrame, merges: bool = False, columns: Sequence[str] = ()
) -> DataFrame:
    """Commits with their tree and their first parent's tree.

    (repo, commit_hash, new_tree, old_tree) and the ``columns`` of the log; old_tree is NULL for root commits
    and for parents missing from the log.  Commits with more than one parent
    are left out unless ``merges`` is set.
    """
    commits = distinct_commits(commit_log).select("repo", "hash", "tree_hash", *columns)
    edges = commit_parents.select("repo", "hash", "parent_index", "parent_hash").dropDuplicates(
        ["repo", "hash", "parent_index"]
    )
    per_commit = edges.groupBy("repo", "hash").agg(
        F.count(F.lit(1)).alias("n_parents"),
        F.min_by("parent_hash", F.when(F.col("parent_index") == 0, F.lit(0)).otherwise(F.lit(1))).alias("p0"),
        F.count_if(F.col("parent_index") == 0).alias("has_first"),
    )
    parent_trees = commits.select(F.col("repo"), F.col("hash").alias("p0"), F.col("tree_hash").alias("old_tree"))
    joined = commits.join(per_commit, ["repo", "hash"], "left")
    if not merges:
        joined = joined.where(F.coalesce(F.col("n_parents"), F.lit(0)) <= 1)
    joined = joined.withColumn("p0", F.when(F.col("has_first") > 0, F.col("p0")))
    joined = joined.join(parent_trees, ["repo", "p0"], "left")
    return joined.select("repo", F.col("hash").alias("commit_hash"), F.col("tree_hash").alias("new_tree"), "old_tree", *columns)


def tree_steps(
    commit_log: DataFrame, commit_parents: DataFrame, tree_entries: DataFrame, merges: bool = False, **columns: Column
) -> tuple[DataFrame, DataFrame]:
    """Commits with the step they make from tree to tree, and the paths that each step changes.

    The first is (repo, commit_hash, root_key) with the given ``columns`` worked out from the log;
    commits that change nothing have a row too.  The second is (repo, root_key, name, change,
    object).  Counting over commits before the steps meet their paths moves no commit hashes.
    """
    log = commit_log.select("repo", "hash", _key("tree_hash").alias("tree_hash"), *[c.alias(name) for name, c in columns.items()])
    # Commits that make the same step are walked once.
    step = F.xxhash64("new_tree", F.coalesce("old_tree", F.lit(0))).alias("root_key")
    commits = first_parent_pairs(log, commit_parents, merges, list(columns))
    commits = stored(commits.select("repo", "commit_hash", step, "new_tree", "old_tree", *columns))
    changes = walk_trees(commits.select("repo", "root_key", "new_tree", "old_tree").distinct(), tree_entries)
    return commits.select("repo", "commit_hash", "root_key", *columns), changes


def changed_files(
    commit_log: DataFrame,
    commit_parents: DataFrame,
    tree_entries: DataFrame,
    merges: bool = False,
    with_object: bool = False,
) -> DataFrame:
    """Per commit, paths added, modified or deleted relative to its first parent.

    (repo, commit_hash, name, change), one row per commit and path.  Renames show as a
    deletion and an addition; a commit with no usable parent adds all its files.  Merges are
    left out unless ``merges`` is set; ``with_object`` adds the content's object_hash.
    """
    commits, changes = tree_steps(commit_log, commit_parents, tree_entries, merges)
    columns = ["name", "change"]
    if with_object:
        objects = tree_entries.where("kind = 'blob'").select("repo", _key("object_hash").alias("object"), "object_hash").distinct()
        changes = changes.join(objects, ["repo", "object"])
        columns.append("object_hash")
    return commits.join(changes, ["repo", "root_key"]).select("repo", "commit_hash", *columns)


def commit_change_counts(commit_log: DataFrame, commit_parents: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """Per non-merge commit: numbers of added, modified and deleted paths (0 when none)."""
    commits, changes = tree_steps(commit_log, commit_parents, tree_entries)
    counts = changes.groupBy("repo", "root_key").agg(
        F.count_if(F.col("change") == "added").alias("added"),
        F.count_if(F.col("change") == "modified").alias("modified"),
        F.count_if(F.col("change") == "deleted").alias("deleted"),
    )
    out = commits.join(counts, ["repo", "root_key"], "left")
    return out.select("repo", F.col("commit_hash").alias("hash"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "modified", "deleted")])


def file_churn(commit_log: DataFrame, commit_parents: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """Per path: commits that added, modified or deleted it, and when it last changed."""
    commits, changes = tree_steps(commit_log, commit_parents, tree_entries, at=rfc3339_to_utc("committed_at"))
    steps = commits.groupBy("repo", "root_key").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("at"))
    times = {change: F.sum(F.when(F.col("change") == change, F.col("n")).otherwise(0)) for change in ("added", "modified", "deleted")}
    out = changes.join(steps, ["repo", "root_key"]).groupBy("repo", F.col("name").alias("filename")).agg(
        F.sum("n").alias("commits"),
        times["added"].alias("adds"),
        times["modified"].alias("modifies"),
        times["deleted"].alias("deletes"),
        F.max("at").alias("last_changed"),
    )
    return out.select("repo", "filename", "commits", "adds", "modifies", "deletes", "last_changed")


def co_changed_files(
    commit_log: DataFrame, commit_parents: DataFrame, tree_entries: DataFrame, min_commits: int = 2
) -> DataFrame:
    """Pairs of paths changed together in at least ``min_commits`` commits.

    Files changed in fewer commits are dropped before pairing.  The ``min_commits`` - 1
    widest commits of a repository are set aside, so that a bulk import is never paired with
    itself: a pair that counts must also occur in another commit.  Pairs come from those
    others, and the commits set aside are then added to the pairs that they hold.  Commits that
    make the same step from tree to tree are paired once and counted together; none of them is
    set aside.
    """
    commits, changes = tree_steps(commit_log, commit_parents, tree_entries)
    steps = commits.groupBy("repo", "root_key").agg(F.count(F.lit(1)).alias("n"))
    changes = stored(changes.join(steps, ["repo", "root_key"]).select("repo", "root_key", "name", "n"))
    often = changes.groupBy("repo", "name").agg(F.sum("n").alias("n")).where(F.col("n") >= min_commits)
    kept = stored(changes.join(often.select("repo", "name"), ["repo", "name"], "left_semi"))
    widths = kept.where("n = 1").groupBy("repo", "root_key").agg(F.count(F.lit(1)).alias("width"))
    widest = top_per_group(widths, ["repo"], [F.col("width").desc(), F.col("root_key")], min_commits - 1)
    others = kept.join(widest, ["repo", "root_key"], "left_anti")
    a = others.select("repo", "root_key", F.col("name").alias("file_a"), "n")
    b = others.select("repo", "root_key", F.col("name").alias("file_b"))
    pairs = a.join(b, ["repo", "root_key"]).where(F.col("file_a") < F.col("file_b"))
    pairs = pairs.groupBy("repo", "file_a", "file_b").agg(F.sum("n").alias("n"))
    # At most min_commits - 1 commits for each file.
    wide = kept.join(widest, ["repo", "root_key"], "left_semi")
    wide = wide.groupBy("repo", "name").agg(F.collect_list("root_key").alias("wide"))
    for side in ("a", "b"):
        held = wide.select("repo", F.col("name").alias(f"file_{side}"), F.col("wide").alias(f"wide_{side}"))
        pairs = pairs.join(held, ["repo", f"file_{side}"], "left")
    none = F.array().cast("array<long>")
    both = F.size(F.array_intersect(F.coalesce("wide_a", none), F.coalesce("wide_b", none)))
    pairs = pairs.select("repo", "file_a", "file_b", (F.col("n") + both).alias("co_commits"))
    return pairs.where(F.col("co_commits") >= min_commits)


def missing_trees(commit_log: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """Tree hashes referenced by a commit or a parent tree but with no entries."""
    by_commit = commit_log.select("repo", "tree_hash", F.lit(True).alias("c"), F.lit(False).alias("t"))
    by_tree = tree_entries.where(F.col("kind") == "tree").select(
        "repo", F.col("object_hash").alias("tree_hash"), F.lit(False).alias("c"), F.lit(True).alias("t")
    )
    refs = by_commit.unionByName(by_tree).groupBy("repo", "tree_hash").agg(
        F.bool_or("c").alias("c"), F.bool_or("t").alias("t")
    )
    listed = tree_entries.select("repo", "tree_hash").distinct()
    missing = refs.where(F.col("tree_hash").isNotNull()).join(listed, ["repo", "tree_hash"], "left_anti")
    kind = F.when(F.col("c") & F.col("t"), F.lit("both")).when(F.col("c"), F.lit("commit")).otherwise(F.lit("tree"))
    return missing.select("repo", "tree_hash", kind.alias("referenced_by"))
