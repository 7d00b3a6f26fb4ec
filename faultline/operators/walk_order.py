"""The order in which a capped load takes commits: always the newest one in sight."""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.formatting import epoch_seconds
from faultline.operators.graph import BLOCK_COMMITS, commit_blocks
from faultline.operators.history import branch_heads, commit_records
from faultline.session import checkpoint_root

_STATE = "repo string, block long, hash string, age long, position long"


def _take(edges: pd.DataFrame, state: pd.DataFrame, max_commits: int) -> pd.DataFrame:
    """Take commits of one block until an older one, the limit or a newer commit of another block comes first.

    ``age`` is the commit time with its sign changed, so that the smallest comes first.
    """
    parents = defaultdict(list)
    for child, *parent in edges[["hash", "parent_hash", "age", "parent_block"]].itertuples(index=False):
        parents[child].append(parent)
    first = state.iloc[0]
    taken, block, limit = int(first["taken"]), first["block"], None
    if first["other_hash"] is not None:
        limit = (int(first["other_age"]), first["other_hash"])
    waiting = state["position"].isna()
    rows = {h: (block, h, age, p) for h, age, p in state.loc[~waiting, ["hash", "age", "position"]].itertuples(index=False)}
    heap = [(int(age), h) for h, age in state.loc[waiting, ["hash", "age"]].itertuples(index=False)]
    rows |= {h: (block, h, age, None) for age, h in heap}
    heapq.heapify(heap)
    while heap and taken < max_commits and (limit is None or heap[0] < limit):
        age, commit = heapq.heappop(heap)
        taken += 1
        rows[commit] = (block, commit, age, taken)
        for parent, parent_age, parent_block in parents[commit]:
            if parent in rows:
                continue
            rows[parent] = (parent_block, parent, parent_age, None)
            if parent_block == block:
                heapq.heappush(heap, (parent_age, parent))
            elif limit is None or (parent_age, parent) < limit:
                limit = (parent_age, parent)
    found = pd.DataFrame(list(rows.values()), columns=["block", "hash", "age", "position"])
    found["position"] = found["position"].astype("Int64")
    return found.assign(repo=first["repo"])[["repo", "block", "hash", "age", "position"]]


def walk_order_commits(
    repositories: DataFrame,
    git_refs: DataFrame,
    commit_log: DataFrame,
    commit_parents: DataFrame,
    max_commits: int = 1000,
    block_commits: int = BLOCK_COMMITS,
) -> DataFrame:
    """The first ``max_commits`` commits of a walk from each head that always takes the newest in sight.

    A commit comes into sight when a child is taken; of equal times the smaller hash goes first.
    Where clocks are right that is the order by time.  One task walks a repository; in one of
    very many commits it walks a block of neighbouring times and hands over to another block
    when that holds the next commit.

    Returns (repo, hash, commit_timestamp, position).
    """
    checkpoint_root(commit_log.sparkSession)
    dated = commit_records(commit_log).select("repo", "hash", "commit_timestamp").checkpoint()
    age = -F.coalesce(epoch_seconds("commit_timestamp"), F.lit(-(1 << 40)))
    blocks = commit_blocks(commit_log, commit_parents, block_commits)
    commits = dated.join(blocks, ["repo", "hash"], "left").select(
        "repo", "hash", age.alias("age"), F.coalesce("block", F.lit(0)).cast("long").alias("block")
    )
    commits = commits.checkpoint()
    below = commits.select("repo", F.col("hash").alias("parent_hash"), "age", F.col("block").alias("parent_block"))
    edges = commit_parents.select("repo", "hash", "parent_hash").distinct().join(commits.drop("age"), ["repo", "hash"])
    edges = edges.join(below, ["repo", "parent_hash"])
    edges = edges.select(*[F.col(c).alias(c) for c in edges.columns]).checkpoint()
    heads = branch_heads(repositories, git_refs).select("repo", "hash").join(commits, ["repo", "hash"])
    state = heads.select("repo", "block", "hash", "age", F.lit(None).cast("long").alias("position")).checkpoint()

    def take(edges: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        return _take(edges, state, max_commits) if len(state) else state[["repo", "block", "hash", "age", "position"]]

    while True:
        # Per repository the block with the next commit, and the first commit in sight elsewhere.
        best = state.groupBy("repo", "block").agg(
            F.min(F.when(F.isnull("position"), F.struct("age", "hash"))).alias("best"), F.max("position").alias("taken")
        )
        best = best.groupBy("repo").agg(
            F.array_sort(F.collect_list(F.when(F.isnotnull("best"), F.struct("best", "block")))).alias("sight"),
            F.coalesce(F.max("taken"), F.lit(0)).alias("taken"),
        )
        other = F.get("sight", F.lit(1))["best"]
        turn = best.where((F.size("sight") > 0) & (F.col("taken") < max_commits)).select(
            "repo", F.get("sight", F.lit(0))["block"].alias("block"), "taken",
            other["age"].alias("other_age"), other["hash"].alias("other_hash"),
        )
        turn = turn.checkpoint()
        if turn.isEmpty():
            break
        key = ["repo", "block"]
        inner = edges.join(turn.select(key), key, "left_semi").groupBy(key)
        moved = inner.cogroup(state.join(turn, key).groupBy(key)).applyInPandas(take, _STATE)
        # A commit that was taken may come into sight again from another block.
        state = state.join(turn.select(key), key, "left_anti").unionByName(moved).groupBy("repo", "block", "hash", "age").agg(
            F.max("position").alias("position")
        )
        state = state.checkpoint()
    taken = state.where("position is not null").select("repo", "hash", F.col("position").cast("int").alias("position"))
    return taken.join(dated, ["repo", "hash"]).select("repo", "hash", "commit_timestamp", "position")
