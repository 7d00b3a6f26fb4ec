"""From raw git tables to stored history: heads, reachability, the commit cap.

Branch resolution and the commit cap are joins and a per-group limit; the walk
from a head through the parent graph is in :mod:`faultline.operators.graph`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.formatting import rfc3339_to_utc
from faultline.operators.graph import BLOCK_COMMITS, least_values
from faultline.operators.ranking import top_per_group

HEADS_PREFIX = "refs/heads/"
DEFAULT_BRANCH = "main"
FALLBACK_BRANCH = "master"


def distinct_commits(commit_log: DataFrame) -> DataFrame:
    """One raw row per (repo, hash); repeated log rows are copies."""
    return commit_log.dropDuplicates(["repo", "hash"])


def commit_records(commit_log: DataFrame) -> DataFrame:
    """Raw log rows projected to the stored commit columns.

    Text is copied verbatim; ``commit_timestamp`` is the committer time in UTC,
    whole seconds, without zone.
    """
    return distinct_commits(commit_log).select(
        "repo",
        "hash",
        "author_email",
        "committer_email",
        "mergeTag",
        "message",
        rfc3339_to_utc("committed_at").alias("commit_timestamp"),
    )


def collaborator_rows(commit_log: DataFrame) -> DataFrame:
    """An author row and a committer row per distinct commit, duplicates kept."""
    people = F.inline(
        F.array(
            F.struct(F.lit("author").alias("role"), F.col("author_name").alias("name"), F.col("author_email").alias("email")),
            F.struct(
                F.lit("committer").alias("role"), F.col("committer_name").alias("name"), F.col("committer_email").alias("email")
            ),
        )
    )
    return distinct_commits(commit_log).select("repo", "hash", people).select("repo", "hash", "role", "name", "email")


def wanted_branch(repositories: DataFrame) -> DataFrame:
    """(repo, wanted): the configured branch, or the default when NULL."""
    return repositories.select("repo", F.coalesce("branch", F.lit(DEFAULT_BRANCH)).alias("wanted"))


def branch_heads(repositories: DataFrame, git_refs: DataFrame) -> DataFrame:
    """Per repository: the ref used (configured branch, else master) and its hash.

    Only local branch refs resolve; names match exactly.  Repositories with
    neither ref are absent (see :func:`unresolved_repositories`).  Each
    repository contributes two candidate refs, joined to ``git_refs`` on
    (repo, ref), so a repository with thousands of refs adds no skew.
    """
    candidates = wanted_branch(repositories).select(
        "repo",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("priority"), F.concat(F.lit(HEADS_PREFIX), F.col("wanted")).alias("ref")),
                F.struct(F.lit(1).alias("priority"), F.lit(HEADS_PREFIX + FALLBACK_BRANCH).alias("ref")),
            )
        ),
    )
    refs = git_refs.select("repo", "ref", "hash").dropDuplicates(["repo", "ref"])
    matched = candidates.join(refs, ["repo", "ref"])
    best = matched.groupBy("repo").agg(F.min_by(F.struct("ref", "hash"), F.col("priority")).alias("h"))
    return best.select("repo", F.col("h.ref").alias("ref"), F.col("h.hash").alias("hash"))


def unresolved_repositories(repositories: DataFrame, git_refs: DataFrame) -> DataFrame:
    """Repositories whose branch and the master fallback both fail to resolve."""
    heads = branch_heads(repositories, git_refs)
    counts = git_refs.groupBy("repo").agg(F.count(F.lit(1)).alias("other_refs"))
    return (
        wanted_branch(repositories)
        .join(heads.select("repo"), "repo", "left_anti")
        .join(counts, "repo", "left")
        .select("repo", "wanted", F.coalesce("other_refs", F.lit(0)).cast("long").alias("other_refs"))
    )


def reachable_commits(
    repositories: DataFrame,
    git_refs: DataFrame,
    commit_log: DataFrame,
    commit_parents: DataFrame,
    block_commits: int = BLOCK_COMMITS,
) -> DataFrame:
    """All commits in the log reachable from each repository's head, with depth.

    ``depth`` is the fewest parent edges from the head (0 for the head).  Merges
    are followed through every parent; parents outside the log are not
    returned.  Each task walks up to ``block_commits`` neighbouring commits.
    """
    heads = branch_heads(repositories, git_refs).select("repo", "hash", F.lit(0).alias("value"))
    walked = least_values(heads, commit_log, commit_parents, 1, block_commits)
    known = commit_log.select("repo", "hash").distinct()
    return walked.join(known, ["repo", "hash"], "left_semi").select("repo", "hash", F.col("value").cast("int").alias("depth"))


def recent_commits(
    repositories: DataFrame,
    git_refs: DataFrame,
    commit_log: DataFrame,
    commit_parents: DataFrame,
    max_commits: int = 1000,
) -> DataFrame:
    """Per repository the ``max_commits`` newest reachable commits by committer time.

    Ties break by hash.  Returns (repo, hash, commit_timestamp, rank).
    """
    reach = reachable_commits(repositories, git_refs, commit_log, commit_parents)
    times = commit_records(commit_log).select("repo", "hash", "commit_timestamp")
    dated = reach.join(times, ["repo", "hash"]).select("repo", "hash", "commit_timestamp")
    return top_per_group(
        dated, ["repo"], [F.col("commit_timestamp").desc(), F.col("hash").asc()], max_commits, name="rank"
    )


def unreachable_commits(
    repositories: DataFrame, git_refs: DataFrame, commit_log: DataFrame, commit_parents: DataFrame
) -> DataFrame:
    """Log commits the resolved head cannot reach, with the refs naming each."""
    heads = branch_heads(repositories, git_refs).select("repo")
    reach = reachable_commits(repositories, git_refs, commit_log, commit_parents).select("repo", "hash")
    candidates = (
        commit_log.select("repo", "hash").distinct().join(heads, "repo", "left_semi").join(reach, ["repo", "hash"], "left_anti")
    )
    names = git_refs.groupBy("repo", "hash").agg(F.array_sort(F.collect_list("ref")).alias("refs"))
    return candidates.join(names, ["repo", "hash"], "left").select(
        "repo", "hash", F.coalesce("refs", F.array().cast("array<string>")).alias("refs")
    )
