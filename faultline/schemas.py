"""Declared schemas of the raw git tables, the history store and the results."""

from __future__ import annotations

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Raw tables, as read from repositories.
REPOSITORIES = StructType(_strings("repo", "path", "branch"))
GIT_REFS = StructType(_strings("repo", "ref", "hash"))
COMMIT_LOG = StructType(
    _strings(
        "repo", "hash", "tree_hash", "author_name", "author_email", "committer_name",
        "committer_email", "mergeTag", "message", "authored_at", "committed_at",
    )
)
COMMIT_PARENTS = StructType(
    _strings("repo", "hash", "parent_hash") + [StructField("parent_index", IntegerType(), True)]
)
TREE_ENTRIES = StructType(_strings("repo", "tree_hash", "entry_name", "kind", "mode", "object_hash"))
COMMIT_NOTES = StructType(_strings("repo", "hash", "note"))
DIFF_HUNKS = StructType(
    _strings("repo", "hash", "old_name", "new_name")
    + [StructField(n, IntegerType(), True) for n in ("hunk", "old_start", "old_lines", "new_start", "new_lines")]
    + _strings("text_hash")
)

# The history store: one partition per repository.
COMMITS = StructType(
    _strings("repo", "hash", "author_email", "committer_email", "mergeTag", "message")
    + [StructField("commit_timestamp", TimestampNTZType(), True)]
)
FILE_PATHS = StructType(_strings("repo", "commit_hash", "name"))
COLLABORATORS = StructType(_strings("repo", "name", "email"))

RAW_TABLES = {
    "repositories": REPOSITORIES,
    "git_refs": GIT_REFS,
    "commit_log": COMMIT_LOG,
    "commit_parents": COMMIT_PARENTS,
    "tree_entries": TREE_ENTRIES,
}
STORE_TABLES = {
    "commits": COMMITS,
    "file_paths": FILE_PATHS,
    "collaborators": COLLABORATORS,
}
TABLES = {**RAW_TABLES, **STORE_TABLES, "commit_notes": COMMIT_NOTES, "diff_hunks": DIFF_HUNKS}

# Results.
BUGSPOTS = StructType(
    _strings("repo", "filename")
    + [
        StructField("fixes_count", LongType(), True),
        StructField("all_count", LongType(), True),
        StructField("bug_spot_likelihood", FloatType(), True),
    ]
)
EXPORT_TYPED = StructType(
    _strings("repo", "filename", "message", "author_email", "hash")
    + [
        StructField("bug_spot_likelihood", FloatType(), True),
        StructField("commit_timestamp", TimestampNTZType(), True),
    ]
)
EXPORT_TEXT = StructType(
    _strings("repo", "filename", "message", "author_email", "hash", "bug_spot_likelihood", "commit_timestamp")
)
