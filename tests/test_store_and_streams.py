"""Store writes, missing stores, the whole run, and streaming restarts."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faultline import schemas
from faultline.session import scratch_path
from faultline.sources.tables import History, read_store
from tests.conftest import frame


def _history(spark, repo, n, tag):
    commits = [(repo, f"{tag}{i:038d}", "a@x", "c@x", "", f"fix {i}", None) for i in range(n)]
    files = [(repo, f"{tag}{i:038d}", "f.go") for i in range(n)]
    people = [(repo, "A", "a@x")] * (2 * n)
    return History(frame(spark, commits, "commits"), frame(spark, files, "file_paths"), frame(spark, people, "collaborators"))


def test_missing_store_reads_empty(spark):
    s = read_store(spark, scratch_path(spark, "nothing-here"))
    assert s.commits.count() == 0 and s.commits.columns == schemas.COMMITS.fieldNames()
    assert s.file_paths.count() == 0 and s.collaborators.count() == 0


def _write_part(folder, name, rows, schema):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.fieldNames(), r)) for r in rows])
    pq.write_table(table, os.path.join(folder, name))
