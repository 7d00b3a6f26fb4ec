"""Approximate queries against exact brute-force answers."""

import os
from collections import Counter

import duckdb
import numpy as np

from faultline.operators import words
from faultline.plans.sql import history_sql
from faultline.sources.tables import read_store


def _con(root):
    con = duckdb.connect()
    for t in ("commit_log", "commits", "file_paths", "collaborators"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def test_approx_top_words_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    commits = read_store(spark, root).commits
    got = {(r["repo"], r["word"]): r["frequency"] for r in words.approx_top_words(commits).collect()}
    exact = {(r["repo"], r["word"]): r["frequency"] for r in words.word_frequency(commits).collect()}
    totals = Counter()
    for (repo, _), f in exact.items():
        totals[repo] += f
    for (repo, word), f in exact.items():
        if f >= 0.001 * totals[repo]:
            assert (repo, word) in got
    for key, f in got.items():
        assert f >= 0.0005 * totals[key[0]]
        assert exact[key] - 0.0005 * totals[key[0]] <= f <= exact[key]


def test_history_sql_binds_parameters(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    store = read_store(spark, root)
    out = history_sql(spark, store, "SELECT repo, count(*) AS n FROM commits WHERE repo = :r GROUP BY repo", {"r": "corestack/monorepo"})
    rows = out.collect()
    assert rows == [] or (rows[0]["repo"] == "corestack/monorepo" and rows[0]["n"] == store.commits.where("repo = 'corestack/monorepo'").count())
