"""The six-commit history: report, export, opt-in mode and the load."""

import pytest
from pyspark.sql import functions as F

from faultline.operators import history, words
from tests import golden


@pytest.fixture(scope="module")
def raw(spark):
    return golden.raw_history(spark)


def test_cap_keeps_newest(spark, raw):
    kept = history.recent_commits(raw.repositories, raw.git_refs, raw.commit_log, raw.commit_parents, max_commits=4)
    assert {r["hash"] for r in kept.collect()} == {golden.h(f"c{i}") for i in range(3, 7)}
