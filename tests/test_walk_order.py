"""The order of a capped load against a heap over the whole history."""

import heapq

import pytest

from faultline.operators.walk_order import walk_order_commits
from tests.histories import History


@pytest.mark.parametrize("max_commits, block_commits", [(1000, 250_000), (40, 250_000), (1000, 100), (25, 100)])
def test_order_matches_a_heap(spark, max_commits, block_commits):
    history = History(8)
    tables = history.tables(spark)
    del tables["tree_entries"]
    rows = walk_order_commits(**tables, max_commits=max_commits, block_commits=block_commits).collect()
    want = set()
    for repo, head in history.heads.items():
        heap, seen, position = [(-history.times[head].timestamp(), head)], {head}, 0
        while heap and position < max_commits:
            _, commit = heapq.heappop(heap)
            position += 1
            want.add((repo, commit[1], history.times[commit], position))
            for parent in history.parents[commit]:
                if parent not in seen and parent not in history.missing:
                    seen.add(parent)
                    heapq.heappush(heap, (-history.times[parent].timestamp(), parent))
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    by_time = sorted(want, key=lambda r: (r[0], -r[2].timestamp(), r[1]))
    assert by_time != sorted(want, key=lambda r: (r[0], r[3]))
