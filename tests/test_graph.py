"""Branch resolution and reachability against a brute-force walk."""

import random
from collections import deque
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from faultline.operators import defects, history
from tests.conftest import frame, sha


def _log_row(repo, h):
    return (repo, h, "t", "A", "a@x", "C", "c@x", "", "msg", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z")


def test_branch_fallbacks(spark):
    repos = frame(
        spark,
        [("r/main", "p", None), ("r/master", "p", None), ("r/both", "p", "main"), ("r/none", "p", None), ("r/dev", "p", "develop")],
        "repositories",
    )
    refs = frame(
        spark,
        [
            ("r/main", "refs/heads/main", "m1"),
            ("r/master", "refs/heads/master", "ms"),
            ("r/both", "refs/heads/main", "b-main"),
            ("r/both", "refs/heads/master", "b-master"),
            ("r/none", "refs/heads/Main", "x"),
            ("r/none", "HEAD", "x"),
            ("r/none", "refs/remotes/origin/main", "x"),
            ("r/dev", "refs/heads/develop", "d1"),
        ],
        "git_refs",
    )
    heads = {r["repo"]: (r["ref"], r["hash"]) for r in history.branch_heads(repos, refs).collect()}
    assert heads == {
        "r/main": ("refs/heads/main", "m1"),
        "r/master": ("refs/heads/master", "ms"),
        "r/both": ("refs/heads/main", "b-main"),
        "r/dev": ("refs/heads/develop", "d1"),
    }
    missing = {r["repo"]: (r["wanted"], r["other_refs"]) for r in history.unresolved_repositories(repos, refs).collect()}
    assert missing == {"r/none": ("main", 3)}


def test_reachability_deep_history_with_merges(spark):
    rnd = random.Random(5)
    repo = "acme/deep"
    n = 3000
    hashes = [sha(f"c{i}") for i in range(n)]
    edges = []
    for i in range(1, n):
        edges.append((repo, hashes[i], hashes[i - 1], 0))
        if i > 10 and rnd.random() < 0.05:
            edges.append((repo, hashes[i], hashes[rnd.randint(0, i - 2)], 1))
    # An unmerged branch and a parent outside the log (shallow boundary).
    side = [sha(f"side{i}") for i in range(5)]
    edges.append((repo, side[0], hashes[100], 0))
    for i in range(1, 5):
        edges.append((repo, side[i], side[i - 1], 0))
    edges.append((repo, hashes[0], sha("outside"), 0))
    log = [_log_row(repo, h) for h in hashes + side]
    repos = frame(spark, [(repo, "p", "main")], "repositories")
    refs = frame(spark, [(repo, "refs/heads/main", hashes[-1]), (repo, "refs/heads/side", side[-1])], "git_refs")
    got = {
        r["hash"]: r["depth"]
        for r in history.reachable_commits(
            repos, refs, frame(spark, log, "commit_log"), frame(spark, edges, "commit_parents")
        ).collect()
    }
    adj = {}
    for _, c, p, _ in edges:
        adj.setdefault(c, []).append(p)
    want = {hashes[-1]: 0}
    queue = deque([hashes[-1]])
    while queue:
        c = queue.popleft()
        for p in adj.get(c, []):
            if p not in want:
                want[p] = want[c] + 1
                queue.append(p)
    known = set(hashes + side)
    want = {h: d for h, d in want.items() if h in known}
    assert got == want
    assert not set(side) & set(got)


def _skewed_history(spark, commits=240):
    """Two repositories with merges, where some commits are dated before their parents."""
    rnd = random.Random(9)
    repos, refs, log, edges = [], [], [], []
    for repo, n in (("big/one", commits), ("small/two", 20)):
        hashes = [sha(f"{repo}{i}") for i in range(n)]
        for i, h in enumerate(hashes):
            day = max(0, i - 50) if rnd.random() < 0.03 else i
            at = (datetime(2024, 1, 1) + timedelta(days=day)).isoformat() + "Z"
            message = "fix it" if i % 3 == 0 else "add it"
            log.append((repo, h, "t", "A", "a@x", "C", "c@x", "", message, at, at))
            if i:
                edges.append((repo, h, hashes[i - 1 - (i % 7 == 0 and i > 1)], 0))
            if i > 3 and rnd.random() < 0.2:
                edges.append((repo, h, hashes[rnd.randint(0, i - 2)], 1))
            if i % 9 == 4:
                refs.append((repo, f"refs/tags/v{i}", h))
        repos.append((repo, "p", None))
        refs.append((repo, "refs/heads/main", hashes[-1]))
    rows = {"repositories": repos, "git_refs": refs, "commit_log": log, "commit_parents": edges}
    return rows, [frame(spark, r, name) for name, r in rows.items()]


def _depths(edges, repo, start):
    parents = {}
    for r, child, parent, _ in edges:
        if r == repo:
            parents.setdefault(child, []).append(parent)
    found, queue = {start: 0}, deque([start])
    while queue:
        at = queue.popleft()
        for parent in parents.get(at, []):
            if parent not in found:
                found[parent] = found[at] + 1
                queue.append(parent)
    return found


def test_walk_over_many_blocks_matches_brute_force(spark):
    rows, tables = _skewed_history(spark)
    got = {(r["repo"], r["hash"], r["depth"]) for r in history.reachable_commits(*tables, block_commits=40).collect()}
    heads = [(repo, h) for repo, ref, h in rows["git_refs"] if ref == "refs/heads/main"]
    assert got == {(repo, h, d) for repo, head in heads for h, d in _depths(rows["commit_parents"], repo, head).items()}


def test_commits_ship_in_the_first_release_that_reaches_them(spark):
    rows, tables = _skewed_history(spark)
    got = defects.release_fixes(*tables[1:], block_commits=60).collect()
    times = {(r[0], r[1]): r[-1] for r in rows["commit_log"]}
    fixes = {(r[0], r[1]) for r in rows["commit_log"] if r[8] == "fix it"}
    want, shipped = {}, set()
    tags = [r for r in rows["git_refs"] if r[1].startswith("refs/tags/")]
    for repo, ref, h in sorted(tags, key=lambda r: (times[r[0], r[2]], r[1])):
        new = {(repo, c) for c in _depths(rows["commit_parents"], repo, h)} - shipped
        want[repo, ref] = (len(new), len(new & fixes))
        shipped |= new
    assert {(r["repo"], r["ref"]): (r["commits"], r["fixes"]) for r in got} == want
