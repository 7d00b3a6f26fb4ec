"""Branches, equal changes and missing fixes against sets of commits."""

from collections import Counter, defaultdict

import pytest

from faultline.operators import branches
from tests.conftest import frame
from tests.histories import History
from tests.test_origins import FIXES

# The second history has more branches than bits in a number, and is cut into many blocks.
HISTORIES = [(5, 5, 250_000), (6, 150, 60)]


def history_with_branches(seed, count):
    history = History(seed)
    for repo in history.heads:
        commits = [c for c in history.known if c[0] == repo]
        history.refs += [(repo, f"refs/heads/more{n}", history.dice.choice(commits)[1]) for n in range(count)]
    return history


def hunks_of(history):
    """Changed lines drawn from so few that commits make the same change by chance."""
    dice, rows = history.dice, []
    for repo, name in history.known:
        files = dice.sample(["a.go", "b.go", "c.go"], dice.choice([0, 1, 1, 2]))
        rows += [
            (repo, name, file, file, i, 10 * i, 1, dice.randrange(99), 1, dice.choice(["t1", "t2", "t3"]))
            for file in files
            for i in range(dice.choice([1, 1, 2]))
        ]
    return rows


@pytest.mark.parametrize("seed, count, block_commits", HISTORIES)
def test_divergence_matches_sets(spark, seed, count, block_commits):
    history = history_with_branches(seed, count)
    tables = history.tables(spark)
    del tables["tree_entries"]
    rows = branches.branch_divergence(**tables, block_commits=block_commits).collect()
    want = {}
    reached = {c: history.reached(c) for c in history.known}
    for repo, ref, name in history.refs:
        if ref.startswith("refs/heads/") and (repo, name) in reached:
            own, main = reached[repo, name], reached[history.heads[repo]]
            both = own & main
            bases = sorted(c[1] for c in both if not any(c in reached[other] for other in both - {c}))
            want[repo, ref] = (name, len(own - main), len(main - own), bases)
    assert {(r["repo"], r["ref"]): (r["hash"], r["ahead"], r["behind"], r["merge_bases"]) for r in rows} == want
    assert len(rows) == len(want)
    if count > 100:
        assert any(len(w[3]) > 1 for w in want.values())


@pytest.mark.parametrize("seed, count, block_commits", HISTORIES)
def test_equal_changes_and_missing_fixes_match_sets(spark, seed, count, block_commits):
    history = history_with_branches(seed, count)
    tables, hunks = history.tables(spark), hunks_of(history)
    del tables["tree_entries"]
    table = frame(spark, history.dice.sample(hunks, len(hunks)), "diff_hunks")
    changes = defaultdict(Counter)
    for repo, name, old, new, *_, text in hunks:
        if len(history.parents[repo, name]) < 2:
            changes[repo, name][old, new, text] += 1
    alike = defaultdict(list)
    for commit, change in changes.items():
        alike[commit[0], frozenset(change.items())].append(commit)
    want = set()
    for group in alike.values():
        first = min(group, key=lambda c: (history.times[c], c[1]))
        want |= {(*c, first[1], len(group)) for c in group if len(group) > 1}
    found = branches.cherry_picks(tables["commit_log"], tables["commit_parents"], table).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 20

    reached = {c: history.reached(c) for c in history.known}
    lacking = set()
    for repo, ref, name in history.refs:
        for fix in reached[history.heads[repo]] if ref.startswith("refs/heads/") and (repo, name) in reached else ():
            if fix in changes and history.messages[fix] in FIXES:
                if not reached[repo, name] & set(alike[repo, frozenset(changes[fix].items())]):
                    lacking.add((repo, ref, fix[1], history.times[fix]))
    found = branches.missing_backports(**tables, diff_hunks=table, block_commits=block_commits).collect()
    assert {tuple(r) for r in found} == lacking and len(found) == len(lacking) > 20
