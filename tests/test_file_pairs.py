"""Files that change together, and forecasts from earlier fixes, on small histories made up for the test."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from faultline.operators import defects, scoring, trees
from tests.conftest import frame

REPO = "acme/wide"


def _history(spark, changes, messages=None, years=None):
    """A line of commits, each of which gives new contents to the named files."""
    log, parents, entries, content = [], [], [], {}
    for i, names in enumerate(changes):
        content |= {name: f"{name}@{i}" for name in names}
        at = f"{years[i] if years else 2024}-01-01T00:00:{i:02d}Z"
        message = messages[i] if messages else "work"
        log.append((REPO, f"c{i}", f"t{i}", "A", "a@x", "A", "a@x", "", message, at, at))
        entries += [(REPO, f"t{i}", name, "blob", "100644", blob) for name, blob in content.items()]
        if i:
            parents.append((REPO, f"c{i}", f"c{i - 1}", 0))
    rows = {"commit_log": log, "commit_parents": parents, "tree_entries": entries}
    return [frame(spark, r, name) for name, r in rows.items()]


def test_pairs_with_a_wide_first_commit_match_brute_force(spark):
    files = [f"f{i:03d}" for i in range(400)]
    changes = [files, files[:3], files[1:5], files[390:], files[2:4]]
    tables = _history(spark, changes)
    counts = Counter(pair for names in changes for pair in combinations(sorted(names), 2))
    for least in (2, 3):
        got = trees.co_changed_files(*tables, min_commits=least).collect()
        want = {pair: n for pair, n in counts.items() if n >= least}
        assert {(r["file_a"], r["file_b"]): r["co_commits"] for r in got} == want


def test_forecast_uses_earlier_years_only(spark):
    changes = [["a", "b", "c"], ["a"], ["b"], ["a", "c"], ["c"]]
    messages = ["start", "fix a", "fix b", "fixes again", "prefix only"]
    tables = _history(spark, changes, messages, years=[2020, 2021, 2021, 2022, 2023])
    got = [tuple(r) for r in defects.bugspot_backtest(*tables).collect()]
    # 2021 has no forecast and 2023 no fix; of a and b, only a is fixed again in 2022.
    assert got == [(REPO, 2022, 2, 2, 1, 0.5)]


def test_latency_counts_the_first_later_fix(spark):
    sha = {c: c * 40 for c in "abcd"}
    rows = [("a", "add", "00:00:00"), ("b", f"Fixes: {'A' * 12}", "00:01:00"), ("c", "more", "00:02:00"), ("d", "end", "00:03:00")]
    log = [
        (REPO, sha[h], "t", "A", "a@x", "A", "a@x", "", text, f"2024-01-01T{at}Z", f"2024-01-01T{at}Z") for h, text, at in rows
    ]
    notes = [
        (REPO, sha["c"], f"This reverts commit {sha['a']}."),  # later than the first fix
        (REPO, sha["d"], f"reverts {sha['b'][:7]}\nfix {sha['c'][:6]}"),  # the second name is too short
        (REPO, sha["a"], f"fixed {sha['d']}"),  # the fix is older than what it names
        (REPO, sha["d"], f"prefix {sha['c']}"),
    ]
    got = defects.fix_latency(frame(spark, log, "commit_log"), frame(spark, notes, "commit_notes")).collect()
    assert [tuple(r) for r in got] == [(REPO, 2, 90.0, 90.0)]


def test_commits_that_repeat_a_step_are_all_counted(spark):
    log, parents, _ = _history(spark, [["lib/a", "lib/b"]] * 5, ["start", "fix it", "work", "fix it", "work"])
    # The history goes back and forth between two trees made up for the test.
    log = log.withColumn("tree_hash", F.concat(F.lit("t"), (F.substring("hash", 2, 1).cast("int") % 2).cast("string")))
    rows = [(REPO, f"t{i}", "lib", "tree", "0", f"l{i}") for i in range(2)]
    rows += [(REPO, f"l{i}", name, "blob", "0", f"{name}{i}") for i in range(2) for name in "ab"]
    tables = log, parents, frame(spark, rows, "tree_entries")
    assert [tuple(r)[1:4] for r in trees.co_changed_files(*tables, min_commits=3).collect()] == [("lib/a", "lib/b", 5)]
    churn = {tuple(r)[1:6] for r in trees.file_churn(*tables).collect()}
    assert churn == {("lib/a", 5, 1, 4, 0), ("lib/b", 5, 1, 4, 0)}
    counts = {r["hash"]: tuple(r)[2:] for r in trees.commit_change_counts(*tables).collect()}
    assert counts == {"c0": (2, 0, 0)} | {f"c{i}": (0, 2, 0) for i in range(1, 5)}
    spots = {(r["filename"], r["fixes_count"], r["all_count"]) for r in scoring.bugspots_changed_files(*tables).collect()}
    assert spots == {("lib/a", 2, 5), ("lib/b", 2, 5)}
    folders = {(r["directory"], r["fixes_count"], r["all_count"]) for r in scoring.directory_bugspots(*tables).collect()}
    assert folders == {("", 2, 5), ("lib", 2, 5)}
    steps, _ = trees.tree_steps(*tables)
    assert steps.select("root_key").distinct().count() == 3
