"""Versions of files and suspects of fixes against a walk commit by commit."""

import pytest

from faultline.operators import scoring
from tests.histories import History

FIXES = {"fix it", "Fixes: all\n\nbody", "closed"}


@pytest.fixture(scope="module")
def history():
    return History(3)


def test_directories_count_each_commit_once(spark, history):
    tables = history.tables(spark)
    rows = scoring.directory_bugspots(tables["commit_log"], tables["commit_parents"], tables["tree_entries"]).collect()
    touched = {}
    for commit in history.known:
        parent = history.first_parent(commit)
        before, after = history.files[parent] if parent else {}, history.files[commit]
        if len(history.parents[commit]) < 2:
            for name in {n for n in before | after if before.get(n) != after.get(n)}:
                parts = name.split("/")[:-1]
                for depth in range(len(parts) + 1):
                    touched.setdefault((commit[0], "/".join(parts[:depth]), depth), set()).add(commit)
    want = {(*key, sum(history.messages[c] in FIXES for c in own), len(own)) for key, own in touched.items()}
    assert {(r["repo"], r["directory"], r["depth"], r["fixes_count"], r["all_count"]) for r in rows} == want
    assert len(rows) == len(want)
    assert all(r["bug_spot_likelihood"] == pytest.approx(r["fixes_count"] / r["all_count"]) for r in rows)


def renames_of(history):
    """Changes by which files are added, edited, deleted, renamed and swapped, and each commit's file by name.

    A file is known by the commit and the name with which it was first added.
    """
    dice, rows, held = history.dice, [], {}
    names = ["a", "b", "c", "lib/d", "lib/e", "f"]
    for commit in history.known:
        parent = history.first_parent(commit)
        before = held[parent] if parent else {}
        after, changes = dict(before), []
        free = [n for n in names if n not in before]
        others = [held[p] for p in history.parents[commit][1:] if p in held]
        for name in free:
            having = [files for files in others if name in files]
            if having and dice.random() < 0.7:
                after[name] = having[0][name]
                changes.append(("", name))
        old = sorted(before)
        dice.shuffle(old)
        for _ in range(dice.choice([1, 1, 2, 3])):
            action, new = dice.choice("aaeedrrs"), [n for n in free if n not in after]
            if action == "a" and new:
                having = [files for files in others if new[0] in files]
                after[new[0]] = having[0][new[0]] if having else (commit, new[0])
                changes.append(("", new[0]))
            elif action == "e" and old:
                name = old.pop()
                changes.append((name, name))
            elif action == "d" and old:
                name = old.pop()
                del after[name]
                changes.append((name, ""))
            elif action == "r" and old and new:
                name = old.pop()
                after[new[-1]] = after.pop(name)
                changes.append((name, new[-1]))
            elif action == "s" and len(old) > 1:
                one, two = old.pop(), old.pop()
                after[one], after[two] = after[two], after[one]
                changes += [(one, two), (two, one)]
        held[commit] = after
        rows += [(*commit, *change, i, 1, 1, 1, 1, "t") for change in changes for i in range(dice.choice([1, 2]))]
    return rows, held
