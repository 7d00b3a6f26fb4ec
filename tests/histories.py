"""Random histories, made up for the tests: merges, shallow ends, files that change, vanish and return."""

import random
from collections import Counter
from datetime import datetime, timedelta

from tests.conftest import frame, sha


class History:
    """Commits of some repositories with their parents, files and raw tables."""

    def __init__(self, seed: int, sizes=(120, 30)):
        self.dice = dice = random.Random(seed)
        self.parents, self.files, self.messages, self.times, self.heads = {}, {}, {}, {}, {}
        self.refs, self.entries, self.missing = [], {}, set()
        for number, size in enumerate(sizes):
            repo, names = f"org/r{number}", []
            for i in range(size):
                key = (repo, sha(f"{seed}{repo}{i}"))
                parents = [names[-1 if dice.random() < 0.8 else dice.randrange(max(i - 12, 0), i)]] if i else []
                if i > 4 and dice.random() < 0.2:
                    parents += dice.sample([n for n in names[-10:] if n not in parents], dice.choice([1, 1, 2]))
                self.parents[key], files = parents, dict(self.files[parents[0]]) if parents else {}
                for other in parents[1:]:
                    files |= dict(dice.sample(sorted(self.files[other].items()), min(2, len(self.files[other]))))
                for _ in range(dice.choice([0, 1, 1, 2, 4])):
                    path = dice.choice(["a.go", "lib/b.go", "lib/c d.go", "lib/deep/e.go", "x/f", "é.md"])
                    if dice.random() < 0.25:
                        files.pop(path, None)
                    else:
                        files[path] = sha(f"content {dice.randrange(4)}")
                self.files[key] = files
                self.messages[key] = dice.choice(["fix it", "Fixes: all\n\nbody", "add it", "prefix", "closed"])
                skew = dice.choice([0] * 12 + [-300, 200, -5000])
                self.times[key] = datetime(2024, 1, 1) + timedelta(hours=i // 2 + skew)
                names.append(key)
            self.heads[repo] = names[-1]
            self.refs += [(repo, "refs/heads/main", names[-1][1]), (repo, "refs/tags/v1", names[size // 2][1])]
            self.refs += [(repo, f"refs/heads/b{n}", dice.choice(names)[1]) for n in range(5)]
            # The oldest commit is not in the log.
            self.missing.add(names[0])
        self.known = [c for c in self.parents if c not in self.missing]

    def tree(self, files: dict) -> str:
        """The hash of a directory, whose entries are noted down."""
        folders, listed = {}, []
        for path, content in sorted(files.items()):
            name, slash, rest = path.partition("/")
            if slash:
                folders.setdefault(name, {})[rest] = content
            else:
                listed.append((name, "blob", "100644", content))
        listed += [(name, "tree", "040000", self.tree(inside)) for name, inside in folders.items()]
        name = sha(repr(sorted(listed)))
        self.entries[name] = listed
        return name

    def tables(self, spark) -> dict:
        log, edges, trees = [], [], set()
        for repo, name in self.known:
            at = self.times[repo, name].isoformat() + "Z"
            tree = self.tree(self.files[repo, name])
            message = self.messages[repo, name]
            log += [(repo, name, tree, "A", "a@x", "C", "c@x", "", message, at, at)] * self.dice.choice([1, 1, 1, 2])
            edges += [(repo, name, parent[1], i) for i, parent in enumerate(self.parents[repo, name])]
        for repo in self.heads:
            trees |= {(repo, tree, *entry) for tree, listed in self.entries.items() for entry in listed}
        rows = {
            "repositories": [(repo, "p", None) for repo in self.heads],
            "git_refs": self.refs,
            "commit_log": log,
            "commit_parents": edges,
            "tree_entries": sorted(trees),
        }
        return {name: frame(spark, table, name) for name, table in rows.items()}

    def first_parent(self, commit):
        parents = self.parents[commit]
        return parents[0] if parents and parents[0] not in self.missing else None

    def reached(self, commit) -> set:
        """The commit and all that it builds on, as far as the log has them."""
        found, waiting = set(), [commit]
        while waiting:
            at = waiting.pop()
            if at not in found and at not in self.missing:
                found.add(at)
                waiting += self.parents[at]
        return found


def edited(dice, lines, commit):
    """``lines`` after random edits by ``commit``, as (hunks, removed lines, new lines)."""
    hunks, removed, after, at = [], [], [], 0
    while at <= len(lines):
        kept = dice.randrange(0 if not hunks else 1, 9)
        after += lines[at : at + kept]
        at += kept
        old, new = lines[at : at + dice.choice([0, 1, 1, 3, 30])], [commit] * dice.choice([0, 1, 2, 5])
        if at <= len(lines) and (old or new):
            starts = at + bool(old), len(after) + bool(new)
            hunks.append((starts[0], len(old), starts[1], len(new)))
            removed += old
            after += new
            at += len(old)
    return hunks, removed, after


def line_history(history):
    """Hunks of files that are added, edited, renamed, swapped and deleted, and the writers of removed lines."""
    dice, held, rows, removed = history.dice, {}, [], {}
    for commit in history.known:
        parent = history.first_parent(commit)
        files = dict(held[parent]) if parent else {}
        before, after, moves = dict(files), files, []
        for name in dice.sample(["a", "b", "lib/c", "d"], dice.choice([1, 2, 3])):
            if name not in before:
                if name not in after:
                    moves.append(("", name))
                    after[name] = [commit] * dice.randrange(1, 30)
            elif name in after and (action := dice.choice("eeeeedr")) != "e":
                free = [n for n in "xyz" if n not in before and n not in after]
                if action == "d" or free:
                    new = free[0] if action == "r" else ""
                    del after[name]
                    moves.append((name, new))
            else:
                moves.append((name, name))
        if len(moves) > 1 and all(old == new for old, new in moves[:2]):
            (one, _), (two, _) = moves[:2]
            moves[:2] = [(one, two), (two, one)]
        for old, new in moves:
            if not old:
                hunks = [(0, 0, 1, len(after[new]))]
            elif not new:
                lines = before[old]
                hunks = [(1, len(lines), 0, 0)] if lines else []
                removed.setdefault(commit, Counter()).update(lines)
            else:
                hunks, gone, after[new] = edited(dice, before[old], commit)
                # Renames without changed lines are noted as well.
                hunks = hunks or [(0, 0, 0, 0)]
                removed.setdefault(commit, Counter()).update(gone)
            rows += [(*commit, old, new, i, *hunk, "t") for i, hunk in enumerate(hunks)]
        held[commit] = after
    return rows, removed
