"""A six-commit history whose expected results are worked out by hand.

Commit cN is dated 2024-01-0N 10:00 UTC (c2 recorded as 12:00+02:00).  The
'\\n' in c6 is two characters, a backslash and an 'n'; c4 has real newlines.
All names and addresses are made up for the test.
"""

from faultline.sources.tables import RawHistory

from tests.conftest import frame, sha

REPO = "acme/app"
MESSAGES = {
    "c1": "Initial import",
    "c2": "Fix crash in parser",
    "c3": "Add config loader",
    "c4": "Tidy imports\n\nCloses #7",
    "c5": "Rename prefix option",
    "c6": "Escape \\n then revert",
}
# Files after each commit: path -> blob content id.
TREES = {
    "c1": {"a.go": "a1", "b.go": "b1"},
    "c2": {"a.go": "a2", "b.go": "b1"},
    "c3": {"a.go": "a2", "b.go": "b1", "lib/c.go": "c1"},
    "c4": {"a.go": "a3", "b.go": "b2", "lib/c.go": "c1"},
    "c5": {"a.go": "a3", "b.go": "b2", "lib/c.go": "c2"},
    "c6": {"a.go": "a3", "lib/c.go": "c2", "docs/d.md": "d1"},
}


def h(name):
    return sha(name)


def tree_rows(files):
    """tree_entries rows for a file map; returns (root tree hash, rows)."""
    root = {}
    for path, blob in files.items():
        node = root
        *dirs, name = path.split("/")
        for d in dirs:
            node = node.setdefault(d, {})
        node[name] = blob
    rows = []

    def emit(node):
        entries = []
        for name, child in sorted(node.items()):
            if isinstance(child, dict):
                entries.append((name, "tree", "040000", emit(child)))
            else:
                entries.append((name, "blob", "100644", h("blob:" + child)))
        tree = h("tree:" + repr(entries))
        rows.extend((REPO, tree, n, k, m, o) for n, k, m, o in entries)
        return tree

    return emit(root), rows


def raw_history(spark) -> RawHistory:
    log, parents, entries = [], [], set()
    for i in range(1, 7):
        c = f"c{i}"
        root, rows = tree_rows(TREES[c])
        entries.update(rows)
        when = "2024-01-02T12:00:00+02:00" if c == "c2" else f"2024-01-0{i}T10:00:00Z"
        log.append(
            (REPO, h(c), root, "Dev 1", "dev1@example.com", "Dev 2", "dev2@example.com", "", MESSAGES[c], when, when)
        )
        if i > 1:
            parents.append((REPO, h(c), h(f"c{i-1}"), 0))
    return RawHistory(
        repositories=frame(spark, [(REPO, "/srv/git/acme/app.git", "main")], "repositories"),
        git_refs=frame(spark, [(REPO, "refs/heads/main", h("c6")), (REPO, "HEAD", h("c6"))], "git_refs"),
        commit_log=frame(spark, log, "commit_log"),
        commit_parents=frame(spark, parents, "commit_parents"),
        tree_entries=frame(spark, sorted(entries), "tree_entries"),
    )
