"""File trees on small histories made up for the test."""

import os

from faultline.operators import trees
from faultline.session import checkpoint_root
from tests.conftest import frame, sha

REPO = "acme/trees"
AT = "2024-01-01T00:00:00Z"


def _log(spark, hashes):
    rows = [(REPO, f"c{i}", tree, "A", "a@x", "A", "a@x", "", "work", AT, AT) for i, tree in enumerate(hashes)]
    return frame(spark, rows, "commit_log")


def _size(folder):
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def test_directories_are_compared_as_one_row_each(spark):
    same = [(f"f{i}", "blob", sha(f"{i}")) for i in range(50)]
    old = [*same, ("odd", "blob", "ABC"), ("gone", "blob", sha("gone")), ("lib", "tree", "sub"), ("mod", "commit", sha("m"))]
    new = [*same, ("odd", "blob", "abc"), ("gone", "tree", sha("dir")), ("mod", "blob", sha("m"))]
    listed = {"old": old, "new": new, "sub": [("x", "blob", "tail f")], sha("dir"): [("y", "blob", sha("y"))]}
    rows = [(REPO, tree, name, kind, "0", obj) for tree, held in listed.items() for name, kind, obj in held]
    entries = frame(spark, rows, "tree_entries")
    held = trees._trees(entries)
    assert held.count() == len(listed)
    # Names lead to numbers, not to whole hashes, as these maps are what a walk moves.
    assert dict(held.dtypes)["entries"] == "map<string,bigint>"
    parents = frame(spark, [(REPO, "c1", "c0", 0)], "commit_parents")
    got = trees.changed_files(_log(spark, ["old", "new"]), parents, entries, with_object=True).where("commit_hash = 'c1'")
    assert {tuple(r)[2:] for r in got.collect()} == {
        ("odd", "modified", "abc"),
        ("gone", "deleted", sha("gone")),
        ("gone/y", "added", sha("y")),
        ("lib/x", "deleted", "tail f"),
        ("mod", "added", sha("m")),
    }


def test_snapshots_store_no_file_rows(spark):
    roots = [f"t{i}" for i in range(20)]
    rows = [(REPO, root, "lib", "tree", "0", "shared") for root in roots]
    rows += [(REPO, "shared", f"a file with a long name {i:04d}", "blob", "0", sha(f"{i}")) for i in range(1000)]
    before = _size(checkpoint_root(spark))
    files = trees.file_snapshot(_log(spark, roots), frame(spark, rows, "tree_entries"))
    assert files.distinct().count() == 20 * 1000
    assert _size(checkpoint_root(spark)) - before < 100_000


def test_snapshots_walk_numbers_instead_of_hashes(spark):
    rows = [(REPO, "root", "lib", "tree", "0", "sub"), (REPO, "sub", "deep", "tree", "0", "end"), (REPO, "end", "f", "blob", "0", sha("f"))]
    entries = frame(spark, rows, "tree_entries")
    roots = _log(spark, ["root", "gone"]).select("repo", trees._key("tree_hash").alias("root_key"))
    folders = trees._directories(roots, entries)
    assert dict(folders.dtypes)["tree"] == "bigint"
    assert sorted(r.prefix for r in folders.collect()) == ["", "", "lib/", "lib/deep/"]
    got = trees.file_snapshot(_log(spark, ["root", "gone"]), entries, with_object=True).collect()
    assert [tuple(r) for r in got] == [(REPO, "c0", "lib/deep/f", sha("f"))]
