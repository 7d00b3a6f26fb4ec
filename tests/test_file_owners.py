"""File owners against a brute-force count over small hand-built rows."""

import itertools
from collections import defaultdict

from faultline.operators import scoring

from .conftest import frame, sha

# Made-up store rows.  Odd cases: a commit stored twice, a commit with two
# author emails, a commit without an email, a file row whose commit is not
# stored, a repeated file row, and a tie between two authors.
COMMITS = [
    ("r1", sha("c1"), "ann@x", "ann@x", None, "add parser", None),
    ("r1", sha("c1"), "ann@x", "ann@x", None, "add parser", None),
    ("r1", sha("c2"), "bob@x", "bob@x", None, "fix parser", None),
    ("r1", sha("c3"), "bob@x", "bob@x", None, "tidy", None),
    ("r1", sha("c3"), "cat@x", "cat@x", None, "tidy", None),
    ("r1", sha("c4"), None, None, None, "merge", None),
    ("r1", sha("c5"), "dan@x", "dan@x", None, "docs", None),
    ("r1", sha("c6"), "eve@x", "eve@x", None, "docs", None),
    ("r2", sha("c1"), "ann@x", "ann@x", None, "init", None),
]
FILES = [
    ("r1", sha("c1"), "src/parse.py"),
    ("r1", sha("c1"), "src/parse.py"),
    ("r1", sha("c2"), "src/parse.py"),
    ("r1", sha("c3"), "src/parse.py"),
    ("r1", sha("c4"), "src/parse.py"),
    ("r1", sha("c5"), "src/parse.py"),
    ("r1", sha("c6"), "README"),
    ("r1", sha("c5"), "README"),
    ("r1", sha("gone"), "README"),
    ("r2", sha("c1"), "src/parse.py"),
]


def brute_force(top):
    stored = {(r, h) for r, h, *_ in COMMITS}
    emails = defaultdict(set)
    for r, h, email, *_ in COMMITS:
        if email is not None:
            emails[(r, h)].add(email)
    hashes = defaultdict(set)
    for r, h, name in FILES:
        if (r, h) in stored:
            hashes[(r, name)].add(h)
    out = set()
    for (r, name), hs in hashes.items():
        counts = defaultdict(int)
        for h in hs:
            for email in emails[(r, h)]:
                counts[email] += 1
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
        for rank, (email, n) in zip(itertools.count(1), ranked):
            out.add((r, name, rank, email, n, len(hs), round(n / len(hs), 6)))
    return out


def test_file_owners_matches_brute_force(spark):
    commits = frame(spark, COMMITS, "commits")
    files = frame(spark, FILES, "file_paths")
    for top in (1, 2, 3, 10):
        got = {
            (r.repo, r.filename, r.rank, r.author_email, r.author_commits, r.all_count, round(r.share, 6))
            for r in scoring.file_owners(commits, files, top).collect()
        }
        assert got == brute_force(top), top


def test_file_owners_known_values(spark):
    commits = frame(spark, COMMITS, "commits")
    files = frame(spark, FILES, "file_paths")
    rows = scoring.file_owners(commits, files, 2).where("repo = 'r1'").orderBy("filename", "rank").collect()
    got = [(r.filename, r.rank, r.author_email, r.author_commits, r.all_count) for r in rows]
    # README: c5 and c6 are stored (the third row's commit is not); dan and
    # eve tie and the smaller email wins.  parse.py: five distinct commits,
    # bob in two of them.
    assert got == [
        ("README", 1, "dan@x", 1, 2),
        ("README", 2, "eve@x", 1, 2),
        ("src/parse.py", 1, "bob@x", 2, 5),
        ("src/parse.py", 2, "ann@x", 1, 5),
    ]
