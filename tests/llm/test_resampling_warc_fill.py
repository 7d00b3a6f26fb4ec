"""Importance draws, archives and fill-in-the-middle against brute force, on rows made up for the tests."""

import hashlib
import io
import math
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from faultline.llm import fill_middle, resampling, warc
from faultline.llm.rank_index import RankIndex
from faultline.llm.span_crc import BLOCK, crc32_spans
from faultline.session import scratch_path

# The last three columns have names that the operators use themselves.
DOCS = "doc_id long, text string, version string, weight int, rank string"
PAGES = "page_id long, url string, html string, digest string, refers_to string"
dice = random.Random(11)
WORDS = ["".join(dice.choices("abcdeéø漢7", k=dice.randint(1, 9))) for _ in range(60)]


def text(words):
    return "".join(dice.choice(WORDS) + dice.choice([" ", "\n", " \t", ", ", "-", " "]) for _ in range(words))


TEXTS = [(None, "no name " * 30), (1, None), (2, ""), (3, " \t\n"), (4, "漢" * 5000 + " End"), (5, "same " * 25), (5, "same " * 25)]
TEXTS += [(6, "a <S> marker"), (7, "\x0b  both ends \x1f  "), *[(i, text(dice.randint(1, 200))) for i in range(10, 150)]]


def documents(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, "v", 1, "r") for i, t in rows], DOCS)


def test_crc_of_spans_equals_zlib():
    data = np.frombuffer(dice.randbytes(40_000), np.uint8)
    sizes = [1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 2 * BLOCK, 9 * BLOCK + 5, 20_000, *[dice.randint(1, 300) for _ in range(500)]]
    starts = np.array([dice.randint(0, len(data) - size) for size in sizes])
    ends = starts + sizes
    assert crc32_spans(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def features(value):
    lower = re.sub("[A-Z]", lambda c: c[0].lower(), value or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def test_draw_matches_brute_force(spark):
    targets = [text(50) for _ in range(5)] + [None]
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    found = resampling.draw_scores(documents(spark), target).collect()
    source = Counter(f for _, t in TEXTS for f in features(t)[1])
    wanted = Counter(f for t in targets for f in features(t)[1])
    total, target_total = sum(source.values()), sum(wanted.values())

    def gain(f):
        return math.floor(1000 * math.log((wanted[f] + 1) * (total + 10_000) / ((source[f] + 1) * (target_total + 10_000))))

    rows = []
    for i, t in TEXTS:
        words, found_features = features(t)
        weight = sum(map(gain, found_features)) // max(len(found_features), 1)
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((i, words, len(found_features), weight, score))
    eligible = sorted((r for r in rows if r[1] >= 20 and r[4] is not None), key=lambda r: (-r[4], r[0]))
    assert len(eligible) > 50
    want = [(*r, None) for r in rows if r not in eligible[: len(eligible) // 4]]
    want += [(*r, place) for place, r in enumerate(eligible[: len(eligible) // 4], 1)]
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert Counter(tuple(r[c] for c in columns) for r in found) == Counter(want)
    drawn = resampling.draw(documents(spark), target)
    assert drawn.columns == documents(spark).columns and drawn.count() == len({r[0] for r in want if r[5]})


def test_draw_prefers_texts_like_the_target(spark):
    rows = [(i, " ".join(dice.choices(["wolf", "moor", "fern"] if i % 4 == 0 else ["bond", "swap", "fund"], k=40))) for i in range(200)]
    target = spark.createDataFrame([("wolf moor fern " * 50,)], "text string")
    drawn = [r["doc_id"] for r in resampling.draw(documents(spark, rows), target).collect()]
    # Without weights a quarter of the draw would be alike; the noise still lets some others in.
    assert len(drawn) == 50 and sum(i % 4 == 0 for i in drawn) >= 35


@pytest.mark.parametrize("error", [0, 5, 127])
def test_rank_index_is_exact(error):
    steps = [dice.choice([0, 1, 4, 7, 12, 90_000 if dice.random() < 0.01 else 5]) for _ in range(9_000)]
    for positions in (np.cumsum(steps), np.cumsum(steps[:3]), np.array([8]), np.array([], np.int64), np.arange(0, 60_000, 6)):
        index = RankIndex(positions, error)
        assert (index[np.arange(len(positions))] == positions).all()
        assert np.abs(index.residuals.astype(int)).max(initial=0) <= error
    assert len(index.ranks) < 10


def test_fill_in_middle_matches_brute_force(spark):
    made = fill_middle.fill_in_middle(documents(spark))
    text_again = fill_middle.restored(F.col("rearranged.output"), F.col("rearranged.form"))
    rows = made.withColumn("again", text_again).collect()
    assert made.columns == [*documents(spark).columns, "rearranged"]
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(TEXTS)
    forms = Counter()
    for r in rows:
        whole, got = r["text"] or "", r["rearranged"]
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", whole)
        h = [int(hashlib.sha256(f"42:{r['doc_id']}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        want = (len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        if h[3] % 100 < 80:
            want = (len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        if not whole or r["doc_id"] in (None, 6) or h[2] % 100 >= 50:
            want = (len(units), "plain", None, None, whole)
        assert tuple(got[c] for c in ("n", "form", "prefix_chars", "middle_chars", "output")) == want
        assert r["again"] == whole
        forms[got["form"]] += 1
    assert len(forms) == 3
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(made)


# Web pages made up for the test: equal payloads, a null, a null name and an address that would break a header.
HTML = [(i, f"http://a.example/{i}", f"<p>{text(80)}</p>") for i in range(40)]
HTML += [(50, "http://a.example/ä\r\nX: y", "<p>same</p>"), (51, None, "<p>same</p>"), (52, "u", "<p>same</p>"), (None, "u", "<p>same</p>")]
HTML += [(60, "u", None), (61, "u", ""), (70, "u", "twice"), (70, "u", "twice"), (71, "u", "x" * 3_000_000)]


def pages(spark, rows=HTML):
    return spark.createDataFrame([(*r, "d", "r") for r in rows], PAGES)


def test_archives_give_back_every_page(spark):
    archives = warc.write_archives(pages(spark), scratch_path(spark, "archives"), archive_bytes=20_000)
    rows = warc.read_archives(archives).collect()
    assert archives.count() > 1 and archives.agg(F.sum("records")).first()[0] == len(HTML) == len(rows)
    holders = defaultdict(set)
    for i, _, html in HTML:
        holders[html or ""].add(i if i is not None else -1)
    want = Counter()
    for i, _, html in HTML:
        html = html or ""
        last = max(holders[html])
        want[None if i is None else str(i), len(html.encode()), None if i == last else str(last), html if i == last else None] += 1
    got = Counter((r["id"], r["payload_bytes"], r["refers_to"], r["payload"] and r["payload"].decode() if r["payload"] != b"" else "") for r in rows)
    assert got == want
    assert all((r["record_type"] == "revisit") == (r["refers_to"] is not None) and r["problem"] is None for r in rows)


def test_small_payloads_are_always_written(spark):
    archives = warc.write_archives(pages(spark), scratch_path(spark, "archives"), least_bytes=12)
    assert {r["record_type"] for r in warc.read_archives(archives).collect()} == {"response"}


def archive(records, dictionary=b"", packed=False):
    """An archive written by hand, with its dictionary plain or compressed."""
    content = zstandard.compress(dictionary) if packed else dictionary
    lead = struct.pack("<II", warc.DICTIONARY_MAGIC, len(content)) + content if dictionary else b""
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return lead + b"".join(zstandard.ZstdCompressor(dict_data=known).compress(r) for r in records)


def test_reader_takes_the_dictionary_from_the_leading_frame():
    records = [warc.record(str(i), "u", text(60).encode(), None, "2024-01-01T00:00:00Z") for i in range(300)]
    dictionary = zstandard.train_dictionary(4_000, records, k=200, d=8).as_bytes()
    for data in (archive(records), archive(records, dictionary), archive(records, dictionary, packed=True), b""):
        assert list(warc.frames(io.BytesIO(data))) == (records if data else [])
    assert len(archive(records, dictionary)) < len(archive(records))
    with pytest.raises(ValueError):
        list(warc.frames(io.BytesIO(archive(records)[:-3])))


def test_damaged_records_are_reported(spark, tmp_path):
    good = warc.record("1", "u", b"payload", None, "2024-01-01T00:00:00Z")
    # Records damaged on purpose.
    bad = [good[:-1], good.replace(b"payload", b"paylaod"), good.replace(b"WARC-Date", b"X"), good.replace(b"Length: 7", b"Length: 8"), b"x"]
    path = tmp_path / "a.warc.zst"
    path.write_bytes(archive([good, *bad, good]) + b"rest")
    rows = warc.read_archives(spark.createDataFrame([(str(path),)], "path string")).orderBy("frame").collect()
    assert [r["problem"] is None for r in rows] == [True, *[False] * len(bad), True, False]
    assert [r["payload"] for r in rows if r["problem"] is None] == [b"payload"] * 2


def test_empty_tables(spark):
    docs, target = documents(spark, []), spark.createDataFrame([], "text string")
    assert resampling.draw_scores(docs, target).count() == 0
    assert resampling.draw_scores(documents(spark), target).count() == len(TEXTS)
    assert fill_middle.fill_in_middle(docs).count() == 0
    assert warc.read_archives(warc.write_archives(pages(spark, []), scratch_path(spark, "archives"))).count() == 0
