"""Text operators against brute force, exact round trips and held-out labels, on small rows made up for the tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import (
    decontamination,
    exact_dedup,
    language_model,
    line_dedup,
    quality,
    segmentation,
    simhash,
    span_dedup,
    token_counts,
    toxicity,
)

# Names that operators might use themselves.
SCHEMA = "doc_id long, text string, version string, label int, key string, content string, n long"
dice = random.Random(5)
WORDS = ["".join(dice.choices("abcdefghijklmnop", k=dice.randint(2, 8))) for _ in range(400)]


def sentence(size=9):
    return " ".join(dice.choices(WORDS, k=size)).capitalize() + "."


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "v", 1, "k", "c", 2) for i, t in texts], SCHEMA)


PASSAGE = " ".join(sentence() for _ in range(8))
LINES = "\n".join(sentence(12) for _ in range(5))
ODD = [(None, "no name"), (1, None), (2, ""), (3, " \t\n"), (4, "same text"), (4, "same text"), (5, "same  text"), (6, "x" * 50_000)]
TEXTS = ODD + [
    (10, f"{sentence()} {PASSAGE} {sentence()}"),
    (11, f"{sentence()} {sentence()} {PASSAGE}"),
    (12, f"{sentence()}\n{LINES}\n{sentence()}"),
    (13, f"{LINES}\n{sentence()}"),
    (14, " ".join(sentence() for _ in range(30))),
]


@pytest.mark.parametrize("least_spread", [1, 1000])
def test_exact_duplicates_match_brute_force(spark, least_spread):
    rows = exact_dedup.equal_texts(frame(spark, TEXTS), least_spread=least_spread).collect()
    bare = {i: "".join((t or "").split()) for i, t in TEXTS}
    size = Counter("".join((t or "").split()) for _, t in TEXTS)
    assert len(rows) == len(TEXTS)
    for r in rows:
        same = [(-len(t or ""), i is None, i) for i, t in TEXTS if "".join((t or "").split()) == bare[r["doc_id"]]]
        assert r["keep_id"] == min(same)[2] and r["group_size"] == size[bare[r["doc_id"]]]
        assert r["text_sha256"] == hashlib.sha256(bare[r["doc_id"]].encode()).hexdigest()
    assert sum(r["kept"] for r in rows) == len(size)


def test_copies_meet_in_the_sort_unless_very_many_texts_begin_alike(spark):
    start = "very common start " * 5
    texts = [f"{start}{i % 50}" for i in range(400)] + [f"{i % 100} {sentence()}" for i in range(100)] * 3
    runs = exact_dedup.sorted_runs(frame(spark, enumerate(texts)), "doc_id", "text", least_spread=100)
    heads = Counter((r["split"], r["digest"]) for r in runs.where("place = 1").collect())
    ordinary = [n for (split, _), n in heads.items() if not split]
    assert ordinary == [1] * 100 and len(heads) == 150 and sum(heads.values()) > 150


def test_near_duplicates_match_brute_force(spark):
    base = [w for _ in range(60) for w in dice.choices(WORDS, k=9)]
    texts = TEXTS + [(20 + i, " ".join([*base[: 9 * i], "changed", *base[9 * i + 1 :]])) for i in range(12)]
    rows = simhash.near_duplicates(frame(spark, texts)).collect()
    prints = {i: simhash.fingerprint(t or "") % (1 << 64) for i, t in texts}
    root = {i: i for i in prints if i is not None}
    for _ in root:
        root = {a: min(root[b] for b in root if (prints[a] ^ prints[b]).bit_count() <= 3) for a in root}
    for r in rows:
        assert int(r["fingerprint"], 16) == prints[r["doc_id"]]
        if r["doc_id"] is not None:
            assert r["component_id"] == root[r["doc_id"]]
    assert len({root[i] for i in range(20, 32)}) < 12


def test_repeated_passages_and_lines_are_cut_once(spark):
    docs = frame(spark, TEXTS)
    found = {r["doc_id"]: r for r in span_dedup.without_repeats(docs).collect()}
    assert {11, 13} <= set(found) <= {11, 13} and PASSAGE not in found[11]["text"] and found[11]["removed"] == 8
    lines = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(docs).collect()}
    assert set(lines) == {13} and lines[13] == TEXTS[-2][1].split("\n")[-1]


def test_long_repeats_of_one_or_two_sentences_are_cut(spark):
    long, short, halves = sentence(50), sentence(12), f"{sentence(25)} {sentence(25)}"
    texts = {1: long, 2: long.replace(" ", "  "), 3: f"{sentence()} {halves}", 4: f"{halves} {short}", 5: f"{short} {long}", 6: short}
    found = {r["doc_id"]: r["text"] for r in span_dedup.without_repeats(frame(spark, texts.items())).collect()}
    assert found == {2: "", 4: short, 5: f"{short} "}


def test_repeats_match_brute_force(spark):
    """Sentences in a run of at least so many words that an earlier place holds, by comparing all runs."""
    pool = [sentence(dice.randint(3, 25)) for _ in range(40)]
    texts = {}
    for i in range(60):
        at = dice.randrange(30)
        texts[i] = [*(sentence() for _ in range(dice.randint(0, 3))), *pool[at : at + dice.randint(1, 9)], sentence()]
    rows = frame(spark, [(i, " ".join(parts)) for i, parts in texts.items()])
    found = {r["doc_id"]: set(r["repeated"]) for r in span_dedup.repeated_sentences(rows, min_words=30).collect()}
    seen, want = set(), {}
    for i, parts in texts.items():
        runs = [(a, b) for a in range(len(parts)) for b in range(a + 1, len(parts) + 1)]
        runs = [(a, b) for a, b in runs if sum(len(p.split()) for p in parts[a:b]) >= 30]
        covered = {at for a, b in runs if tuple(parts[a:b]) in seen for at in range(a, b)}
        seen |= {tuple(parts[a:b]) for a, b in runs}
        if covered:
            want[i] = covered
    assert found == want and len(want) > 20


def test_passages_pasted_into_sentences_are_found(spark):
    """Passages of over 50 words stand in two documents each, at any word; other documents share nothing."""
    hosts = {i: " ".join(sentence(dice.randint(4, 16)) for _ in range(20)).split(" ") for i in range(900)}
    for n in range(300):
        passage = [sentence(dice.randint(4, 16))]
        while len(" ".join(passage).split()) <= 50:
            passage.append(sentence(dice.randint(4, 16)))
        for i in (n, 300 + n):
            at = dice.randrange(len(hosts[i]))
            hosts[i][at:at] = " ".join(passage).split(" ")
    found = span_dedup.without_repeats(frame(spark, [(i, " ".join(words)) for i, words in hosts.items()])).select("doc_id")
    found = {r["doc_id"] for r in found.collect()}
    assert found <= set(range(300, 600)) and len(found) >= 270


def test_long_repeats_of_one_or_two_lines_are_deleted(spark):
    long, short, halves = sentence(60), sentence(12), f"{sentence(30)}\n{sentence(30)}"
    texts = {1: long, 2: long, 3: f"{sentence()}\n{halves}", 4: f"{halves}\n{short}", 5: f"{short}\n{long}\n\n{long}", 6: short}
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(frame(spark, texts.items())).collect()}
    assert found == {2: "", 4: short, 5: f"{short}\n"}


def test_leaks_are_found_and_dropped(spark):
    items = spark.createDataFrame([(7, f"{PASSAGE}"), (8, sentence(20)), (9, None)], "item_id long, text string")
    items = decontamination.question_and_answer(items)
    docs = frame(spark, TEXTS)
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, items).collect()} == {(10, 7), (11, 7)}
    assert decontamination.drop_leaks(docs, items).count() == len(TEXTS) - 2


def test_leak_is_found_behind_passages_that_hold_only_the_items_end(spark):
    item = [f"item{i}" for i in range(64)] + ["of", "the"]
    copy = [*item[:20], "changed", *item[21:]]
    filler = [f"word{i}" for i in range(600)]
    docs = frame(spark, [(1, " ".join(["of", "the", *filler, *copy])), (2, " ".join(["of", "the", *filler]))])
    items = spark.createDataFrame([(7, " ".join(item[:40]), " ".join(item[40:]))], "item_id long, question string, answer string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, items).collect()] == [(1, 7)]
    assert [r["doc_id"] for r in decontamination.drop_leaks(docs, items).collect()] == [2]


def _labelled(spark):
    rows, labels = [], []
    for i in range(600):
        bad, junk = i % 5 == 0, i % 7 == 0
        words = " ".join(sentence() for _ in range(6))
        words = " ".join(w + "$$$" for w in words.split()) if junk else words
        rows.append((i, words + (" you vileword" if bad else "")))
        labels.append((i, int(not junk), int(bad)))
    labels.append((None, None, None))
    return frame(spark, [*rows, *ODD[:4]]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxic_documents_held_out(spark):
    docs, labels = _labelled(spark)
    kinds = toxicity.labelled_categories()
    found = toxicity.toxic_documents(docs, labels.where("doc_id % 3 > 0 or doc_id is null"), kinds)
    assert found.columns == ["doc_id", *kinds]
    assert {r["doc_id"] for r in found.collect()} == set(range(0, 600, 5))
    assert toxicity.drop_toxic(docs, labels, kinds).count() == docs.count() - 120
    assert toxicity.drop_toxic(docs, labels.limit(0), kinds).count() == docs.count()


def test_quality_held_out(spark):
    docs, labels = _labelled(spark)
    rows = quality.score_quality(docs, labels, F.col("quality") == 1, F.col("doc_id") % 3 == 0).collect()
    right = [r["predicted"] == int(r["doc_id"] % 7 != 0) for r in rows if r["held_out"] and r["doc_id"] > 6]
    assert len(rows) == docs.count() and np.mean(right) > 0.95 and all(0 <= r["score"] <= 1 for r in rows)


def _tree_weighting(train, text, depth):
    """Context-tree weighting written down directly: recursion over contexts, one bit at a time."""
    seen = Counter()
    for t in train:
        data = b"\xff" * depth + t + b"\xff"
        for i in range(depth, len(data)):
            for k in range(8):
                seen[data[i - depth : i], 1 << k | data[i] >> 8 - k, data[i] >> 7 - k & 1] += 1

    def counts(context, node):
        return [sum(n for (c, m, b), n in seen.items() if m == node and b == bit and c.endswith(context)) for bit in (0, 1)]

    def weigh(context, node):
        a, b = counts(context, node)
        own = math.exp(math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1)) / math.pi
        if len(context) == depth:
            return own, own
        longer = {c[depth - len(context) - 1 :] for c, m, _ in seen if m == node and c.endswith(context)}
        return own, (own + math.prod(weigh(c, node)[1] for c in longer)) / 2

    def chance(full, size, node):
        a, b = counts(full[depth - size :], node)
        one = (b + 0.5) / (a + b + 1)
        if size == depth:
            return one
        own, mixed = weigh(full[depth - size :], node)
        return own / 2 / mixed * one + (1 - own / 2 / mixed) * chance(full, size + 1, node)

    data, total = b"\xff" * depth + text + b"\xff", 0.0
    for i in range(depth, len(data)):
        for k in range(8):
            one = chance(data[i - depth : i], 0, 1 << k | data[i] >> 8 - k)
            total += math.log10(one if data[i] >> 7 - k & 1 else 1 - one)
    return total


def test_likelihoods_match_direct_weighting(spark):
    texts = [(1, "Abab abba"), (2, "abab"), (3, None), (4, "abz ab")]
    rows = {r["doc_id"]: r for r in language_model.score_texts(frame(spark, texts), F.col("doc_id") == 4, depth=3).collect()}
    train = [b"abab abba", b"abab", b""]
    for i, t in texts:
        assert rows[i]["score"] == pytest.approx(_tree_weighting(train, (t or "").lower().encode(), 3), abs=1e-6)
    assert rows[4]["held_out"] and rows[4]["n_tokens"] == 3 and rows[4]["n_known"] == 1
    assert rows[4]["train_tokens"] == 6 and rows[3]["n_tokens"] == 1
    assert rows[2]["base_score"] == pytest.approx(math.log10(2.1 / 6.4) * 0 + math.log10(1.1 / 6.4) * 0 + sum(
        math.log10((c + 0.1) / (6 + 0.1 * 4)) for c in (2, 3)))


def test_branches_weighed_apart_give_one_model(spark, monkeypatch):
    dice = random.Random(5)
    text = " ".join(dice.choice(["the", "then", "ether", "été", "other", "hen", "漢字"]) + dice.choice("abcdefghijkl") for _ in range(3000))
    keys, counts = np.unique(np.concatenate(list(language_model.grams(text.encode()))), return_counts=True)
    counts[::9] = 0
    monkeypatch.setattr(language_model, "GRAMS_AT_ONCE", 100)
    rows = spark.createDataFrame(list(zip(keys.tolist(), counts.tolist(), strict=True)), "key long, n long")
    found = {r.key: r.value for r in language_model.estimates(rows).collect()}
    # All contexts in one place.
    monkeypatch.setattr(language_model, "LOCAL_DEPTH", 0)
    levels, place, bits = language_model._levels(keys, counts.astype(float), language_model.DEPTH)
    roots = len(levels[-1].node)
    one = language_model._mixed(levels, np.zeros(roots), np.ones(roots))[0][place]
    want = np.log10(np.where(bits == 1, one, 1 - one)).sum(axis=0)
    assert len(found) == len(keys) > 500
    assert [found[k] for k in keys.tolist()] == pytest.approx(want.tolist(), abs=1e-9)


def test_counts_follow_edits(spark):
    docs = frame(spark, TEXTS).withColumn("edits", F.expr("array(struct(3L as start, 9L as stop, 'it''s' as text), struct(0L as start, 0L as stop, ' ' as text))"))
    rows = token_counts.recount_edited(token_counts.count_tokens(docs)).collect()
    coder = token_counts.encoding(token_counts.read_ranks(None))
    for r in rows:
        text = r["text"] or ""
        after = " " + text[:3] + "it's" + text[9:]
        assert r["token_tree"][3] == len(coder.encode_ordinary(text))
        assert r["edited"]["text"] == after and r["edited"]["tokens"] == len(coder.encode_ordinary(after))


def test_segmentations_are_distinct_and_decode(spark):
    texts = [*TEXTS, (30, " ▁ aé漢 \U0001f600\n")]
    docs = segmentation.sample_segmentations(frame(spark, texts), samples=3)
    rows = docs.withColumn("back", segmentation.decoded(docs, F.col("samples")[0]["pieces"])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["back"] == (r["text"] or "") and all(s["exact"] for s in r["samples"])
        assert len({tuple(s["pieces"]) for s in r["samples"]}) == len(r["samples"]) <= 3
    again = {r["doc_id"]: r["samples"] for r in segmentation.sample_segmentations(frame(spark, texts[5:]), samples=3).collect()}
    assert all(again[r["doc_id"]] == r["samples"] for r in rows if r["doc_id"] in again)


def test_first_segmentation_follows_the_lattice(spark):
    words = segmentation.vocabulary(segmentation.read_model(None))
    found = segmentation.sample_texts(["in it"] * 4000, [str(i) for i in range(4000)], words, 1)
    chance = {tuple(r[0][0]): math.exp(r[0][1]) for r in found}
    for pieces, times in Counter(tuple(r[0][0]) for r in found).items():
        assert times / 4000 == pytest.approx(chance[pieces], abs=0.03)


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.equal_texts,
        exact_dedup.drop_equal_texts,
        simhash.near_duplicates,
        simhash.drop_near_duplicates,
        span_dedup.without_repeats,
        line_dedup.without_repeats,
        segmentation.sample_segmentations,
        token_counts.count_tokens,
        lambda docs: language_model.score_texts(docs, F.lit(False)),
    ],
)
def test_empty_table(spark, operator):
    assert operator(frame(spark, [])).count() == 0
