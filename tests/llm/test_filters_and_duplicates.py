"""Filter audit, hard negatives and near duplicates against plain counts, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from powercast.llm import bayes
from powercast.llm.audit import audit_filters
from powercast.llm.negatives import hard_negatives

DOCS = "doc_id long, text string, lang string, documents string, fails string"
WORDS = [a + b for a in "bcdfgklmnprst" for b in ("ada", "olo", "umi", "ere", "iki")]


def docs(spark, rows):
    return spark.createDataFrame([(*r, "extra", "extra") for r in rows], DOCS)


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def failures(rows, i):
    number, text, _ = rows[i]
    text, words = text or "", words_of(text)
    smaller = number is not None and any(n is not None and n < number and (t or "") == text for n, t, _ in rows)
    tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words),
             100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), smaller]
    return {f for f, failed in zip("ABCDE", tests, strict=True) if failed}


def test_audit_equals_filtering_in_every_order(spark):
    rows = [(i, prose(random.Random(i).choice([20, 60, 120]), i % 17) + " #" * (i % 5 == 0), ["xa", "xb", None][i % 3])
            for i in range(60)]
    rows += [(70, None, "xa"), (71, "", "xc"), (72, "LOUD WORDS", "xa"), (72, "LOUD WORDS", "xa"), (None, "LOUD WORDS", "xa"),
             (73, " ".join(f"w{k}" for k in range(5000)), None), (74, "LOUD WORDS", "xb")]
    marks = [(i, i % 2, (i // 2) % 2) for i in range(0, 75, 3)] + [(5, None, None)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in marks if q == 1}, {i for i, _, t in marks if t == 1}
    failed = [failures(rows, i) for i in range(len(rows))]
    expected, share = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        mine = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = list(mine)
            for step, f in enumerate(order, 1):
                out = [i for i in left if f in failed[i]]
                gone = set(mine) - set(left)
                left = [i for i in left if f not in failed[i]]
                expected[part, order, step] = [
                    len(left), len(out), sum(f in failed[i] for i in gone), sum(failed[i] == {f} for i in mine),
                    sum(rows[i][0] in good for i in out), sum(rows[i][0] in toxic for i in out)]
                share[part, f] += len(out)
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in audit_filters(docs(spark, rows), labels).collect()}
    assert found == {k: [*v, share[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}
    assert audit_filters(docs(spark, []), labels).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, dim string, id string")


def test_negatives_equal_all_products(spark):
    draw = np.random.default_rng(4)
    centre = draw.normal(size=8)
    rows = [(i, (centre + draw.normal(size=8)).astype(np.float32).tolist(), int(draw.integers(4)), "x", "y") for i in range(1200)]
    rows += [(2000 + i, rows[100][1], i % 3, "x", "y") for i in range(60)]
    odd = [(3000, None, 1, "x", "y"), (3100, [], 1, "x", "y"), (3200, [1.0] * 8, None, "x", "y"),
           (3300, [float("nan")] * 8, 1, "x", "y"), (3400, [None] * 8, 1, "x", "y"), (None, [1.0] * 8, 1, "x", "y"),
           (3500, [1.0, 2.0], 1, "x", "y"), rows[0], rows[2]]
    found = hard_negatives(vectors(spark, rows + odd), F.col("vec_id") % 100 == 0, rows=500, block=4)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    points = np.floor(256 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)
    expected = []
    for a in np.flatnonzero(ids % 100 == 0):
        scores = points @ points[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = (labels[order] != labels[a]) & (100 * scores[order] >= 80 * scores[p]) & (scores[order] <= scores[p])
            expected += [(ids[a], ids[p], k + 1, ids[n], scores[p], scores[n]) for k, n in enumerate(order[fit][:5])]
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0], 1, "x", "y")], [(100, None, 1, "x", "y")],
                                  [(0, [1.0], 1, "x", "y"), (1, [1.0], 1, "x", "y")]])
def test_no_negatives(spark, rows):
    assert hard_negatives(vectors(spark, rows), F.col("vec_id") % 100 == 0).count() == 0


def shingles(text):
    words = words_of((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    return {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def expected_duplicates(rows):
    sets = [shingles(t) for _, t, _ in rows]
    least = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 80 * len(sets[a] | sets[b]) and least[a] != least[b]:
                    least[a] = least[b] = min(least[a], least[b])
                    changed = True
    first = {c: min((r[0] for r, k in zip(rows, least, strict=True) if k == c and r[0] is not None), default=None)
             for c in least}
    return sorted(((r[0], len(s), first[c], r[0] == first[c]) for r, s, c in zip(rows, sets, least, strict=True)), key=str)


def changed_copies(n, words, seed):
    draw, found = random.Random(seed), []
    for i in range(n):
        text = prose(words, 1000 * seed + i // 12).split()
        for _ in range(draw.randrange(4)):
            text[draw.randrange(words)] = f"new{i}"
        found.append(" ".join(text))
    return found


def test_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(bayes, "CELL", 8)
    rows = [(i, t, "a") for i, t in enumerate(changed_copies(120, 70, 1))]
    rows += [(200, None, "a"), (201, "", "a"), (202, " \t", "a"), (203, "Two words", "a"), (204, "two\nwords", "a"),
             (205, "É a b c d", "a"), (206, "é a b c d", "a"), (5, rows[5][1], "a"), (None, rows[7][1], "a"), (None, "alone here", "a")]
    found = bayes.near_duplicates(docs(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == expected_duplicates(rows)
    assert bayes.near_duplicates(docs(spark, [])).count() == 0


def test_links_that_miss_the_least_unit_are_found(spark):
    # a passage stands in all texts, so unlike texts share buckets, and pairs among them are copies
    passage = prose(60, 99)
    rows = [(i, f"{passage} {prose(20, i // 2)} {'end' if i % 2 else ''}", "a") for i in range(80)]
    found = bayes.near_duplicates(docs(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == expected_duplicates(rows)


def test_posterior_bound_keeps_similar_pairs():
    least = bayes.fewest_matches(0.8, 1e-6)
    draw = np.random.default_rng(3)
    one = draw.integers(1 << 16, size=(20_000, bayes.VALUES)).astype(np.uint16)
    signature = np.concatenate([one, np.where(draw.random(one.shape) < 0.8, one, one + np.uint16(1))])
    pairs = np.arange(len(one))
    assert len(bayes.likely(signature, pairs, pairs + len(one), least)) == len(one)
    signature[len(one):] = np.where(draw.random(one.shape) < 0.3, one, one + np.uint16(1))
    assert len(bayes.likely(signature, pairs, pairs + len(one), least)) < 10


def test_slices_give_the_same_shingles():
    texts = pa.array(["É b c d e f", None, "x É y", "", "Ä Ö Ü ß"] * 3)
    whole = bayes.shingle_sets(texts)
    for start in range(len(texts)):
        part = bayes.shingle_sets(texts[start:])
        assert all(np.array_equal(a, b) for a, b in zip(part, whole[start:], strict=True))
