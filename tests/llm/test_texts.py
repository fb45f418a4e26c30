"""Text operators on rows made up for the test: invented prose, data and addresses."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from powercast.llm import copies, languages, licenses, mixing, pieces, pii, toxicity, urls

DOCS = "doc_id long, text string, lang string, source string, size string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, s, "extra") for i, t, s in rows], DOCS)


def prose(words, n, seed):
    return " ".join(random.Random(seed).choices(words, k=n))


WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "tu", "ro") for b in ("sen", "dar", "vil", "pon", "gra", "")]


def test_mix_meets_targets(spark):
    rows = [(i, prose(WORDS, 1 + i % 40, i), s) for i, s in enumerate(["a", "b", None, "c"] * 150)]
    rows += [(7, None, "a"), (8, " \t\n", "a"), (9, "x", "empty"), (9, "x", "empty")]
    mixed = mixing.mix_sources(docs(spark, rows))
    found = mixed.toPandas()
    assert len(found) == len(rows) and found["size"].eq("extra").all()
    assert found["size_"].tolist() == [len((t or "").split()) for t in found["text"]]
    by = found.groupby(found["source"].fillna("~")).agg(
        size=("size_", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(1.5 * by["size"].sum())
    assert (by["target"] <= 2 * by["size"] + 1e-9).all()
    assert (abs(by["taken"] - by["target"]) <= 40 + 0.02 * by["target"]).all()
    assert found["copies"].between(0, 2).all()
    again = mixing.mix_sources(docs(spark, rows[::-1]).repartition(5)).select("doc_id", "text", "copies")
    key = ["doc_id", "text", "copies"]
    assert sorted(map(str, found[key].values.tolist())) == sorted(map(str, again.toPandas().values.tolist()))
    assert mixing.take_copies(mixed).count() == found["copies"].sum()


def test_licences(spark):
    mit = licenses.TEMPLATES["MIT"][0]
    texts = [f"some prose\n{mit}\nmore", "permission is a word of this prose", None, "", mit.upper() + "!"]
    found = licenses.scan_licenses(docs(spark, [(i, t, "a") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in found] == [["MIT"], [], [], [], ["MIT"]]
    # the bounds lose nothing: every template, with a word put in, is found
    longer = [(i, t.replace(" ", " really ", 1), n) for i, (n, ts) in enumerate(licenses.TEMPLATES.items()) for t in ts[1:]]
    for row in licenses.scan_licenses(docs(spark, longer)).collect():
        assert row.source in [x.license for x in row.licenses]


def test_licences_within_other_words(spark):
    # notices are made up from the wording of common licences
    gpl = licenses.TEMPLATES["GPL-2.0"][2].split()
    cases = {"© 2021 Jane Doe. Licensed under CC BY 4.0.": ["CC-BY-4.0"],
             "This text is released under the MIT License, see the file LICENSE.": ["MIT"],
             "You get it under the GNU General Public License, version 2, as ever": ["GPL-2.0"],
             "Licensed under the Apache Software License, Version 2.0, and more words follow": ["Apache-2.0"],
             "GNU General Public License, version 1": [],
             "/* x\n#\n" + "\n#\n# ".join(" ".join(gpl[i:i + 9]) for i in range(0, len(gpl), 9)) + "\n#\n y */": ["GPL-2.0"],
             "some prose " * 500 + licenses.TEMPLATES["CC-BY-NC-4.0"][1] + " more prose" * 500: ["CC-BY-NC-4.0"]}
    found = licenses.scan_licenses(docs(spark, [(i, t, "a") for i, t in enumerate(cases)])).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in found] == [*cases.values()]


def test_repeated_notices(spark):
    mit, gpl = licenses.TEMPLATES["MIT"][0], licenses.TEMPLATES["GPL-3.0"][0]
    texts = [f"{mit} " * 30_000, f"{prose(WORDS, 1500, 1)} {gpl} {prose(WORDS, 700, 2)} {mit}", (prose(WORDS, 505, 3) + f" {mit} ") * 3]
    table = docs(spark, [(i, t, "a") for i, t in enumerate(texts)]).withColumnRenamed("size", "licenses")
    found = licenses.scan_licenses(table).orderBy("doc_id").collect()
    assert [sorted(x.license for x in r.licenses_) for r in found] == [["MIT"], ["GPL-3.0", "MIT"], ["MIT"]]
    assert {r.licenses for r in found} == {"extra"}


def test_urls(spark):
    cases = {"https://A.org/x?q#f": ("a.org", "/x", "org/", "allow"),
             "http://w.example.org/en/12": ("w.example.org", "/en/12", "example.org/en/1", "block"),
             "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
             "http://a.org": ("a.org", "", None, "allow"),
             "http://free-bets.net/fr/": ("free-bets.net", "/fr/", None, "block"),
             "http://free-bets.com/fr/": ("free-bets.com", "/fr/", "com/fr/", "allow"),
             "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r.url: tuple(r.judged) for r in urls.filter_urls(pages).collect()} == cases


def test_blocklist_file_and_long_hosts(spark, tmp_path):
    # sites are made up for the test
    (tmp_path / "list").write_text("# mine\n\nBad.example\nhttps://shop.example/ads\n")
    rules = urls.read_blocklist(spark, str(tmp_path / "list"))
    assert rules == [("block", "bad.example", ""), ("block", "shop.example", "/ads")]
    long = "a." * 20_000
    cases = {"http://x.bad.example/y": "block", "http://shop.example/adsl": "block", "http://shop.example/": "allow",
             f"http://{long}bad.example/": "block", f"http://{long}good.example/": "allow", "http://my-casino.example": "block"}
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r.url: r.judged.verdict for r in urls.filter_urls(pages, rules).collect()} == cases


def test_colliding_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda s: len(s))
    urls.write_digests(str(tmp_path / "d"), ["aa", "bb", "c"])
    assert urls.Digests(str(tmp_path / "d")).has(["bb", "cc", "c", "aa", "ddd"]).tolist() == [1, 0, 1, 1, 0]


def test_languages(spark):
    kinds = {"xa": WORDS, "xb": [w[::-1] for w in WORDS]}
    fitted = languages.fit_filters([prose(w, 50, i) for w in kinds.values() for i in range(20)],
                                   [k for k in kinds for _ in range(20)])
    texts = [(i, prose(w, 3 + 9 * i, 99 + i), k) for i, (k, w) in enumerate([*kinds.items()] * 3)]
    texts += [(7, None, "und"), (8, "12 ?!", "und"), (9, "", "und"), (10, prose(WORDS, 99_999, 3), "xa")]
    for row in languages.identify_languages(docs(spark, texts), fitted).collect():
        assert row.language.lang_pred == row.source and 0 <= row.language.score <= 1


def test_fixed_patterns_match_their_expressions():
    signs, draw = "ab1.@-+ 4929()5", random.Random(5)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(draw.choices(signs, k=40))
        assert [m.span() for m in email.finditer(text)] == [(s, e) for s, k, e in pii.known_spans(text) if k == 0]
    text = "é 4111 1111-1111 1111, 256.1.1.1 10.0.0.255, +49 (30) 1234567; 4111111111111112"
    assert [(k, text[s:e]) for s, k, e in pii.known_spans(text)] == [
        (2, "4111 1111-1111 1111"), (1, "10.0.0.255"), (3, "+49 (30) 1234567")]


def test_cue_words_of_any_length():
    long, far = "w" * 300, " " * 2000
    text = f"one {long}{far}{long}x 10.0.0.7{far}after,{far}{long} end"
    at = text.index("10.0.0.7")
    assert pii.cues(text, at, at + 8) == (f"{long}x _", f"{long} {long}x _", "_ after", f"_ after {long}")
    assert pii.cues("10.0.0.7", 0, 8) == ("", "", "", "")


def test_context_reveals_identifiers(spark):
    # addresses and identity numbers are made up for the test
    rows = [(i, f"{prose(WORDS, 5, i)} account 10.0.{i}.77 {prose(WORDS, 4, -i).replace(" ", "")}", "a") for i in range(40)]
    rows += [(50 + i, f"{prose(WORDS, 5, i)} account X{i}234567 {prose(WORDS, 4, i).replace(" ", "")}", "a") for i in range(8)]
    rows += [(60 + i, f"{prose(WORDS, 5, -i)} passport X{i}234567", "a") for i in range(8)]
    rows += [(90, "account 10.0.9.777 end", "a"), (91, None, "a"), (92, "", "a"), (93, "room 10.0.9.888 end", "a"),
             (94, "her passport: KL-99-ab.", "a")]
    table = docs(spark, rows)
    learned = pii.learn_patterns(table)
    assert {"account _", "passport _"} <= set(learned)
    assert all("account" in p or "passport" in p for p in learned)
    found = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.personal]
             for r in pii.find_personal_data(table, learned).collect()}
    assert found[90] == [("id", "10.0.9.777")] and found[3] == [("ip", "10.0.3.77")]
    assert found[50] == found[60] == [("id", "X0234567")] and found[94] == [("id", "KL-99-ab")]
    assert found[91] == found[92] == found[93] == []
    hidden = {r.doc_id: r.text for r in pii.mask_personal_data(table, learned).collect()}
    assert "account <ip> " in hidden[3] and hidden[94] == "her passport: <id>."
    assert hidden[91] is None and hidden[92] == ""


def test_cues_lead_to_cues_until_none_is_new(spark):
    # numbers are made up: those of a step stand beside its word and the next one
    rows = [f"word0 10.0.{i}.{k}" for i in range(8) for k in range(4)]
    rows += [f"word{step + near} N{step}-{i}00" for step in range(7) for i in range(6) for near in (0, 1)]
    learned = pii.learn_patterns(docs(spark, [(i, t, "a") for i, t in enumerate(rows)]), sure=0.5)
    assert learned == [f"word{step} _" for step in range(8)]


def test_toxicity_learns_words_and_stems(spark):
    bad = ["zzblarg", "grotzen", "grotzel", "grotzix"]
    texts = [prose(WORDS, 60, i) for i in range(240)]
    marks = [i % 3 == 0 for i in range(240)]
    texts = [f"{t} {bad[i % 4]} {prose(WORDS, 9, -i)} {bad[i // 3 % 4]}" if m else t
             for i, (t, m) in enumerate(zip(texts, marks, strict=True))]
    network = toxicity.fit(texts[:180], marks[:180], 1 / 3, rounds=4, steps=40)
    long = prose(WORDS, 5000, 8)
    fresh = [*texts[180:], None, "", long + " zzblarg " + prose(WORDS, 3, 1) + " grotzel " + long]
    rows = toxicity.score_toxicity(docs(spark, [(i, t, "a") for i, t in enumerate(fresh)]), network).collect()
    score = np.array([r.toxicity for r in sorted(rows, key=lambda r: r.doc_id)])
    assert ((score[:60] >= 0.3) == marks[180:]).mean() > 0.9
    assert score[60] == score[61] == pytest.approx(1 / 3, abs=0.05) and score[62] > 0.3


def test_near_copies_equal_all_pairs(spark):
    draw = random.Random(3)
    rows = []
    for i in range(60):
        words = prose(WORDS, 80, i % 25).split()
        for _ in range(draw.randrange(3)):
            words[draw.randrange(80)] = "changed"
        rows.append((i, " ".join(words), "a"))
    rows += [(100, None, "a"), (101, "", "a"), (102, " ", "a"), (103, "one two", "a"), (104, "One  two", "a"), (5, rows[5][1], "a")]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set()
            for i, t, _ in rows}
    alike = {a: {b for b in sets if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    for a in alike:
        while (more := set().union(*(alike[b] for b in alike[a])) if alike[a] else set()) - alike[a]:
            alike[a] |= more
    found = copies.near_copies(docs(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found} == {i: min(alike[i] | {i}) for i in sets}
    assert {r.links for r in found if r.doc_id in (100, 101, 102)} == {0}
    kept = copies.drop_near_copies(docs(spark, rows)).select("doc_id").collect()
    assert len(kept) == len({min(alike[i] | {i}) for i in sets})


def test_distinct_texts_stay_whatever_their_ids(spark):
    texts = [prose(WORDS, 60, i) for i in range(4)]
    near = texts[0] + " changed"
    rows = [(None, texts[0], "a"), (None, near, "a"), (None, texts[1], "a"), (7, texts[2], "a"), (7, texts[3], "a"),
            (8, texts[3], "a"), (None, None, "a"), (None, "", "a"), (None, "", "a")]
    kept = [r.text for r in copies.drop_near_copies(docs(spark, rows)).collect()]
    assert len(kept) == 7 and len({texts[0], near} & set(kept)) == 1
    assert {*texts[1:], None, ""} <= set(kept) and kept.count("") == 2
    assert sorted(r.links for r in copies.near_copies(docs(spark, rows)).collect()) == [0, 0, 0, 0, 0, 1, 1, 1, 1]


@pytest.fixture(scope="module")
def model():
    return pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_round_trip(spark, model):
    texts = ["", " ", "  two  spaces ", "▁ sign", "é😀\n\t\x00", "x" * 5000, "日本語" * 300, prose(WORDS, 3000, 1), None]
    done = pieces.decode_texts(pieces.encode_texts(docs(spark, [(i, t, "a") for i, t in enumerate(texts)]), model), model)
    assert [r.decoded for r in done.orderBy("doc_id").collect()] == texts


def test_slices_encode_like_whole_arrays(model):
    texts = pa.array(["first text", "", None, "two words", "", "the end " * 50, " "])
    whole = model.encode(texts).to_pylist()
    assert whole[1:3] == [[], None]
    for start in range(len(texts)):
        assert model.encode(texts[start:]).to_pylist() == whole[start:]


def test_encoding_needs_little_memory_besides_the_ids(model):
    numbers = np.random.default_rng(1).integers(0, 200_000, 1_500_000)
    texts = pa.array([" ".join(map(str, some)) for some in np.split(numbers, 3000)])
    tracemalloc.start()
    ids = model.encode(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 10 * texts.nbytes
    assert [model.decode(ids[i].as_py()) for i in (0, 2999)] == [texts[i].as_py() for i in (0, 2999)]


def test_slices_of_texts_share_their_words(model, monkeypatch):
    texts = pa.array(["one  word", None, "", " one", "word   ", "  ", "one two", "", None, "word  word"] * 3)
    whole = model.encode(texts).to_pylist()
    monkeypatch.setattr(pieces, "SLICE", 8)
    assert model.encode(texts).to_pylist() == whole
    assert [i if i is None else model.decode(i) for i in whole] == texts.to_pylist()


def test_parts_hold_all_texts(monkeypatch):
    monkeypatch.setattr(pieces, "PART", 10)
    texts = pa.array(["a" * 4, None, "b" * 25, "", "c" * 3, "d" * 3, "e" * 9])
    parts = pieces.in_parts(texts)
    assert len(parts) > 2
    assert [t for part in parts for t in part.to_pylist()] == texts.to_pylist()
    assert pieces.in_parts(texts[:0]) == []


@pytest.mark.parametrize("word", ["thething" * 40, prose("abcdethionrs", 700, 4).replace(" ", ""), "a" * 129])
def test_giant_words_get_the_best_pieces(model, word):
    codes = np.array([pieces.SPACE, *map(ord, word)])
    score = dict(zip(model.ids.tolist(), model.scores.tolist(), strict=True))
    by_text = {model.as_bytes[i].decode(): s for i, s in score.items()}
    text, best = " " + word, [0.0]
    for end in range(1, len(text) + 1):
        best.append(max(best[end - n] + by_text.get(text[end - n:end], model.unknown if n == 1 else -np.inf)
                        for n in range(1, min(end, model.longest) + 1)))
    ids = model.solve_giant(codes)
    assert sum(score[i] for i in ids[ids != -2].tolist()) == pytest.approx(best[-1])


def test_giant_documents_of_words(model, monkeypatch):
    texts = ["some words", prose([*WORDS, "the", "thing", " ", "▁", "é😀"], 900, 7), None, "", "x " * 1500]
    by_words = model.encode(pa.array(texts)).to_pylist()
    monkeypatch.setattr(pieces, "GIANT", 2000)
    monkeypatch.setattr(pieces, "TOGETHER", 3)
    in_chunks = model.encode(pa.array(texts)).to_pylist()
    score = dict(zip(model.ids.tolist(), model.scores.tolist(), strict=True))

    def total(ids):
        return sum(score.get(i, 0.0) for i in ids)

    # words are solved one by one elsewhere, and compared with all ways to cut them
    for i in (1, 4):
        assert total(in_chunks[i]) == pytest.approx(total(by_words[i])) and model.decode(in_chunks[i]) == texts[i]
    assert [in_chunks[i] for i in (0, 2, 3)] == [by_words[i] for i in (0, 2, 3)]


def test_scores_of_either_kind_of_model():
    assert pieces.log_probabilities(np.array([-2.5, -3.0])).tolist() == [-2.5, -3.0]
    assert pieces.log_probabilities(np.array([0.0, -6.0])).tolist() == pytest.approx([-np.log(2), -np.log(8)])


@pytest.mark.parametrize("text", ["a      b", "   the thing", "if so:\n        the end   of  it    ", " " * 40, "a" + " " * 1500 + "b"])
def test_runs_of_spaces_get_the_best_pieces(model, text):
    score = dict(zip(model.ids.tolist(), model.scores.tolist(), strict=True))
    by_text = {model.as_bytes[i].decode(): s for i, s in score.items()}
    by_text["\n"] = model.unknown
    whole, best = " " + text, [0.0]
    for end in range(1, len(whole) + 1):
        best.append(max(best[end - n] + by_text.get(whole[end - n:end], -np.inf)
                        for n in range(1, min(end, model.longest) + 1)))
    ids = model.encode(pa.array(["", text, None, "x"])).to_pylist()[1]
    assert any("  " in model.as_bytes[i].decode() for i in ids)
    assert sum(score.get(i, model.unknown) for i in ids) == pytest.approx(best[-1])
    assert model.decode(ids) == text


def test_samples_to_learn_from_are_bounded(spark):
    rows = [(i % 40, f"text {i}", None, None, None) for i in range(400)]
    repeated = spark.createDataFrame(rows, DOCS).withColumn("lang", F.lit("en")).repartition(7)
    sample = languages.learning_texts(repeated, per_language=15)
    assert 0 < len(sample) <= 15 and sample.text.is_unique and set(sample.lang) == {"en"}
    again = languages.learning_texts(repeated.repartition(3), per_language=15)
    assert sorted(again.text) == sorted(sample.text)
    labels = repeated.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    marked = toxicity.learning_texts(repeated, labels, per_label=5)
    assert marked["mark"].tolist().count(0) == marked["mark"].tolist().count(1) == 5
    assert (marked["mark"] == marked["id"] % 2).all()


def test_empty_tables(spark, model):
    none = docs(spark, [])
    network, filters = toxicity.fit([], []), languages.fit_filters([], [])
    for done in (mixing.mix_sources(none), licenses.scan_licenses(none), pii.mask_personal_data(none, []),
                 copies.near_copies(none), copies.drop_near_copies(none), toxicity.score_toxicity(none, network),
                 languages.identify_languages(none, filters), pieces.encode_texts(none, model)):
        assert done.count() == 0
    assert pii.learn_patterns(none) == []
    assert network.score(pa.array(["some text"]))[0] < 0.3
    assert urls.filter_urls(none.select(F.col("text").alias("url"))).count() == 0


def test_prefixes_shorten_until_similar_pairs_meet(spark, monkeypatch):
    asked = []
    under = copies.under_one_node
    monkeypatch.setattr(copies, "under_one_node", lambda tries, digits: asked.append(digits) or under(tries, digits))

    def reached(changes):
        """Digits of the prefix that pairs with so many changed words end with, and the share of pairs that link."""
        rows = []
        for i in range(150):
            words = prose(WORDS, 200, i).split()
            rows.append((2 * i, " ".join(words), "a"))
            for k in range(changes):
                words[20 + 25 * k] = "changed"
            rows.append((2 * i + 1, " ".join(words), "a"))
        asked.clear()
        found = copies.near_copies(docs(spark, rows)).collect()
        return asked[-1], sum(r.links for r in found) / len(rows)

    far, near = reached(4), reached(1)
    assert near == (copies.DIGITS, 1)
    assert far[0] < copies.DIGITS and far[1] >= 0.99


def test_shingles_and_likenesses_are_computed_once(spark, monkeypatch, capsys):
    def evaluations(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.count("ArrowEvalPython")

    found, write = {}, copies.materialize
    monkeypatch.setattr(copies, "materialize", lambda df, name: found.update({name: evaluations(df)}) or write(df, name))
    rows = [(i, prose(WORDS, 60, i // 2) + " end" * (i % 2), "a") for i in range(8)]
    assert copies.drop_near_copies(docs(spark, rows)).count() == 4
    assert found["copies-sketches"] == found["copies-links"] == 1
    units = spark.createDataFrame([(b"a", [1, 2]), (b"b", [1, 3])], "unit binary, labels array<long>")
    pairs = spark.createDataFrame([(b"b", b"a")], "unit binary, least binary")
    alike = copies.likenesses(pairs, units, 2).filter("like > 0.5")
    assert evaluations(alike) == 1
    assert alike.first().like == 7 / 8
