"""The corpus jobs and the pipeline over small tables, built here from made-up texts, with clashing columns."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

import corpus_pipeline
from powercast.llm import jobs, pii

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "tu", "ro") for b in ("sen", "dar", "vil", "pon", "gra")]
CLASHING = ["size", "copies", "pieces", "licenses", "toxicity_score", "text_key", "label", "personal"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folder of tables; every third text is toxic, by a made-up word, and some have addresses or are copies."""
    root, draw = tmp_path_factory.mktemp("tables"), random.Random(2)
    texts = [" ".join(draw.choices(WORDS, k=60)) + (" zzblarg zzblarg" if i % 3 == 0 else "") for i in range(300)]
    texts[1:9:3] = [texts[1]] * 3
    texts[2] += " mail jo@site.example or 10.0.0.7."
    rows = [(i, t, ["xa", "xb"][i % 2], ["s", "t", None][i % 3]) for i, t in enumerate(texts)] + [(300, None, None, None), (301, "", "xa", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.selectExpr("*", *[f"'own' AS {c}" for c in CLASHING]).write.parquet(str(root / "documents.parquet"))
    spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        str(root / "labels.parquet"))
    return str(root), rows


def test_document_jobs(spark, tables):
    root, rows = tables
    toxic = jobs.score_toxicity(spark, root).toPandas().set_index("doc_id")
    assert len(toxic) == len(rows) and toxic.score.between(0, 1).all()
    assert toxic.held_out.to_dict() == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i, *_ in rows}
    assert (toxic.predicted == (toxic.score >= 0.3)).all()
    right = toxic.predicted[toxic.held_out & (toxic.index < 300)]
    assert (right == (right.index % 3 == 0)).mean() > 0.9

    found = jobs.find_personal_data(spark, root).toPandas().set_index("doc_id")
    spans = pii.known_spans(rows[2][1])
    joined = ",".join(f"{pii.KINDS[k]}:{s}:{e}" for s, k, e in spans)
    assert len(spans) == 2 and found.loc[2, "base_sha256"] == sha256(joined.encode()).hexdigest()
    assert found[["n_email", "n_ip", "n_card", "n_phone"]].sum().tolist() == [1, 1, 0, 0]

    mixed = jobs.mix_sources(spark, root).toPandas()
    sizes = {i: len((t or "").split()) for i, t, *_ in rows}
    assert mixed.set_index("doc_id")["size"].to_dict() == sizes
    # 1.5 times all words by weight: null last and light, and no source above twice its size
    targets = mixed.assign(source=mixed.doc_id.map({r[0]: r[3] or "~" for r in rows})).groupby("source").first()
    own, left = targets.source_size, 1.5 * sum(sizes.values())
    assert targets.target["s"] == pytest.approx(2 * own["s"])
    expected = (left - 2 * own["s"]) * 2 / 3
    expected = min(expected, 2 * own["t"])
    assert targets.target["t"] == pytest.approx(expected)
    assert targets.target["~"] == pytest.approx(left - 2 * own["s"] - expected)

    assert jobs.scan_licenses(spark, root).count() == len(rows)
    languages = jobs.identify_languages(spark, root).toPandas().set_index("doc_id")
    assert languages.lang_pred[[300, 301]].tolist() == ["und", "und"]
    pieces = jobs.encode_pieces(spark, root).toPandas()
    assert pieces.restored.all() and len(pieces) == len(rows)
    copies = jobs.near_copies(spark, root).toPandas().set_index("doc_id")
    assert copies.class_id[[1, 4, 7]].tolist() == [1, 1, 1] and copies.links[[1, 4, 7]].tolist() == [2, 2, 2]
    kept = jobs.near_duplicates(spark, root).toPandas().set_index("doc_id").kept
    assert kept[[1, 4, 7]].tolist() == [True, False, False]
    assert jobs.audit_filters(spark, root).count() == 3 * 600


def test_pipeline_keeps_clean_documents_and_columns(spark, tables):
    root, rows = tables
    docs = spark.read.parquet(f"{root}/documents.parquet")
    names = [name for name, _ in corpus_pipeline.STAGES]
    stages = dict(corpus_pipeline.STAGES)
    civil = stages[names[0]](spark, docs, root)
    assert civil.columns == docs.columns
    left = {r.doc_id for r in civil.select("doc_id").collect()}
    assert len(left ^ {i for i in range(300) if i % 3}) < 20
    distinct = stages[names[1]](spark, docs, root)
    assert {r.doc_id for r in distinct.select("doc_id").collect()} == {r[0] for r in rows} - {4, 7}
    hidden = {r.doc_id: r.text for r in stages[names[2]](spark, docs, root).select("doc_id", "text").collect()}
    assert hidden[2].endswith("mail <email> or <ip>.") and hidden[300] is None
    mix = stages[names[3]](spark, docs, root)
    assert mix.columns == docs.columns and 300 < mix.count() < 600
    done = corpus_pipeline.run(spark, root)
    assert done.columns == [*docs.columns, "pieces_"]
    texts = [r.text or "" for r in done.select("text").collect()]
    assert not any("jo@site" in t for t in texts) and sum("zzblarg" in t for t in texts) < len(texts) / 10
