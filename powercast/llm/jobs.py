"""Corpus jobs over a folder of Parquet tables: one function of (spark, tables_dir) each.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powercast.llm import (audit, bayes, copies, languages, licenses, mixing, nearest, pieces, pii,
                           products, toxicity, urls)
from powercast.llm.columns import held_out, unused
from powercast.sources.tables import table_path

#: A text this likely to be toxic counts as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of all sources by weight takes each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_network(spark: SparkSession, tables_dir: str) -> toxicity.Network:
    """The network, trained on the labelled documents that are not held out."""
    labels = _table(spark, tables_dir, "labels")
    sample = toxicity.learning_texts(_table(spark, tables_dir, "documents"), labels)
    return toxicity.fit(sample["text"].tolist(), sample["mark"].tolist(), toxicity.toxic_share(labels))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_network(spark, tables_dir), name="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def piece_model() -> str:
    """The SentencePiece model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    model = pieces.load_pieces(piece_model())
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.decode_texts(pieces.encode_texts(docs, model), model).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces",
        F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed patterns' finds, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.learn_patterns(docs))
    base = F.filter("personal", lambda s: s["kind"] != pii.FOUND)
    kinds = F.transform("personal", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.joined(base), 256).alias("base_sha256"),
                        pii.joined(F.col("personal")).alias("spans"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth."""
    return nearest.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "licenses")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return urls.filter_urls(_table(spark, tables_dir, "pages").select("page_id", "url")).select(
        "page_id", "judged.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return copies.near_copies(_table(spark, tables_dir, "documents"))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest integer products with every fiftieth."""
    return products.top_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    docs = _table(spark, tables_dir, "documents")
    sample = languages.learning_texts(docs)
    filters = languages.fit_filters(sample["text"].tolist(), sample["lang"].tolist())
    return languages.identify_languages(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quality filter removes per language, in every order of the filters."""
    return audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates of every document, and which one of each group to keep."""
    return bayes.near_duplicates(_table(spark, tables_dir, "documents"))


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without toxic texts."""
    score = unused(docs, "toxicity_score")
    scored = toxicity.score_toxicity(docs, toxicity_network(spark, tables_dir), name=score)
    return scored.filter(F.col(score) < TOXIC).drop(score)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one document of each class of near copies."""
    return copies.drop_near_copies(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with personal data in the texts replaced by its kind."""
    return pii.mask_personal_data(docs, pii.learn_patterns(docs))


def take_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of ``docs`` by source weights, documents repeated as it takes them."""
    return mixing.take_copies(mixing.mix_sources(docs), unused(docs, "copies")).select(docs.columns)


def encode_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with the piece ids of their texts, in ``pieces`` or the next free name with underscores."""
    return pieces.encode_texts(docs, pieces.load_pieces(piece_model()), name=unused(docs, "pieces"))
