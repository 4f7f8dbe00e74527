"""Runnable text jobs: each takes a session and the folder holding the text tables.

``root`` holds ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, quality, toxic), ``pages.parquet`` (page_id, url, html) and
``benchmark.parquet`` (item_id, text). Every job reads its tables whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.columns import crc_remainder
from panelcraft.llm.context_mixing import score_texts
from panelcraft.llm.curriculum import mix_sources
from panelcraft.llm.decontamination import measure_overlap
from panelcraft.llm.factorization_machine import fit_quality, score_quality
from panelcraft.llm.html_content import extract_main_text
from panelcraft.llm.licenses import scan_licenses
from panelcraft.llm.line_dedup import drop_boilerplate
from panelcraft.llm.ngram_join import link_near_copies
from panelcraft.llm.substring_dedup import drop_repeats
from panelcraft.llm.toxicity import fit_toxicity, score_toxicity
from panelcraft.llm.weak_supervision import COUNTS, judge_quality


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labels.

    held_out marks the fifth of the documents whose labels stay unseen.
    """
    docs = _read(spark, root, "documents").select("doc_id", "text")
    held_out = crc_remainder("doc_id", 5) == 0
    model = fit_toxicity(docs, _read(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of the benchmark, and of which items."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return measure_overlap(docs, _read(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other surroundings."""
    texts = extract_main_text(_read(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text counts and whether it is worth keeping."""
    return judge_quality(_read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "quality")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every document's part in a mix of the sources, in the order of training; those left out come last."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "source")
    first = F.try_element_at("positions", F.lit(1))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy(
        first.asc_nulls_last(), "doc_id")


def site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that are boilerplate in its source."""
    docs = _read(spark, root, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, "source")


def text_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license of every web page and document, named by itself or by a license page of the site above it.

    A page's directories are those of its URL; a document lies in its source.
    """
    pages = _read(spark, root, "pages").select(
        "page_id", "url", F.regexp_replace("url", r"^[a-z]+://|[?#].*$", "").alias("path"), F.col("html").alias("text"))
    docs = _read(spark, root, "documents").select("doc_id", F.concat_ws("/", "source", "doc_id").alias("path"), "text")
    return scan_licenses(pages.unionByName(docs, allowMissingColumns=True)).select(
        "page_id", "doc_id", "url", "license", "cosine", "inherited_from")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the long passages that occur more than once."""
    return drop_repeats(_read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its least doc_id."""
    return link_near_copies(_read(spark, root, "documents").select("doc_id", "text"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a model of six sevenths of the documents."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    held_out = crc_remainder("doc_id", 7) == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality from its words, structure and length, learnt from two thirds of the labels.

    held_out marks the third of the documents whose labels stay unseen.
    """
    docs = _read(spark, root, "documents").select("doc_id", "text", "n_chars")
    held_out = crc_remainder("doc_id", 3) == 1
    model = fit_quality(docs, _read(spark, root, "labels").where(~held_out), ["n_chars"])
    return score_quality(docs, model, ["n_chars"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
