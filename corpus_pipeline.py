"""The training corpus: documents cleaned, stripped of copies and mixed.

``STAGES`` names the steps in their order. Each takes (spark, docs, root),
where ``root`` holds the tables labels.parquet and benchmark.parquet, and
returns the documents that go on to the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.columns import crc_remainder
from panelcraft.llm.curriculum import training_order
from panelcraft.llm.decontamination import drop_contaminated
from panelcraft.llm.line_dedup import drop_boilerplate
from panelcraft.llm.ngram_join import drop_near_copies
from panelcraft.llm.toxicity import fit_toxicity, score_toxicity
from panelcraft.session import scratch_table


def _whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and every row as it is under ``_row``, so that what a step adds never clashes with it."""
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are likelier clean than toxic; a fifth of the labels is kept back for evaluation.

    NULL and empty texts are clean. Repeated rows are judged alike.
    """
    labels = spark.read.parquet(f"{root}/labels.parquet").where(crc_remainder("doc_id", 5) != 0)
    rows = _whole_rows(docs, "doc_id", "text")
    return score_toxicity(rows, fit_toxicity(docs, labels)).where("score < 0.5").select("_row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that stand on over a hundredth of their source's documents.

    NULL texts stay NULL, and documents without a source are one source.
    Repeated rows stay and lose the same lines. n_chars follows the text.
    """
    cleaned = drop_boilerplate(_whole_rows(docs, "source", "text"), "source")
    length = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("_row.n_chars")).cast("long")
    changed = {"text": F.col("text"), "n_chars": length}
    return cleaned.select(*[changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its word 5-grams.

    NULL and empty texts are in no group and stay; of repeated rows one stays.
    """
    return drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no ten words in a row with the benchmark.

    NULL and empty texts share nothing and stay. Repeated rows are judged alike.
    """
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_for_training(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sources mixed to their target weights, one row for each copy in training order.

    NULL and empty texts have no words to take and stay out. Repeated rows are mixed as documents of their own.
    """
    return training_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_for_training),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``root``/documents.parquet; each is stored before the next begins."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
