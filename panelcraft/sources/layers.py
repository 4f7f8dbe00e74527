"""Publishing relations by layer: tables as Parquet, staging as views."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Layers in build order; relations of view layers are exposed, not stored.
LAYERS = ("raw", "staging", "intermediate", "marts")
VIEW_LAYERS = ("staging",)


class PublicationBlocked(RuntimeError):
    """A check marked as blocking failed, so nothing was published."""


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet at ``path``, replacing earlier contents, and read it back.

    Reading back cuts the lineage: later steps start from the stored files,
    so a lost executor never recomputes the steps before it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(frames: Mapping[str, DataFrame], max_parallel: int = 8) -> dict[str, DataFrame]:
    """Store several independent frames at once (path -> frame) and read each back.

    Each write is its own Spark job; submitting them together lets the
    scheduler run them side by side on free executor slots instead of one
    after the other.
    """
    if len(frames) <= 1:
        return {path: write_table(df, path) for path, df in frames.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(frames))) as pool:
        futures = {path: pool.submit(write_table, df, path) for path, df in frames.items()}
        return {path: f.result() for path, f in futures.items()}


def publish_layers(
    spark: SparkSession,
    layers: Mapping[str, Mapping[str, DataFrame]],
    root: str,
    checks: DataFrame | None = None,
    stop_on_failure: bool = False,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Publish each layer under its own name and list what was published.

    Table layers are written to ``{root}/{layer}/{relation}``; view layers
    become temporary views named after the relation. With
    ``stop_on_failure``, a failing row of ``checks`` (``status = 'fail'``)
    stops publication before anything is written.

    Returns the published relations (tables read back) and a listing with
    one row per relation: layer, relation, is_view, n_rows.
    """
    if stop_on_failure and checks is not None:
        failed = checks.where(F.col("status") == F.lit("fail")).limit(1).count()
        if failed:
            raise PublicationBlocked("a blocking check failed; nothing was published")
    published: dict[str, DataFrame] = {}
    listing = []
    for layer in LAYERS:
        frames = layers.get(layer, {})
        is_view = layer in VIEW_LAYERS
        if is_view:
            for relation, df in frames.items():
                df.createOrReplaceTempView(relation)
                published[relation] = spark.table(relation)
        else:
            paths = {relation: f"{root.rstrip('/')}/{layer}/{relation}" for relation in frames}
            stored = write_tables({paths[r]: df for r, df in frames.items()})
            published.update({relation: stored[paths[relation]] for relation in frames})
        for relation in frames:
            listing.append(published[relation].agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(layer).alias("layer"), F.lit(relation).alias("relation"),
                F.lit(is_view).alias("is_view"), "n_rows"))
    result = listing[0]
    for part in listing[1:]:
        result = result.unionByName(part)
    return published, result
