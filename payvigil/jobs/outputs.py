"""Outputs for downstream teams. Each write atomically overwrites the previous output in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.evaluation.decisions import predict_labels
from payvigil.functions.logic import share
from payvigil.models.blending import Blend, best_blend, save_blends
from payvigil.sources import files
from payvigil.sources.stored import StoredTable, VersionedFolder


def publish_table(df: DataFrame, output: str, name: str, **table_options) -> DataFrame:
    """Overwrite the table `name` under `output` and return the stored rows."""
    return StoredTable(
        df.sparkSession, files.join(output, name), **table_options
    ).replace(df)


def publish_predictions(scores: DataFrame, threshold: float, output: str) -> DataFrame:
    """Write `verdicts`, CSV with the header id_user,is_fraud, and `verdict_summary`; return the CSV as read back."""
    predictions = publish_table(
        predict_labels(scores, threshold), output, "verdicts", file_format="csv"
    )
    summary = predictions.agg(
        F.lit(threshold).alias("threshold"),
        F.count("*").alias("n_users"),
        F.count_if(F.col("is_fraud") == 1).alias("n_flagged"),
    )
    publish_table(
        summary.withColumn("flagged_share", share("n_flagged", "n_users")),
        output,
        "verdict_summary",
    )
    return predictions


def publish_blend(scores: DataFrame, blends: Sequence[Blend], output: str) -> None:
    """Write the tuned blends, the selected blend and its `scores` to the `blend` folder under `output`."""

    def write(folder: str) -> None:
        best_blend(blends).apply(scores).write.parquet(files.join(folder, "scores"))
        save_blends(scores.sparkSession, folder, blends)

    VersionedFolder(scores.sparkSession, files.join(output, "blend")).publish(write)
