"""Data quality drift detection between incoming exports and previously loaded data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.audits.columns import cleaning_losses
from giftloom.jobs.build import Build, Inputs
from giftloom.jobs.raw import load_exports
from giftloom.plans.dataset import Dataset

# Threshold in standard errors, high enough that false positives are rare across all 56 comparisons.
DRIFT_Z_SCORE = 4.0


def compute_quality_drift(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare the per-column rates of absent and rejected values in two raw tables.

    ``z_score`` comes from a two-proportion z-test and is positive if the incoming rate is higher.
    It is null if either table is empty or the pooled variance is zero.
    """

    def count_losses(raw: DataFrame, side: str) -> DataFrame:
        counts = cleaning_losses(raw).withColumnRenamed("row_count", f"{side}_rows")
        id_columns = ["column_name", f"{side}_rows"]
        return counts.unpivot(id_columns, ["absent", "rejected"], "outcome", side)

    pooled_rate = F.expr("try_divide(loaded + incoming, loaded_rows + incoming_rows)")
    scale = F.expr("try_divide(1, loaded_rows) + try_divide(1, incoming_rows)")
    rate_diff = F.col("incoming_share") - F.col("loaded_share")
    z_score = F.try_divide(rate_diff, F.sqrt(pooled_rate * (1 - pooled_rate) * scale))
    return (
        count_losses(loaded, "loaded")
        .join(count_losses(incoming, "incoming"), ["column_name", "outcome"])
        .withColumn("loaded_share", F.try_divide("loaded", "loaded_rows"))
        .withColumn("incoming_share", F.try_divide("incoming", "incoming_rows"))
        .withColumn("z_score", z_score)
        .select("column_name", "outcome", "loaded_share", "incoming_share", "z_score")
        .withColumn("has_drifted", (F.abs("z_score") > DRIFT_Z_SCORE).eqNullSafe(True))
    )


def export_quality_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag columns with completeness or format drift in new exports, before they are merged."""
    build = Build(spark, out_dir)
    dataset = Dataset(spark, data_dir)
    reports = [
        compute_quality_drift(dataset.raw(kind), incoming).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, incoming in load_exports(build, Inputs.of(dataset)).items()
    ]
    return reduce(DataFrame.unionByName, reports)
