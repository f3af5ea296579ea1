"""Detection and repair of donations that are incomplete after cleaning."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.repairs import respell_amount, respell_id, respell_instant
from giftloom.operators.filters import drop_computed_nulls
from giftloom.plans.checks import REQUIRED_DONATION_COLUMNS
from giftloom.plans.curated import cleaned
from giftloom.plans.dataset import Dataset
from giftloom.schemas import INDEX
from giftloom.session import run_concurrently
from giftloom.sources.workspace import resolve_output_folder, publish

REPAIR_RULES = {
    "fund_id": respell_id,
    "amount": respell_amount,
    "created_at": respell_instant,
}


def build_repair_queue(raw: DataFrame) -> DataFrame:
    """Return the raw values of donations missing a fund id, amount or timestamp after cleaning."""
    missing_flags = {
        f"missing_{name}": cleaned(name).isNull() for name in REQUIRED_DONATION_COLUMNS
    }
    flagged = raw.select(
        F.col(INDEX).alias("raw_index"),
        cleaned("donation_id").alias("donation_id"),
        *(F.col(name).alias(f"raw_{name}") for name in REQUIRED_DONATION_COLUMNS),
        *(flag.alias(name) for name, flag in missing_flags.items()),
    )
    return flagged.filter(F.greatest(*missing_flags))


def propose_repairs(queue: DataFrame) -> DataFrame:
    """Normalize each queued donation's raw values and list the columns that were recovered.

    Normalized strings go through the standard cleaning rules, so a repair never relaxes date or
    number validation.
    """
    normalized = queue.withColumns(
        {
            name: normalize(F.col(f"raw_{name}"))
            for name, normalize in REPAIR_RULES.items()
        }
    )
    parsed = normalized.withColumns({name: cleaned(name) for name in REPAIR_RULES})
    recovered = [
        F.when(F.col(f"missing_{name}") & F.isnotnull(name), name)
        for name in REPAIR_RULES
    ]
    return parsed.select(
        "raw_index",
        "donation_id",
        *REPAIR_RULES,
        F.array_compact(F.array(*recovered)).alias("repaired_columns"),
        F.least(*map(F.isnotnull, REPAIR_RULES)).alias("is_complete"),
    )


def incomplete_donations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write complete and incomplete donations separately; return the incomplete ones for repair."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    tables = {
        "incomplete_donations": build_repair_queue(dataset.raw_donations),
        "complete_donations": drop_computed_nulls(
            dataset.donations, *REQUIRED_DONATION_COLUMNS
        ),
    }
    writes = {name: partial(publish, df, folder, name) for name, df in tables.items()}
    return run_concurrently(spark, writes)["incomplete_donations"]


def repaired_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover donation ids, amounts and timestamps rejected only for nonstandard formatting."""
    return propose_repairs(build_repair_queue(Dataset(spark, data_dir).raw_donations))
