"""Change detection between two snapshots of a keyed table. Null equals null and NaN equals NaN."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join two snapshots on a non-null key.

    The result has the key and the structs ``old`` and ``new``, which hold the non-key columns and
    are null where the key is missing from that snapshot.
    """
    value_struct = F.struct(*(name for name in new_df.columns if name not in key))
    old_snapshot = old_df.select(*key, value_struct.alias("old"))
    return old_snapshot.join(
        new_df.select(*key, value_struct.alias("new")), list(key), how
    )


def anti_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is not in ``right_df``, using null-safe equality."""
    right_keys = right_df.select(*(F.col(name).alias(f"_taken_{name}") for name in key))
    join_condition = [F.col(name).eqNullSafe(F.col(f"_taken_{name}")) for name in key]
    return left_df.join(right_keys, join_condition, "left_anti")


def differing_fields(left: Column, right: Column, field_names: Iterable[str]) -> Column:
    """Return the names of the fields that differ between two structs, in alphabetical order."""
    field_diffs = [
        F.when(~left[name].eqNullSafe(right[name]), name)
        for name in sorted(field_names)
    ]
    return F.array_compact(F.array(*field_diffs))


def classify_incoming(
    existing_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Classify each incoming row by the change that upserting it would make.

    ``change_type`` is ``inserted``, ``updated`` or ``unchanged``, and ``changed_columns`` lists
    the columns that an update modifies.
    """
    old, new = F.col("old"), F.col("new")
    value_cols = [name for name in incoming_df.columns if name not in key]
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return join_snapshots(existing_df, incoming_df, key, "right").select(
        *key,
        "new.*",
        change_type.alias("change_type"),
        differing_fields(F.coalesce(old, new), new, value_cols).alias(
            "changed_columns"
        ),
    )
