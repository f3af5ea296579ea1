"""Running totals and look-back windows over ordered groups of any size.

A window partitioned by key sends each whole group to one task. Here the table is first
range-partitioned into slices of roughly equal size. Windows run within each slice, and a table with
at most two rows per slice carries over the totals of the few groups that span a slice boundary.
Slicing costs a materialization and a second shuffle, so :func:`apply_group_windows` uses it only
for skewed groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from giftloom.operators.ranking import top_per_key
from giftloom.sources.tables import observe_metrics
from giftloom.sources.workspace import materialize

_SLICE = "_slice"
_POSITION = "_position"

# monotonically_increasing_id starts each partition at a multiple of this.
_IDS_PER_PARTITION = 2**33


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_null_safe(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _group_hash(key: Sequence[str]) -> Column:
    return F.xxhash64(F.struct(*key))


class _RunningAggregate(NamedTuple):
    """A window aggregate and the function that combines its cross-slice and in-slice results."""

    aggregate: Callable[[Column], Column]
    value: Column
    frame: Callable[[WindowSpec], WindowSpec]
    combine: Callable[[Column, Column], Column]

    def over(self, value: Column, window: WindowSpec) -> Column:
        return self.aggregate(value).over(self.frame(window))


@dataclass(frozen=True)
class SlicedGroups:
    """Ordered groups split into slices. Chain methods to add columns, then read ``rows``.

    ``cut_groups`` holds the hash of the leading group in each slice after the first.
    """

    sliced: DataFrame
    key: Sequence[str]
    slice_count: int
    cut_groups: Sequence[int]
    is_distributed: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
    ) -> SlicedGroups:
        """Range-partition and sort by ``key`` and ``order``, with one slice per partition.

        Rows that tie on ``order`` share a slice, so aggregate large sets of duplicates or add a
        tiebreaker first. Range boundaries are sampled, so the result is materialized to keep them
        stable for later steps.
        """
        sorted_df = df.repartitionByRange(*key, *order).sortWithinPartitions(
            *key, *order
        )
        index_cols = {
            _SLICE: F.spark_partition_id(),
            _POSITION: F.monotonically_increasing_id(),
        }
        is_boundary = (F.col(_SLICE) > 0) & (F.col(_POSITION) % _IDS_PER_PARTITION == 0)
        indexed, metrics = observe_metrics(
            sorted_df.withColumns(index_cols),
            slice_count=F.coalesce(F.max(_SLICE), F.lit(0)) + 1,
            cut_groups=F.collect_list(F.when(is_boundary, _group_hash(key))),
        )
        return cls(materialize(indexed), key, **metrics.get)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, _POSITION)

    def sums(
        self, before: Mapping[str, Column], overall: Mapping[str, Column] | None = None
    ) -> SlicedGroups:
        """Add sums over each group's preceding rows (0 for the first row) and whole-group sums."""
        overall = overall or {}
        return self._accumulate(
            {
                **{
                    name: _RunningAggregate(
                        F.sum, value, _preceding_frame, _add_null_safe
                    )
                    for name, value in before.items()
                },
                **{
                    name: _RunningAggregate(F.sum, value, _unbounded_frame, F.coalesce)
                    for name, value in overall.items()
                },
            }
        )

    def max_before(self, name: str, value: Column) -> SlicedGroups:
        """Add the maximum over each group's preceding rows (null for the first row)."""
        return self._accumulate(
            {name: _RunningAggregate(F.max, value, _preceding_frame, F.greatest)}
        )

    def look_back(
        self, max_lag: int, columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> SlicedGroups:
        """Add window expressions that read at most ``max_lag`` preceding rows.

        A group's last rows before a slice boundary are temporarily replicated to every following
        slice that could need them.
        """
        df = self.sliced.withColumn("_lent", F.lit(None).cast("int"))
        if self.cut_groups:
            empty_slices = self.slice_count - 1 - len(self.cut_groups)
            target_slices = F.sequence(
                F.col(_SLICE) + 1, F.col(_SLICE) + max_lag + empty_slices
            )
            slice_key = [*self.key, _SLICE]
            tails = top_per_key(
                self._cut_rows(), slice_key, [F.desc(_POSITION)], max_lag, "_lent"
            )
            replicated = tails.withColumn(_SLICE, F.explode(target_slices))
            df = df.unionByName(replicated.filter(F.col(_SLICE) < self.slice_count))
        windowed = self._distribute(df).withColumns(dict(columns(self._within_slice())))
        return self._continue_with(windowed.filter(F.isnull("_lent")).drop("_lent"))

    def _accumulate(self, aggs: Mapping[str, _RunningAggregate]) -> SlicedGroups:
        df = self.sliced if self.is_distributed else self._distribute(self.sliced)
        df = df.withColumns(
            {
                name: agg.over(agg.value, self._within_slice())
                for name, agg in aggs.items()
            }
        )
        carryover = dict.fromkeys(aggs, F.lit(None))
        if self.cut_groups:
            # Joining on a struct makes the key comparison null-safe.
            join_condition = F.struct(*self.key, _SLICE) == F.col("_piece")
            df = df.join(F.broadcast(self._carries(aggs)), join_condition, "left")
            carryover = {name: F.col("_carry")[name] for name in aggs}
        combined = {
            name: agg.combine(carryover[name], F.col(name))
            for name, agg in aggs.items()
        }
        return self._continue_with(df.withColumns(combined).drop("_piece", "_carry"))

    def _carries(self, aggs: Mapping[str, _RunningAggregate]) -> DataFrame:
        """Compute cross-slice aggregates for boundary groups, with at most two rows per slice."""
        partials = (
            self._cut_rows()
            .groupBy(*self.key, _SLICE)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        )
        across_slices = Window.partitionBy(F.struct(*self.key)).orderBy(_SLICE)
        carryover = [
            agg.over(F.col(name), across_slices).alias(name)
            for name, agg in aggs.items()
        ]
        slice_key = F.struct(*self.key, _SLICE)
        return partials.select(
            slice_key.alias("_piece"), F.struct(*carryover).alias("_carry")
        )

    def _cut_rows(self) -> DataFrame:
        return self.sliced.filter(_group_hash(self.key).isin(*set(self.cut_groups)))

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Assign each slice its own partition. Hash partitioning would cause collisions."""
        return df.repartitionById(self.slice_count, _SLICE)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key, _SLICE).orderBy(_POSITION)

    def _continue_with(self, df: DataFrame) -> SlicedGroups:
        return replace(self, sliced=df, is_distributed=True)


@dataclass(frozen=True)
class _UnslicedGroups(SlicedGroups):
    """Groups that are small enough for a regular window partitioned by key."""

    order: Sequence[Column | str] = ()

    def _distribute(self, df: DataFrame) -> DataFrame:
        return df

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(*self.order)


def apply_group_windows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    add_columns: Callable[[SlicedGroups], SlicedGroups],
) -> DataFrame:
    """Add window columns to a materialized DataFrame.

    Only groups larger than the average shuffle partition are sliced.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The rollup's null group is the grand total. There are always fewer hot groups than partitions.
    group_sizes = df.select(_group_hash(key).alias("group")).rollup("group").count()
    largest_groups = dict(group_sizes.orderBy(F.desc("count")).take(partitions + 1))
    total_rows = largest_groups.pop(None, 0)
    hot_hashes = [
        group
        for group, size in largest_groups.items()
        if size * partitions > total_rows
    ]

    is_hot = _group_hash(key).isin(hot_hashes)
    unsliced = add_columns(
        _UnslicedGroups(df.filter(~is_hot), key, 0, [], order=order)
    ).rows
    if not hot_hashes:
        return unsliced
    return unsliced.unionByName(
        add_columns(SlicedGroups.of(df.filter(is_hot), key, order)).rows
    )
