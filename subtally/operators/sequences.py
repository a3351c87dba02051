"""Skew-resistant window functions over ordered groups of any size.

``lag`` over an account sorts all of the account's events in one task, and a reseller can hold a
third of all events. Hot keys are therefore range-partitioned into *slices* of roughly equal size.
The window runs within each slice, and a small per-slice summary corrects the results across slice
boundaries. Boundaries are sampled from the data, so even a burst within one second can be split.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from subtally.operators.joins import null_safe_join
from subtally.operators.reshaping import union_by_name, with_key_hash
from subtally.operators.skew import hot_keys
from subtally.storage.scratch import materialize


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys`` in ascending ``order``, which must be unique within each group.

    ``ordinary`` holds the groups that fit in one task. ``hot`` holds the skewed groups, if any,
    with a ``slice`` column that is non-decreasing within each group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Detect hot keys and range-partition their rows into slices."""
        rows = materialize(rows, "sequences")
        hot_keys_df = materialize(hot_keys(rows, keys), "hot-keys")
        if hot_keys_df.isEmpty():
            return cls(keys, order, rows, None)
        ordinary = null_safe_join(rows, broadcast(hot_keys_df), keys, "left_anti")
        hot = null_safe_join(rows, broadcast(hot_keys_df), keys, "left_semi")
        # Range boundaries are sampled, so materialize the result to keep slice ids stable.
        sliced = hot.repartitionByRange(*keys, *order).withColumn(
            "slice", spark_partition_id()
        )
        return cls(keys, order, ordinary, materialize(sliced, "slices"))

    def rows(self) -> DataFrame:
        """Return the ordinary and hot rows as a single DataFrame."""
        return (
            self.ordinary
            if self.hot is None
            else union_by_name([self.ordinary, self.hot.drop("slice")])
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Sequences":
        """Filter rows or add columns with ``func``, without repartitioning the hot groups."""
        hot = None if self.hot is None else func(self.hot)
        return replace(self, ordinary=func(self.ordinary), hot=hot)

    def with_places(
        self, extra_columns: Sequence[str] = (), weight: Column | None = None
    ) -> "Sequences":
        """Add or replace the following window columns, computed per group.

        - ``previous`` and ``next``: lag and lead structs of ``order`` and ``extra_columns``;
        - ``position``: the running row count including the current row, weighted by ``weight``;
        - ``length``: the weighted row count of the whole group.
        """
        weight = lit(1) if weight is None else weight
        struct_columns = [*self.order, *extra_columns]
        ordinary = self._places_within(self.ordinary, self.keys, struct_columns, weight)
        if self.hot is None:
            return replace(self, ordinary=ordinary)

        slice_keys = [*self.keys, "slice"]
        windowed = self._places_within(self.hot, slice_keys, struct_columns, weight)
        boundaries = broadcast(self._seams(struct_columns, weight))
        corrections = {
            "previous": coalesce("previous", "seam.previous"),
            "next": coalesce("next", "seam.next"),
            "position": col("position") + col("seam.offset"),
            "length": col("seam.length"),
        }
        hot = (
            null_safe_join(windowed, boundaries, slice_keys, "left")
            .withColumns(corrections)
            .drop("seam")
        )
        return replace(self, ordinary=ordinary, hot=hot)

    def _places_within(
        self,
        rows: DataFrame,
        partition_keys: Sequence[str],
        struct_columns: Sequence[str],
        weight: Column,
    ) -> DataFrame:
        window = Window.partitionBy("key_hash", *partition_keys).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def get_adjacent_row(offset_func: Callable[[str], Column]) -> Column:
            fields = [
                offset_func(name).over(window).alias(name) for name in struct_columns
            ]
            return when(
                offset_func("key_hash").over(window).isNotNull(), struct(*fields)
            )

        # Keeping an existing hash lets a second window reuse the first one's shuffle and sort.
        hashed = (
            rows if "key_hash" in rows.columns else with_key_hash(rows, partition_keys)
        )
        return hashed.withColumns(
            {
                "previous": get_adjacent_row(lag),
                "next": get_adjacent_row(lead),
                "position": F.sum(weight).over(running_window),
                "length": F.sum(weight).over(full_window),
            }
        )

    def _seams(self, struct_columns: Sequence[str], weight: Column) -> DataFrame:
        """Return each slice's adjacent rows, position offset and total group length.

        Slices are ranges, so this has at most one row per range partition plus one per hot key.
        """
        row = struct(*struct_columns)
        slice_window = Window.partitionBy(*self.keys).orderBy("slice")
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        boundary = struct(
            lag("tail").over(slice_window).alias("previous"),
            lead("head").over(slice_window).alias("next"),
            (F.sum("size").over(slice_window) - col("size")).alias("offset"),
            F.sum("size").over(full_window).alias("length"),
        )
        return (
            self.hot.groupBy("slice", *self.keys)
            .agg(
                F.min(row).alias("head"),
                F.max(row).alias("tail"),
                F.sum(weight).alias("size"),
            )
            .select(*self.keys, "slice", boundary.alias("seam"))
        )
