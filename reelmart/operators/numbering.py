"""Gapless row numbers and running totals without a single-partition sort."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.session import get_shuffle_partitions

# Ranges are hash-partitioned, so using several per task balances the load.
_RANGES_PER_TASK = 4
_MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 20


class RowOrder:
    """An ascending sort order on one or two non-null integer columns, split into similarly sized ranges.

    Running totals are computed within each range, then offset by the totals of all preceding ranges.
    Range bounds are sampled from ``rows`` and only affect load balancing: results are the same
    regardless of bounds, input partitioning or task retries, and the order can be applied to any
    DataFrame that has the sort columns.
    """

    def __init__(self, rows: DataFrame, *columns: str) -> None:
        self.columns = columns
        self._position = _position(*columns)
        bounds = _sample_range_bounds(rows.select(self._position))
        self._ranges = Bucketizer(
            splits=[-math.inf, *bounds, math.inf],
            inputCol="_position",
            outputCol="_range",
        )

    def with_ranges(self, rows: DataFrame) -> DataFrame:
        """Tag each row with its range. Successive running totals of tagged rows share one shuffle."""
        if "_range" in rows.columns:
            return rows
        return self._ranges.transform(
            rows.withColumn("_position", self._position)
        ).drop("_position")

    def number(
        self,
        rows: DataFrame,
        output_col: str,
        start: int = 0,
        *,
        within: Sequence[str] = (),
        then_by: Sequence[str] = (),
    ) -> DataFrame:
        """Assign row numbers from ``start``, partitioned by the non-null columns in ``within``.

        ``then_by`` breaks ties. The resulting sort key must be unique within each group.
        """
        numbered = self.sums_before(
            rows, {output_col: F.lit(1)}, within=within, then_by=then_by
        )
        return numbered.withColumn(output_col, F.col(output_col) + start)

    def sums_before(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        *,
        within: Sequence[str] = (),
        then_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add the sum of each named value over the group's preceding rows, or 0 for the first row."""

        def add_offset(offset: Column, local_sum: Column) -> Column:
            return F.zeroifnull(offset) + F.zeroifnull(local_sum)

        return self._running(rows, values, F.sum, add_offset, within, then_by)

    def maxima_before(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        *,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add the maximum of each named value over the group's preceding rows, or null if there is none."""
        return self._running(rows, values, F.max, F.greatest, within, ())

    def _running(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        within: Sequence[str],
        then_by: Sequence[str],
    ) -> DataFrame:
        bucketed = self.with_ranges(rows).withColumns(values)
        partition_cols = [*within, "_range"]
        preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_ranges = preceding_frame.partitionBy(*within).orderBy("_range")
        preceding_rows = preceding_frame.partitionBy(*partition_cols).orderBy(
            *self.columns, *then_by
        )
        agg_exprs = {name: aggregate(F.col(name)) for name in values}

        # This window processes one row per range, regardless of the group's size.
        range_offsets = (
            bucketed.groupBy(*partition_cols)
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .withColumns(
                {name: expr.over(preceding_ranges) for name, expr in agg_exprs.items()}
            )
            .select(*partition_cols, F.struct(*values).alias("_carried"))
        )
        if not within:
            # Without grouping, the whole table has one row per range, so it is safe to broadcast.
            range_offsets = F.broadcast(range_offsets)
        return (
            bucketed.withColumns(
                {name: expr.over(preceding_rows) for name, expr in agg_exprs.items()}
            )
            .join(range_offsets, partition_cols, "left")
            .select(
                *rows.columns,
                *(
                    combine(F.col("_carried")[name], F.col(name)).alias(name)
                    for name in values
                ),
            )
        )


def next_key(existing: DataFrame | None, key: str, start: int) -> int:
    """Return the maximum existing key plus one, or ``start`` if there are no keys."""
    max_key = None if existing is None else existing.agg(F.max(key)).first()[0]
    return start if max_key is None else max_key + 1


def _position(primary_col: str, secondary_col: str | None = None) -> Column:
    """Encode the sort columns as a single non-decreasing number for range bucketing.

    The secondary column is scaled to a magnitude below 0.5, so a range bound can fall between
    rows with the same primary value.
    """
    position = F.col(primary_col).cast("double")
    if secondary_col is None:
        return position
    return (
        position
        + F.signum(secondary_col)
        * F.log1p(F.abs(F.col(secondary_col).cast("double")))
        / 100
    )


def _sample_range_bounds(positions: DataFrame) -> list[float]:
    """Return at least one range bound, using a sample whose size does not grow with the input."""
    num_ranges = min(
        _RANGES_PER_TASK * get_shuffle_partitions(positions.sparkSession), _MAX_RANGES
    )
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(positions.count(), 1))
    sample = sorted(
        position for (position,) in positions.sample(fraction, seed=0).collect()
    )
    return sorted(set(sample[::_SAMPLES_PER_RANGE])) or [0.0]
