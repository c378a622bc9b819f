"""Row numbering, running aggregates and as-of joins that avoid sending a hot group, or the whole table, to one task.

A window function needs all rows of a group in one task. When a group is too large for that, these operators
range-partition the rows into partitions of roughly equal size, so that the group spans as many as it needs. Each
partition is processed independently and then merged with the aggregate of the preceding partitions.

Detecting skew requires materializing the input and counting the rows per group. Callers who know that no group can
be hot can skip this check with ``may_be_hot=False``.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftledger.limits import SMALL_GROUP_ROWS
from liftledger.operators.joins import union_all
from liftledger.sources.scratch import materialize

_SLICE = "_slice"
_SERIES = "_series"
_POSITION = "_position"
_GROUP = "_group"
_CARRIED = "_carried"
_CHANGE = "_change"

SortOrder = Sequence[Column | str]


class MergeableAggregate(NamedTuple):
    """An aggregate function and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


MIN = MergeableAggregate(F.min, F.least)
MAX = MergeableAggregate(F.max, F.greatest)
SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)


def fold_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    fold: MergeableAggregate,
    values: Mapping[str, Column],
    may_be_hot: bool = True,
) -> DataFrame:
    """Add a column per entry in ``values`` with its aggregate over the group's preceding rows, or null if none exist."""
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1).orderBy(*order)
    rows = materialize(rows) if may_be_hot else rows
    if not (may_be_hot and has_hot_group(rows, keys)):
        group_window = preceding_window.partitionBy(*keys)
        return rows.withColumns(
            {
                name: fold.aggregate(value).over(group_window)
                for name, value in values.items()
            }
        )

    # The row hash is a tiebreaker, so rows with equal sort keys can also span partitions.
    partitioned = _materialize_partition_ids(
        rows.repartitionByRange(*keys, *order, F.hash(*rows.columns))
    )
    partition_window = preceding_window.partitionBy(_SLICE, *keys)
    running_aggs = {
        name: fold.merge(
            fold.aggregate(value).over(partition_window), F.col(_CARRIED)[name]
        )
        for name, value in values.items()
    }
    # Repartition by id, since hash partitioning could send several ranges of a hot group to the same task.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_carry = _add_partition_carry(partitioned, keys, fold, values).repartitionById(
        n_partitions, F.col(_SLICE)
    )
    return with_carry.withColumns(running_aggs).drop(_SLICE, _CARRIED)


def add_group_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group in the given total order."""
    preceding_counts = fold_preceding(
        rows, keys, order, SUM, {output_col: F.lit(1)}, may_be_hot
    )
    return preceding_counts.withColumn(output_col, F.zeroifnull(output_col) + 1)


def as_of_join(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forward: bool = False,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add the value columns of the key's latest change at or before each row's ``time_col``, or nulls if there is none.

    With ``forward``, match the first change at or after that time. Ties on time resolve to the greatest values, or
    the smallest with ``forward``. Times, and the keys of ``changes``, must not be null.
    """
    values = [column for column in changes.columns if column not in (*keys, time_col)]
    combined = union_all(
        [
            rows,
            changes.select(*keys, time_col, F.struct(time_col, *values).alias(_CHANGE)),
        ]
    )
    is_left_row = F.isnull(_CHANGE)
    time_order, nearest_agg = (
        (F.desc(time_col), MIN) if forward else (F.asc(time_col), MAX)
    )
    matched = fold_preceding(
        combined,
        keys,
        [time_order, is_left_row],
        nearest_agg,
        {"_found": F.col(_CHANGE)},
        may_be_hot,
    )
    return matched.filter(is_left_row).select(
        *rows.columns, *(f"_found.{value}" for value in values)
    )


def get_last_non_null_values(updates: DataFrame, key: str, order: str) -> DataFrame:
    """Merge partial updates into one row per key, keeping the last non-null value of each column."""
    value_cols = (name for name in updates.columns if name not in (key, order))
    return updates.groupBy(key).agg(
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col(order))).alias(name)
            for name in value_cols
        )
    )


def add_global_row_number(
    rows: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number across all rows in the given total order."""
    return number_series(rows, F.lit(0), [0], order, output_col)[0]


def number_series(
    rows: DataFrame,
    series: Column,
    last_numbers: Sequence[int],
    order: SortOrder,
    output_col: str,
) -> tuple[DataFrame, list[int]]:
    """Continue a few number sequences in the given total order, returning the rows and each sequence's last number.

    ``series`` is each row's index into ``last_numbers``, which holds the last number assigned in each sequence.
    """
    sorted_rows = (
        rows.withColumn(_SERIES, series)
        .repartitionByRange(_SERIES, *order)
        .sortWithinPartitions(_SERIES, *order)
    )
    partitioned = _materialize_partition_ids(
        sorted_rows.withColumn(_POSITION, F.monotonically_increasing_id())
    )
    segments = (
        partitioned.groupBy(_SERIES, _SLICE)
        .agg(F.min(_POSITION), F.count("*"))
        .collect()
    )

    # Series index and partition id are both non-decreasing in sort order, so their sum uniquely identifies a segment.
    last_numbers = list(last_numbers)
    offsets = [0] * (
        max((row[_SERIES] + row[_SLICE] for row in segments), default=0) + 1
    )
    for series_index, partition_id, first_position, n_rows in sorted(segments):
        offsets[series_index + partition_id] = (
            last_numbers[series_index] + 1 - first_position
        )
        last_numbers[series_index] += n_rows
    offset = F.expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[{_SERIES} + {_SLICE}]"
    )
    return (
        partitioned.withColumn(output_col, F.col(_POSITION) + offset).drop(
            _SERIES, _SLICE, _POSITION
        ),
        last_numbers,
    )


def get_top_n_rows(
    rows: DataFrame, order: SortOrder, count: int, output_col: str
) -> DataFrame:
    """Return the first ``count`` rows in the given total order, numbered from 1 in ``output_col``.

    Each task keeps only its local top N. The result is a single sorted partition, in which ids are consecutive.
    """
    top_rows = (
        rows.orderBy(*order).limit(count).coalesce(1).sortWithinPartitions(*order)
    )
    return top_rows.withColumn(
        output_col, (F.monotonically_increasing_id() + 1).cast("int")
    )


def has_hot_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a group exceeds both ``SMALL_GROUP_ROWS`` and the average partition size. Reads only the keys."""
    spark = rows.sparkSession
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    max_size, total_rows = group_sizes.agg(
        F.zeroifnull(F.max("_size")), F.zeroifnull(F.sum("_size"))
    ).first()
    return max_size > max(
        SMALL_GROUP_ROWS.value(spark),
        total_rows / int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _materialize_partition_ids(range_partitioned: DataFrame) -> DataFrame:
    """Materialize each row's partition id. Range bounds are sampled, so recomputing could change them."""
    return materialize(range_partitioned.withColumn(_SLICE, F.spark_partition_id()))


def _add_partition_carry(
    partitioned: DataFrame,
    keys: Sequence[str],
    fold: MergeableAggregate,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a struct with the aggregates of each row's group over the preceding partitions.

    Only the first and last group of a partition can cross its boundaries, which limits both broadcasts to two rows
    per partition.
    """
    keyed = partitioned.withColumn(_GROUP, F.struct(*keys))
    boundary_groups = keyed.groupBy(_SLICE).agg(
        F.explode(F.array(F.min(_GROUP), F.max(_GROUP))).alias(_GROUP)
    )
    preceding_window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_struct = F.struct(
        *(fold.aggregate(name).over(preceding_window).alias(name) for name in values)
    )
    partition_carry = (
        keyed.join(F.broadcast(boundary_groups), [_SLICE, _GROUP], "left_semi")
        .groupBy(_SLICE, _GROUP)
        .agg(*(fold.aggregate(value).alias(name) for name, value in values.items()))
        .select(_SLICE, _GROUP, carry_struct.alias(_CARRIED))
    )
    return keyed.join(F.broadcast(partition_carry), [_SLICE, _GROUP], "left").drop(
        _GROUP
    )
