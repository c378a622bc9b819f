"""Exact quantiles of low-cardinality columns, such as days or weights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count: str,
) -> DataFrame:
    """Return each group's row count (in the column ``count``) and its nearest-rank percentiles of ``value_col``.

    Rows are counted per value before the shuffle, so the cost of a group depends on its number of distinct values
    rather than its number of rows.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_counts = (
        rows.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumns(
            {
                "_upto": F.sum("_rows").over(group_window.orderBy(value_col)),
                count: F.sum("_rows").over(group_window),
            }
        )
    )
    quantiles = (
        F.min(
            F.when(F.col("_upto") * 100 >= F.col(count) * percentile, F.col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return cumulative_counts.groupBy(*keys, count).agg(*quantiles)
