"""Skew-tolerant many-to-one joins that distribute hot keys across tasks.

Known hot keys are salted. Any others are left to adaptive query execution (AQE), which detects skew at runtime.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from liftledger.limits import SMALL_GROUP_ROWS

_JOIN_KEY = "_join_key"
# A key is hot if it accounts for more than one in this many rows, so there are always fewer hot keys than this.
_HOT_KEY_SHARE = 50
# In a smaller sample, a few rows could reach that threshold by chance.
_MIN_SAMPLE_SIZE = 500
_TARGET_SAMPLE_ROWS = 20_000
# Salts are hash-partitioned, so using several per partition keeps the partitions balanced.
_SALTS_PER_PARTITION = 4


class HotKeys(NamedTuple):
    """The hot ``values`` of a ``column`` or ``composite_key_expr``, and the column hashed to salt their rows."""

    column: str
    values: Sequence[int]
    spread_by: str


@dataclass(frozen=True)
class Salting:
    """An extra join key that distributes each hot key's rows across ``salts`` buckets. Other keys get salt 0."""

    COLUMN: ClassVar[str] = "_salt"
    hot: HotKeys
    salts: int

    @classmethod
    def of(cls, spark: SparkSession, hot: HotKeys) -> Self:
        return cls(
            hot,
            _SALTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            self.COLUMN, F.pmod(F.hash(self.hot.spread_by), self._copies())
        )

    def copy(self, facts: DataFrame) -> DataFrame:
        return facts.withColumn(
            self.COLUMN, F.explode(F.sequence(F.lit(0), self._copies() - 1))
        )

    def _copies(self) -> Column:
        return F.when(
            F.expr(self.hot.column).isin(list(self.hot.values)), self.salts
        ).otherwise(1)


def composite_key_expr(columns: Iterable[str]) -> str:
    """Return a SQL expression that hashes a composite key, for hot key detection.

    Salting on only one of the columns would replicate the lookup rows of every key that shares its hot value.
    """
    return f"xxhash64({', '.join(columns)})"


def find_hot_values(rows: DataFrame, column: str, sample_share: float) -> list[int]:
    """Estimate a column's hot values from a sample. Missing one only affects performance."""
    counts = (
        rows.selectExpr(f"{column} AS value")
        .sample(sample_share, seed=0)
        .dropna()
        .rollup("value")
        .count()
    )
    top_counts = counts.orderBy(F.desc("count")).limit(_HOT_KEY_SHARE).collect()
    # The rollup's grand total row, whose value is null, has the largest count.
    total = max([_MIN_SAMPLE_SIZE, *(count for _, count in top_counts)])
    return [
        value
        for value, count in top_counts
        if value is not None and count * _HOT_KEY_SHARE > total
    ]


def hot_keys_in(rows: DataFrame, n_rows: int, column: str, spread_by: str) -> HotKeys:
    """Detect the hot keys in a batch of about ``n_rows`` rows. A batch small enough for a single task has none."""
    is_large = n_rows > SMALL_GROUP_ROWS.value(rows.sparkSession)
    values = (
        find_hot_values(rows, column, min(1.0, _TARGET_SAMPLE_ROWS / n_rows))
        if is_large
        else []
    )
    return HotKeys(column, values, spread_by)


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join, salting the hot keys in ``rows`` across all tasks and replicating their ``facts`` for each salt."""
    if not hot.values:
        return rows.join(facts, list(keys), how)
    salting = Salting.of(rows.sparkSession, hot)
    return (
        salting.deal(rows)
        .join(salting.copy(facts), [*keys, Salting.COLUMN], how)
        .drop(Salting.COLUMN)
    )


def skew_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: str | Iterable[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``facts``, which has few rows per key, so that even undetected hot keys can be split.

    AQE splits a skewed partition only if both sides read directly from a shuffle and the next operator doesn't rely
    on the join's partitioning. That fails when ``facts`` was aggregated by the key, or when the result is grouped or
    joined by it again. Joining on a salt, or on a column derived from the key, decouples the join's partitioning
    from the surrounding operators. A small ``facts`` is still broadcast under Spark's auto-broadcast threshold.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if hot is not None and hot.values:
        return salted_join(rows, facts, keys, hot, how)
    if len(keys) == 1 and facts.schema[keys[0]].dataType == LongType():
        # Join on the id's bitwise complement alone, which keeps Spark's fast hash table for single integer keys.
        derived_key = F.bitwise_not(keys[0])
        join_keys = [_JOIN_KEY]
        facts = facts.withColumn(_JOIN_KEY, derived_key).drop(*keys)
    else:
        derived_key = F.hash(*keys)
        join_keys = [_JOIN_KEY, *keys]
        facts = facts.withColumn(_JOIN_KEY, derived_key)
    return (
        rows.withColumn(_JOIN_KEY, derived_key)
        .join(facts, join_keys, how)
        .drop(_JOIN_KEY)
    )


def flag_matches(
    rows: DataFrame, known: DataFrame, flag_column: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add a boolean ``flag_column``: whether the row's key exists in ``known``, a DataFrame of distinct keys."""
    flagged = skew_join(
        rows, known.withColumn(flag_column, F.lit(True)), known.columns, hot=hot
    )
    return flagged.withColumn(flag_column, F.isnotnull(flag_column))


def find_missing_keys(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Return the non-null ``key`` values in ``rows`` that are missing from ``known``, deduplicated before shuffling."""
    return rows.select(key).dropna().distinct().join(known, key, "left_anti")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )
