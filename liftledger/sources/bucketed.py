"""Parquet tables bucketed by key, so that joins and aggregations on that key avoid a shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.limits import FILE_BYTES, FILE_ROWS

# The upper bound is Spark's default maximum bucket count.
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 100_000


@dataclass(frozen=True)
class BucketedTable:
    """Metadata to register a bucketed table in a later application. Spark uses bucketing only for catalog tables.

    Attributes:
        name: the name of the external table in the catalog.
        columns: the schema as DDL.
        folder_per: the partition column, if any.
        shared: paths of partitions reused from an earlier table with the same bucketing, keyed by partition value.
    """

    name: str
    folder: str
    columns: str
    keys: Sequence[str]
    buckets: int
    folder_per: str | None = None
    shared: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        keys = ", ".join(self.keys)
        partition_clause = (
            f"PARTITIONED BY ({self.folder_per})" if self.folder_per else ""
        )
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}) USING parquet {partition_clause}
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION {_quote_sql_string(self.folder)}
            """)
        if self.folder_per:
            spark.catalog.recoverPartitions(self.name)
        if self.shared:
            partition_specs = (
                f"({self.folder_per} = {_quote_sql_string(value)}) LOCATION {_quote_sql_string(path)}"
                for value, path in self.shared.items()
            )
            spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION {' PARTITION '.join(partition_specs)}"
            )
        return spark.table(self.name)


def compute_bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the bucket count for a table of ``n_bytes``, such that each bucket fits in one task.

    Spark never splits a bucket, and rows expand to over ten times their on-disk size when sorted or grouped,
    so each bucket is limited to the target file size.
    """
    return min(
        max(-(-n_bytes // FILE_BYTES.value(spark)), _FEWEST_BUCKETS), _MOST_BUCKETS
    )


def write_buckets(
    rows: DataFrame,
    staging_dir: str,
    target_dir: str,
    keys: Sequence[str],
    n_buckets: int,
    partition_column: str | None = None,
) -> BucketedTable:
    """Write sorted buckets to ``staging_dir`` and return metadata for use once it is renamed to ``target_dir``."""
    name = f"liftledger_{uuid4().hex}"
    partition_by = [partition_column] if partition_column else []
    # Rebalance by bucket, or each task would write a file for every bucket. Unlike a repartition, the hint lets
    # Spark split skewed partitions.
    rebalanced_df = rows.withColumn(
        "_bucket", F.pmod(F.hash(*keys), F.lit(n_buckets))
    ).hint("rebalance", *partition_by, "_bucket")
    writer = (
        rebalanced_df.drop("_bucket")
        .write.partitionBy(*partition_by)
        .bucketBy(n_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(
        name,
        format="parquet",
        path=staging_dir,
        maxRecordsPerFile=FILE_ROWS.value(rows.sparkSession),
    )
    # The table is external, so this drops only the catalog entry that points to the staging directory.
    rows.sparkSession.sql(f"DROP TABLE {name}")
    return BucketedTable(
        name,
        target_dir,
        rows.schema.toNullable().toDDL(),
        list(keys),
        n_buckets,
        partition_column,
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
