"""Read the corpus tables and draw size-bounded samples from them for the models."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.limits import BROADCAST_BATCH_ROWS
from liftledger.llm.workspace import store
from liftledger.sources.location import Location

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_ROW_GROUP_BYTES = 128 * 1024**2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single small file is repartitioned, as it may be one row group read by one task."""
    location = Location(spark, f"{data_dir}/documents.parquet")
    docs = location.read()
    if len(docs.inputFiles()) == 1 and location.size_in_bytes() <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased to ``label``, from the ``labels`` table."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col(column).alias("label")
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, dropping null ids and keeping the lexicographically greatest text among duplicates.

    Ids are normally unique. Checking that first reads only the id column and avoids shuffling the texts.
    """
    docs = docs.filter(F.col("doc_id").isNotNull()).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    other_columns = [
        column for column in docs.columns if column not in ("doc_id", "text")
    ]
    deduplicated_df = docs.groupBy("doc_id").agg(
        F.max(F.struct("text", *other_columns)).alias("row")
    )
    return deduplicated_df.select("doc_id", "row.*").select(*docs.columns)


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id``. Other values are ignored, and conflicting labels resolve to 1."""
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join wide rows to a narrow, materialized lookup table on ``doc_id``.

    The lookup table is broadcast if its row count is within the limit, which avoids shuffling the wide rows.
    """
    can_broadcast = lookup_df.count() <= BROADCAST_BATCH_ROWS.value(docs.sparkSession)
    return docs.join(
        F.broadcast(lookup_df) if can_broadcast else lookup_df, "doc_id", how
    )


def balanced_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows with a roughly equal quota per ``label``, deterministically by id hash."""
    label_counts = store(labels.groupBy("label").count())
    quota = max_rows / max(1, label_counts.count())
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52 * F.col("count")
    sampled_df = labels.join(label_counts, "label").filter(sample_key < quota)
    return store(
        sampled_df.orderBy(sample_key, "doc_id", "label")
        .limit(max_rows)
        .select("doc_id", "label")
    )


def collect_examples(
    examples: DataFrame, size: Column, max_rows: int, max_size: int
) -> pa.Table:
    """Collect the result of ``sample_examples`` into an Arrow table, preserving its order."""
    return sample_examples(examples, size, max_rows, max_size).drop("draw").toArrow()


def sample_examples(
    examples: DataFrame, size: Column, max_rows: int, max_size: int
) -> DataFrame:
    """Sample rows in a deterministic pseudorandom order while the row count and total ``size`` stay within the limits.

    The added ``draw`` column is the sort key. Rows are never truncated. Empty rows and rows that individually exceed
    ``max_size`` are skipped.
    """
    candidates = examples.withColumns(
        {"size": size, "draw": F.xxhash64(*examples.columns)}
    )
    candidates = store(candidates.filter(F.col("size").between(1, max_size)))
    ordered_sizes = (
        candidates.select("draw", "size").orderBy("draw").limit(max_rows).toArrow()
    )
    n_rows = int(
        np.searchsorted(np.cumsum(ordered_sizes["size"].to_numpy()), max_size, "right")
    )
    sampled_df = (
        candidates.filter(F.col("draw") <= ordered_sizes["draw"][n_rows - 1].as_py())
        if n_rows
        else candidates
    )
    return sampled_df.orderBy("draw").limit(n_rows).select(*examples.columns, "draw")


def select_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return at most ``max_rows`` rows with the highest ``count``.

    The threshold comes from a log-scale histogram of at most about a thousand buckets, which avoids a global sort.
    """
    bucket_expr = F.floor(16 * F.log2(F.col("count") + 1))
    remaining = max_rows
    for bucket, n_rows in sorted(
        counts.groupBy(bucket_expr).agg(F.count("*")).collect(), reverse=True
    ):
        remaining -= n_rows
        if remaining < 0:
            return counts.filter(bucket_expr > bucket)
    return counts
