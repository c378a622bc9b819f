"""Audit of the request log against the largest table. Handles logs of any size, with keys spread across all history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.limits import BLOOM_FILTER_BYTES
from liftledger.model.operations import INSERT_RECORD
from liftledger.model.tables import RECORDS
from liftledger.operators.bloom import build_bloom_filter
from liftledger.operators.joins import skew_join
from liftledger.plans.writes.requests import LOG_NUMBER, to_table_columns
from liftledger.sources.database import Database
from liftledger.sources.scratch import materialize

_METRIC_COLUMNS = (
    "series_realizadas",
    "repeticiones_realizadas",
    "peso_utilizado",
    "rir_promedio",
)


def audit_reentered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored records that the log tries to reinsert, with total and differing attempt counts and the last attempt.

    Identical metrics suggest a device that keeps retrying. Differing metrics are corrections, which are rejected unless
    the record is deleted first. A Bloom filter on the log's keys drops nearly all unrelated records at scan time.
    """
    db = Database.open(spark, data_dir)
    unique_key = RECORDS.unique
    inserts = (
        to_table_columns(db.request_log, INSERT_RECORD)
        .select(LOG_NUMBER, *unique_key, *_METRIC_COLUMNS)
        .distinct()
    )
    variants = inserts.groupBy(*unique_key, *_METRIC_COLUMNS).agg(
        F.count("*").alias("n_equal"), F.max(LOG_NUMBER).alias("last")
    )
    variants = materialize(variants)

    bloom_filter = build_bloom_filter(
        variants,
        F.xxhash64(*unique_key),
        variants.count(),
        BLOOM_FILTER_BYTES.value(spark),
    )
    candidates = (
        db.records
        if bloom_filter is None
        else bloom_filter.passing(db.records, F.xxhash64(*unique_key))
    )
    attempts = variants.groupBy(*unique_key).agg(
        F.sum("n_equal").alias("n_attempts"), F.max("last").alias("last_attempt")
    )
    matched = skew_join(
        skew_join(candidates, attempts, unique_key, "inner"),
        variants,
        [*unique_key, *_METRIC_COLUMNS],
    )
    n_differing = (F.col("n_attempts") - F.zeroifnull("n_equal")).alias("n_differing")
    return matched.select(
        RECORDS.id, *unique_key, "n_attempts", n_differing, "last_attempt"
    )
