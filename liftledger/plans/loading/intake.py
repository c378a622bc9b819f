"""Idempotent ingestion jobs: each run appends only the rows that are not yet in the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.logic import first_true_name
from liftledger.model import rules
from liftledger.model.operations import OPERATIONS, REQUEST_LOG
from liftledger.model.tables import RECORDS, Table
from liftledger.operators.joins import skew_join, union_all
from liftledger.operators.sieves import prefiltered_semi_join, prefiltered_anti_join
from liftledger.session import run_concurrently
from liftledger.sources.database import Database
from liftledger.sources.delimited import read_delimited
from liftledger.sources.growing import AppendOnlyTable
from liftledger.sources.scratch import materialize, output_location, scratch_scope


def load_delimited(
    spark: SparkSession,
    text_dir: str,
    output_dir: str | None = None,
    table: Table = RECORDS,
) -> DataFrame:
    """Bulk-load rows with preassigned ids from delimited text files and return the target table.

    Lines that fail parsing or row-level validation are written to ``quarantine`` with their source file and a
    ``reason``. Duplicate ids are also quarantined: as 'conflict' if the values differ, or as 'repeated' if an
    identical row is loaded from the same batch. Among lines sharing an id, the first by file name and line text is
    loaded. A row is skipped only if a previous run loaded an identical one. Foreign keys and other unique keys are
    checked by the audits, not here.
    """
    output = output_location(spark, output_dir)
    target = AppendOnlyTable(output / f"{table.name}.parquet", (table.id,))
    reason = first_true_name(
        {"unparsable": ~F.col("parsed"), **rules.value_violations(table)}
    )
    with scratch_scope(spark):
        lines = read_delimited(spark, text_dir, table)
        lines = materialize(
            lines.withColumns(
                {"reason": reason, "place": F.monotonically_increasing_id()}
            )
        )
        valid_lines = lines.filter(F.isnull("reason")).drop("reason")
        id_conflicts = materialize(
            _find_id_conflicts(valid_lines, target.read(table.schema), table)
        )
        rejected_lines = (
            union_all([lines, id_conflicts]).select("file", "line", "reason").dropna()
        )
        # Write the quarantine first: after the load, a rerun would treat in-batch duplicates as already loaded.
        AppendOnlyTable(output / "quarantine", ("file", "line")).add_new(rejected_lines)
        target.add(
            prefiltered_anti_join(valid_lines, id_conflicts.select("place")).select(
                table.columns
            )
        )
    return target.read(table.schema)


def screen_request_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, deduplicate and ingest the raw request log.

    Valid requests are written to ``requests``, partitioned by operation, and invalid ones to ``quarantine``.
    Returns every request ingested so far with its number of ``deliveries`` and its ``status``: 'ok',
    'unknown_operation' or 'missing_argument', in which case ``missing`` lists the required arguments that are null.
    """
    db = Database.open(spark, data_dir)
    db.verify_schema(REQUEST_LOG)
    output = output_location(spark, output_dir)
    request_log = _add_status(db.request_log)
    requests = request_log.groupBy(request_log.columns).agg(
        F.count("*").alias("deliveries")
    )

    is_valid = F.col("status") == "ok"
    rows_by_target = {
        AppendOnlyTable(
            output / "requests", (REQUEST_LOG.id,), folder_per="operacion"
        ): requests.filter(is_valid),
        AppendOnlyTable(output / "quarantine", (REQUEST_LOG.id,)): requests.filter(
            ~is_valid
        ),
    }
    run_concurrently(
        spark, lambda target: target.add_new(rows_by_target[target]), rows_by_target
    )
    ingested = union_all(target.read(requests.schema) for target in rows_by_target)
    return ingested.select(
        REQUEST_LOG.id, "operacion", "deliveries", "status", "missing"
    )


def _find_id_conflicts(
    lines: DataFrame, existing_rows: DataFrame, table: Table
) -> DataFrame:
    """Return lines whose id is used by an existing row or an earlier line. ``reason`` is null for skipped lines."""
    values = F.struct(*table.columns)
    sort_key = F.struct("file", "line", "place")
    # Existing rows have a null file, so they sort first.
    all_rows = union_all([existing_rows, lines])
    duplicate_ids = (
        all_rows.groupBy(table.id).count().filter(F.col("count") > 1).select(table.id)
    )
    candidates = materialize(
        prefiltered_semi_join(all_rows, materialize(duplicate_ids))
    )
    first_per_id = candidates.groupBy(table.id).agg(
        F.min(F.struct(sort_key.alias("rank"), values.alias("values"))).alias("first")
    )
    duplicates = skew_join(candidates, first_per_id, table.id).filter(
        sort_key != F.col("first.rank")
    )
    reason = first_true_name(
        {
            "conflict": values != F.col("first.values"),
            "repeated": F.isnotnull("first.rank.file"),
        }
    )
    return duplicates.select("file", "line", "place", reason.alias("reason"))


def _add_status(request_log: DataFrame) -> DataFrame:
    # Empty string if no required argument is missing; null for an unknown operation.
    missing_args = F.coalesce(
        *(
            F.when(
                F.col("operacion") == operation.name,
                F.concat_ws(
                    ",",
                    *(
                        F.when(F.isnull(argument), argument)
                        for argument in operation.required
                    ),
                ),
            )
            for operation in OPERATIONS
        )
    )
    status = first_true_name(
        {
            "unknown_operation": F.isnull("missing"),
            "missing_argument": F.col("missing") != "",
        },
        "ok",
    )
    return request_log.withColumn("missing", missing_args).withColumns(
        {"status": status, "missing": F.nullif("missing", F.lit(""))}
    )
