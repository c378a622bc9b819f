"""Jobs that delete incorrectly logged records. See ``run_requests`` for the outputs they write."""

from pyspark.sql import DataFrame, SparkSession

from liftledger.model.operations import DELETE_RECORD, INSERT_RECORD
from liftledger.operators.joins import union_all
from liftledger.plans.writes.requests import LOG_NUMBER
from liftledger.plans.writes.runs import run_requests


def delete_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete records by id. Returns each request's outcome, and the deleted record's session and prescription."""
    run = run_requests(spark, data_dir, [DELETE_RECORD], output_dir)
    request_columns = [LOG_NUMBER, "id_registro", "outcome"]
    return union_all(
        [
            run.accepted.select(*request_columns, "id_sesion", "id_rutina_ejercicio"),
            run.rejected.select(request_columns),
        ]
    )


def correct_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge deletions and reinserts, the only way to correct a record, and return the updated record table.

    A reinsert succeeds once every stored record for its session and prescription has been deleted.
    """
    return run_requests(
        spark, data_dir, [DELETE_RECORD, INSERT_RECORD], output_dir
    ).after.records
