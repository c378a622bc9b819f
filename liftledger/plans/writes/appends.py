"""Jobs that append validated rows to a table.

Each returns one row per request, with its ``outcome`` ('ok' or the first rejection reason) and ``new_id``. New ids
continue from the table's maximum id without gaps, in log order. See ``run_requests`` for the outputs written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.model import operations as ops
from liftledger.model.operations import Operation
from liftledger.plans.writes.outcomes import is_accepted
from liftledger.plans.writes.requests import LOG_NUMBER, VERDICT_COLUMNS, inserted_value
from liftledger.plans.writes.runs import run_requests


def append_catalog_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert goals, levels and exercises whose name is not already in their catalog."""
    run = run_requests(
        spark,
        data_dir,
        [ops.INSERT_GOAL, ops.INSERT_LEVEL, ops.INSERT_EXERCISE],
        output_dir,
    )
    return run.accepted.unionByName(run.rejected).select(
        LOG_NUMBER, "operacion", *VERDICT_COLUMNS
    )


def append_coaches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert coaches whose email is unique among coaches. New coaches are always active."""
    return _run_insert(spark, data_dir, output_dir, ops.INSERT_COACH, "id_estado_coach")


def append_trainees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert trainees with a unique email and an active coach. The sign-up date defaults to the request date."""
    return _run_insert(spark, data_dir, output_dir, ops.INSERT_TRAINEE, "fecha_alta")


def append_routines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert routines for active trainees who have no active routine."""
    return _run_insert(spark, data_dir, output_dir, ops.INSERT_ROUTINE)


def append_prescriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert prescriptions into active routines. Exercises must be unique per routine and targets must be in range."""
    return _run_insert(spark, data_dir, output_dir, ops.INSERT_PRESCRIPTION)


def append_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert sessions for active trainees, one per trainee and day. Each request succeeds or fails individually."""
    return _run_insert(
        spark, data_dir, output_dir, ops.INSERT_SESSION, "id_estado_sesion"
    )


def append_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert exercise records, one per session and prescription, without generating suggestions."""
    return _run_insert(spark, data_dir, output_dir, ops.INSERT_RECORD)


def append_manual_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert coaches' manual weight suggestions for prescriptions with no pending suggestion."""
    return _run_insert(
        spark, data_dir, output_dir, ops.INSERT_SUGGESTION, "fecha_sugerencia"
    )


def append_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert history entries for suggestions that have none, regardless of their status."""
    return _run_insert(
        spark, data_dir, output_dir, ops.INSERT_HISTORY, "fecha_resolucion"
    )


def _run_insert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    operation: Operation,
    *defaulted_columns: str
) -> DataFrame:
    """Run one insert operation and return its verdicts, with the values stored in ``defaulted_columns``."""
    stored_values = (
        F.when(is_accepted(), inserted_value(operation, column)).alias(column.name)
        for column in operation.table.fields
        if column.name in defaulted_columns
    )
    verdicts = run_requests(spark, data_dir, [operation], output_dir).verdicts(
        operation
    )
    return verdicts.select(LOG_NUMBER, *VERDICT_COLUMNS, *stored_values)
