"""Jobs that merge partial updates into a table.

Each request is accepted or rejected atomically. Null arguments leave stored values unchanged, so the last non-null
value wins for each column and no column can be set to null. Each job returns every row of the updated table with its
request counts, ``n_applied`` and ``n_rejected``. See ``run_requests`` for the output that is written.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.model import operations as ops
from liftledger.model.operations import Operation
from liftledger.plans.writes.outcomes import is_accepted
from liftledger.plans.writes.runs import run_requests

_COUNT_COLUMNS = ["n_applied", "n_rejected"]


def patch_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update level descriptions and weight increment percentages."""
    return _patch(spark, data_dir, output_dir, ops.UPDATE_LEVEL)


def patch_exercises(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rename and reclassify exercises. A name can be reused once an earlier request has released it."""
    return _patch(spark, data_dir, output_dir, ops.UPDATE_EXERCISE)


def patch_coaches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update coaches. An email in use by another coach at that point in the log is rejected, so a direct swap fails."""
    return _patch(spark, data_dir, output_dir, ops.UPDATE_COACH)


def patch_routines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rename, close, pause and reactivate routines, enforcing at most one active routine per trainee."""
    return _patch(spark, data_dir, output_dir, ops.UPDATE_ROUTINE)


def change_session_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark sessions complete, partial or cancelled, and replace their comment if one is given."""
    return _patch(spark, data_dir, output_dir, ops.UPDATE_SESSION_STATE)


def change_trainee_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pause, reactivate and soft-delete trainees. Return each trainee's state before and after the run."""
    trainees = _patch(
        spark,
        data_dir,
        output_dir,
        ops.UPDATE_TRAINEE_STATE,
        F.max("stored_state").alias("found"),
    )
    state_before = F.coalesce("found", "id_estado_alumno").alias("state_before")
    return trainees.select(
        "id_alumno", state_before, "id_estado_alumno", *_COUNT_COLUMNS
    )


def set_prescription_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Manually set prescribed weights to any non-negative value. Return each weight before and after the run."""
    prescriptions = _patch(
        spark,
        data_dir,
        output_dir,
        ops.UPDATE_WEIGHT,
        F.max("stored_weight").alias("found"),
    )
    weight_before = F.coalesce("found", "peso_sugerido").alias("weight_before")
    return prescriptions.select(
        "id_rutina_ejercicio", weight_before, "peso_sugerido", *_COUNT_COLUMNS
    )


def _patch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    operation: Operation,
    *aggregates: Column
) -> DataFrame:
    """Run the operation and return the updated table with per-row request counts and any extra ``aggregates``."""
    run = run_requests(spark, data_dir, [operation], output_dir)
    key = operation.table.id
    counts = F.count_if(is_accepted()).alias("n_applied"), F.count_if(
        ~is_accepted()
    ).alias("n_rejected")
    request_stats = run.verdicts(operation).groupBy(key).agg(*counts, *aggregates)
    return (
        run.after[operation.table]
        .join(request_stats, key, "left")
        .fillna(0, _COUNT_COLUMNS)
    )
