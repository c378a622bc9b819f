"""Jobs that run the progression cycle from the request log.

A logged exercise triggers a suggestion, the coach resolves it, an applied suggestion updates the prescribed weight,
and a separate request inserts the history entry. See ``run_requests`` for the outputs that the jobs write.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.model import operations as ops
from liftledger.operators.joins import skew_join, union_all
from liftledger.plans import chains
from liftledger.plans.writes.requests import LOG_NUMBER
from liftledger.plans.writes.runs import run_requests

CYCLE_OPERATIONS = (
    ops.INSERT_RECORD,
    ops.AUTO_INSERT_SUGGESTION,
    ops.RESOLVE_SUGGESTION,
    ops.AUTO_UPDATE_WEIGHT,
    ops.UPDATE_WEIGHT,
    ops.INSERT_HISTORY,
)


def record_intake_with_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert exercise records and create the suggestions that they qualify for.

    Returns the new suggestions, each with its triggering request: the first to qualify for that prescription.
    """
    run = run_requests(
        spark, data_dir, [ops.INSERT_RECORD, ops.AUTO_INSERT_SUGGESTION], output_dir
    )
    return run.applied(ops.AUTO_INSERT_SUGGESTION).select(
        "id_rutina_ejercicio",
        LOG_NUMBER,
        F.to_date("recibida_en").alias("fecha_sugerencia"),
        "peso_actual",
        "peso_sugerido",
        "porcentaje_incremento",
    )


def resolve_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record coaches' decisions on pending suggestions, at most one per suggestion, without updating any weight.

    Returns each request's outcome, with the suggestion's state just before and just after it.
    """
    run = run_requests(spark, data_dir, [ops.RESOLVE_SUGGESTION], output_dir)
    decisions = run.accepted.select(
        "id_sugerencia", F.col(LOG_NUMBER).alias("decided_by"), "estado"
    )
    stored_state = F.col("stored_state")
    resolved_state = F.col("estado")
    return skew_join(
        run.verdicts(ops.RESOLVE_SUGGESTION), decisions, "id_sugerencia"
    ).select(
        LOG_NUMBER,
        "id_sugerencia",
        "outcome",
        F.when(F.col(LOG_NUMBER) > F.col("decided_by"), resolved_state)
        .otherwise(stored_state)
        .alias("state_before"),
        F.when(F.col(LOG_NUMBER) >= F.col("decided_by"), resolved_state)
        .otherwise(stored_state)
        .alias("state_after"),
    )


def apply_progressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve pending suggestions and copy the weight of each applied one to its prescription.

    Returns every prescription's weight before and after, with the last suggestion applied to it, if any.
    """
    run = run_requests(
        spark, data_dir, [ops.RESOLVE_SUGGESTION, ops.AUTO_UPDATE_WEIGHT], output_dir
    )
    latest_updates = (
        run.applied(ops.AUTO_UPDATE_WEIGHT)
        .groupBy("id_rutina_ejercicio")
        .agg(F.max(LOG_NUMBER).alias(LOG_NUMBER), F.max("stored_weight").alias("found"))
        .join(run.applied(ops.RESOLVE_SUGGESTION), LOG_NUMBER)
    )
    weights = run.after.prescriptions.join(
        latest_updates, "id_rutina_ejercicio", "left"
    )
    weight_before = F.coalesce("found", "peso_sugerido").alias("weight_before")
    return weights.select(
        "id_rutina_ejercicio", weight_before, "peso_sugerido", "id_sugerencia"
    )


def progression_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Run the full cycle, including manual weight changes, with each request seeing the effects of earlier ones.

    Returns, for every prescription, its final weight, the counts of inserted records, inserted history entries and
    suggestions still pending, and the weight proposed by its new suggestion, if any.
    """
    run = run_requests(spark, data_dir, CYCLE_OPERATIONS, output_dir, log_path)
    join_key = "id_rutina_ejercicio"
    indicator = F.lit(1)
    new_history = run.applied(ops.INSERT_HISTORY).join(
        run.before.suggestions, "id_sugerencia"
    )
    events = union_all(
        [
            run.applied(ops.INSERT_RECORD).select(
                join_key, indicator.alias("records_added")
            ),
            new_history.select(join_key, indicator.alias("history_added")),
            chains.get_pending_suggestions(run.after).select(
                join_key, indicator.alias("n_pending")
            ),
            run.applied(ops.AUTO_INSERT_SUGGESTION).select(
                join_key, F.col("peso_sugerido").alias("proposed_weight")
            ),
        ]
    )
    count_columns = ["records_added", "history_added", "n_pending"]
    totals = events.groupBy(join_key).agg(
        *(F.count(name).alias(name) for name in count_columns),
        F.max("proposed_weight").alias("proposed_weight")
    )
    return (
        run.after.prescriptions.select(join_key, "peso_sugerido")
        .join(totals, join_key, "left")
        .fillna(0, count_columns)
    )
