"""Progression rules for bulk changes, which arrive as sets of rows rather than as individual logged requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.defaults import RUN_DATE
from liftledger.functions.metrics import qualifies_for_increase, next_progression_weight
from liftledger.model.codes import APPLIED, APPROVED, PENDING
from liftledger.model.tables import CODE, PRESCRIPTIONS, SUGGESTIONS
from liftledger.operators.joins import hot_keys_in, skew_join
from liftledger.operators.ordered import add_global_row_number
from liftledger.plans import chains
from liftledger.plans.writes.side_effects import AUTOMATIC_REASON
from liftledger.sources.database import Database
from liftledger.sources.narrowing import KeyFilter
from liftledger.sources.scratch import materialize, output_location
from liftledger.sources.versions import Changes, Revision, commit_once

SUGGESTION_VALUE_COLUMNS = ["peso_actual", "peso_sugerido", "porcentaje_incremento"]


def generate_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Generate suggestions from all stored records as a single batch, then append and return them.

    The new suggestions are pending, so rerunning on the output adds none.
    """
    db = Database.open(spark, data_dir)

    def build_revision() -> Revision:
        generated = suggestions_for(db.records, db, run_date)
        return Revision(
            {SUGGESTIONS: Changes(added=generated.select(SUGGESTIONS.columns))},
            {"raised": generated},
        )

    output = output_location(spark, output_dir)
    return (
        commit_once(
            db,
            output,
            build_revision,
            job="generate_suggestions",
            run_date=str(run_date),
        )
        / "raised"
    ).read()


def suggestions_for(records: DataFrame, db: Database, run_date: date) -> DataFrame:
    """Build a suggestion with a new id for each prescription that has a qualifying record and no pending suggestion.

    ``id_registro`` identifies the latest qualifying record.
    """
    key = PRESCRIPTIONS.id
    candidates = add_suggested_weight(chains.get_progression_inputs(db, records))
    pending = KeyFilter(db, records.select(key)).narrow(
        chains.get_pending_suggestions(db), SUGGESTIONS, [key]
    )
    eligible = (
        skew_join(
            records,
            candidates,
            key,
            "inner",
            hot_keys_in(records, records.count(), key, "id_registro"),
        )
        .filter(qualifies_for_increase())
        .groupBy(key, *SUGGESTION_VALUE_COLUMNS)
        .agg(F.max("id_registro").alias("id_registro"))
        .join(pending.select(key).distinct(), key, "left_anti")
    )
    return build_pending_suggestions(
        eligible, db.last_ids([SUGGESTIONS])[SUGGESTIONS.name], run_date, "id_registro"
    )


def add_suggested_weight(progression_inputs: DataFrame) -> DataFrame:
    """Add ``peso_sugerido`` to the output of ``get_progression_inputs``, dropping rows whose weight cannot increase."""
    next_weight = next_progression_weight(
        F.col("peso_actual"), F.col("porcentaje_incremento")
    )
    return progression_inputs.withColumn("peso_sugerido", next_weight).dropna(
        subset=SUGGESTION_VALUE_COLUMNS
    )


def build_pending_suggestions(
    eligible: DataFrame, last_id: int, run_date: date, *extra_columns: str
) -> DataFrame:
    """Build pending suggestions from prescriptions with ``SUGGESTION_VALUE_COLUMNS``, numbered after ``last_id``."""
    return add_global_row_number(eligible, [PRESCRIPTIONS.id], "number").select(
        PRESCRIPTIONS.id,
        (F.col("number") + last_id).alias("id_sugerencia"),
        *extra_columns,
        F.lit(PENDING).cast(CODE).alias("id_estado_sugerencia"),
        F.lit(run_date).alias("fecha_sugerencia"),
        *SUGGESTION_VALUE_COLUMNS,
        F.lit(AUTOMATIC_REASON).alias("motivo"),
    )


def apply_approved_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark all approved suggestions as applied and update the prescription weights in a single commit.

    Returns the result of ``compute_weight_changes``. Rerunning on the output changes nothing.
    """
    db = Database.open(spark, data_dir)

    def build_revision() -> Revision:
        approved = db.suggestions.filter(F.col("id_estado_sugerencia") == APPROVED)
        applied = approved.withColumn("id_estado_sugerencia", F.lit(APPLIED).cast(CODE))
        weight_changes = materialize(
            compute_weight_changes(approved, applied, db.prescriptions)
        )
        changes = {
            SUGGESTIONS: Changes(
                patches=applied.select("id_sugerencia", "id_estado_sugerencia")
            ),
            PRESCRIPTIONS: Changes(
                patches=weight_changes.select("id_rutina_ejercicio", "peso_sugerido")
            ),
        }
        return Revision(changes, {"moves": weight_changes})

    output = output_location(spark, output_dir)
    return (
        commit_once(db, output, build_revision, job="apply_approved_suggestions")
        / "moves"
    ).read()


def compute_weight_changes(
    before: DataFrame, after: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Return the prescription weight changes caused by any bulk update of the suggestions.

    ``before`` and ``after`` are snapshots of the suggestion table, or of just its updated rows. Only suggestions that
    transitioned to applied are counted (``n_moved``). If a prescription has several, the highest id sets the weight.
    """
    is_applied = F.col("id_estado_sugerencia") == APPLIED
    return (
        after.filter(is_applied)
        .join(before.filter(~is_applied), "id_sugerencia", "left_semi")
        .groupBy("id_rutina_ejercicio")
        .agg(
            F.max("id_sugerencia").alias("id_sugerencia"),
            F.count("*").alias("n_moved"),
            F.max_by("peso_sugerido", "id_sugerencia").alias("peso_sugerido"),
        )
        .join(
            prescriptions.withColumnRenamed("peso_sugerido", "weight_before"),
            "id_rutina_ejercicio",
        )
        .select(
            "id_rutina_ejercicio",
            "id_sugerencia",
            "n_moved",
            "weight_before",
            "peso_sugerido",
        )
    )
