"""Cross-table consistency audits for invariants that no declared constraint enforces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.logic import all_true_names, first_true_name
from liftledger.model import codes, rules
from liftledger.model.tables import (
    COACHES,
    HISTORY,
    PRESCRIPTIONS,
    RECORDS,
    ROUTINES,
    SUGGESTIONS,
    TRAINEES,
    Table,
)
from liftledger.operators.joins import skew_join, union_all
from liftledger.operators.quantiles import histogram_quantiles
from liftledger.plans import chains
from liftledger.sources.database import Database
from liftledger.sources.scratch import materialize


def audit_record_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records logged against a prescription in another trainee's routine.

    ``n_foreign`` counts these records per prescription, to distinguish a shared prescription from a one-off error.
    """
    db = Database.open(spark, data_dir)
    prescriptions = chains.get_prescriptions_with_routine(db).withColumnRenamed(
        "id_alumno", "routine_trainee"
    )
    sessions = db.sessions.withColumnRenamed("id_alumno", "session_trainee")
    mismatched = materialize(
        chains.join_parents(
            db, RECORDS, id_sesion=sessions, id_rutina_ejercicio=prescriptions
        )
        .filter(F.col("session_trainee") != F.col("routine_trainee"))
        .select(
            "id_registro",
            "id_sesion",
            "id_rutina_ejercicio",
            "session_trainee",
            "routine_trainee",
        )
    )
    counts = mismatched.groupBy("id_rutina_ejercicio").agg(
        F.count("*").alias("n_foreign")
    )
    hot_keys = chains.hot_keys(db, RECORDS, "id_rutina_ejercicio")
    return skew_join(mismatched, counts, "id_rutina_ejercicio", hot=hot_keys).select(
        *mismatched.columns, "n_foreign"
    )


def audit_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resolved suggestions that have no history entry, and pending suggestions that have one."""
    db = Database.open(spark, data_dir)
    entry_counts = db.history.groupBy("id_sugerencia").agg(
        F.count("*").alias("entries")
    )
    state = F.col("id_estado_sugerencia")
    has_history = F.col("entries").isNotNull()
    problem = first_true_name(
        {
            "resolved_without_history": state.isin(*codes.RESOLVED_STATES)
            & ~has_history,
            "pending_with_history": (state == codes.PENDING) & has_history,
        }
    )
    return (
        db.suggestions.join(entry_counts, "id_sugerencia", "left")
        .select(
            "id_sugerencia",
            "id_rutina_ejercicio",
            state,
            problem.alias("problem"),
            F.zeroifnull("entries").alias("n_entries"),
        )
        .filter(F.col("problem").isNotNull())
    )


def audit_history_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history entries that are inconsistent internally or with their suggestion, one row per ``problem``.

    Resolving a suggestion and writing its history entry are separate requests, with no consistency check between them.
    """
    db = Database.open(spark, data_dir)
    state = F.col("id_estado_sugerencia")
    action = F.col("id_accion_progresion")
    is_rejection = action == codes.FILED_AS_REJECTED
    problems = {
        "filed_before_suggested": F.col("fecha_resolucion") < F.col("fecha_sugerencia"),
        "rejected_but_filed_as_approved": (state == codes.REJECTED)
        & (action == codes.FILED_AS_APPROVED),
        "accepted_but_filed_as_rejected": state.isin(*codes.ACCEPTED_STATES)
        & is_rejection,
        "rejection_changes_weight": is_rejection
        & (F.col("peso_nuevo") != F.col("peso_anterior")),
    }
    return chains.join_parents(db, HISTORY, id_sugerencia=db.suggestions).select(
        "id_historial",
        "id_sugerencia",
        F.explode(all_true_names(problems)).alias("problem"),
    )


def audit_stranded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that are still open under an inactive parent because state changes don't cascade.

    Covers active trainees of inactive coaches, active routines of inactive trainees, and pending suggestions in
    inactive routines.
    """
    db = Database.open(spark, data_dir)

    def get_inactive_parents(parent: Table) -> DataFrame:
        state = F.col(parent.codes.column)
        parent_columns = {
            "parent_table": F.lit(parent.name),
            "parent_id": F.col(parent.id),
            "parent_state": state,
        }
        return (
            db[parent]
            .filter(state != codes.ACTIVE)
            .withColumns(parent_columns)
            .select(parent.id, *parent_columns)
        )

    inactive_prescriptions = chains.join_parents(
        db, PRESCRIPTIONS, id_rutina=get_inactive_parents(ROUTINES)
    )
    children_by_table = {
        TRAINEES: chains.join_parents(
            db, TRAINEES, id_coach=get_inactive_parents(COACHES)
        ),
        ROUTINES: chains.join_parents(
            db, ROUTINES, id_alumno=get_inactive_parents(TRAINEES)
        ),
        SUGGESTIONS: chains.join_parents(
            db, SUGGESTIONS, id_rutina_ejercicio=inactive_prescriptions
        ),
    }
    return union_all(
        df.filter(rules.is_open(table))
        .withColumns({"table_name": F.lit(table.name), "row_id": F.col(table.id)})
        .select("table_name", "row_id", "parent_table", "parent_id", "parent_state")
        for table, df in children_by_table.items()
    )


def audit_weight_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5, min_records: int = 5
) -> DataFrame:
    """Return records whose weight is at least ``factor`` times above or below the trainee's median for the exercise.

    Most are misplaced decimal points, which pass every declared check but distort totals and personal bests.
    Only positive weights are considered, and only in groups with at least ``min_records`` of them.
    """
    group_keys = ["id_alumno", "id_ejercicio"]
    weight = F.col("peso_utilizado")
    median = F.col("median_kg")
    records = chains.logged_work(Database.open(spark, data_dir)).filter(weight > 0)
    percentiles = {"lightest": 0, "median_kg": 50, "heaviest": 100}
    # Few groups contain an outlier, so the second pass over the records joins only a small table.
    outlier_groups = histogram_quantiles(
        records, group_keys, "peso_utilizado", percentiles, count="n_records"
    ).filter(
        (F.col("n_records") >= min_records)
        & (
            (F.col("heaviest") >= median * factor)
            | (F.col("lightest") * factor <= median)
        )
    )
    return (
        skew_join(records, outlier_groups, group_keys, "inner")
        .filter((weight >= median * factor) | (weight * factor <= median))
        .select("id_registro", *group_keys, "fecha", weight, median)
    )


def audit_weight_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prescriptions whose weight differs from that of their latest applied suggestion."""
    db = Database.open(spark, data_dir)
    applied_suggestion = F.struct(
        "fecha_sugerencia",
        "id_sugerencia",
        F.col("peso_sugerido").alias("applied_weight"),
    )
    return (
        chains.get_applied_suggestions(db)
        .groupBy("id_rutina_ejercicio")
        .agg(F.max(applied_suggestion).alias("latest"))
        .join(
            db.prescriptions.withColumnRenamed("peso_sugerido", "current_weight"),
            "id_rutina_ejercicio",
        )
        .select(
            "id_rutina_ejercicio",
            "latest.id_sugerencia",
            "latest.applied_weight",
            "current_weight",
        )
        .withColumn("drift_kg", F.col("current_weight") - F.col("applied_weight"))
        .filter(F.col("drift_kg") != 0)
    )
