"""History and projected progression of prescribed weights."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftledger.functions.metrics import next_progression_weight
from liftledger.model.codes import ACTIVE
from liftledger.model.tables import HISTORY, RECORDS
from liftledger.operators.joins import skew_join, salted_join, union_all
from liftledger.plans import chains
from liftledger.sources.database import Database
from liftledger.sources.scratch import materialize


def prescription_weight_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the validity periods of each prescription's weights from the history of applied suggestions.

    ``valid_to`` is exclusive, and null for the current period. Same-day changes resolve to the highest history id.
    """
    periods = _build_weight_periods(Database.open(spark, data_dir))
    return periods.select(
        "id_rutina_ejercicio", "valid_from", "valid_to", "weight_kg", "id_historial"
    )


def load_against_weight_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each record's weight with the weight prescribed as of its session date, rather than the current one.

    The range join is binned by month, so a record joins to at most 31 periods, however long the history of its
    prescription is.
    """
    db = Database.open(spark, data_dir)
    periods = materialize(_build_weight_periods(db))
    history_summary = periods.groupBy("id_rutina_ejercicio").agg(
        F.min("valid_from").alias("first_change"),
        F.max("valid_from").alias("last_change"),
        F.min_by("weight_before", "valid_from").alias("first_weight"),
    )
    prescriptions = chains.get_prescription_targets(db).join(
        history_summary, "id_rutina_ejercicio", "left"
    )
    initial_periods = prescriptions.select(
        "id_rutina_ejercicio",
        F.col("first_change").alias("valid_to"),
        F.coalesce("first_weight", "peso_objetivo").alias("weight_kg"),
    )
    # The first and last periods are open-ended. Bin them by their non-null bound and clamp record dates to match.
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    session_date = F.col("fecha")
    months = F.sequence(
        _month_index(F.coalesce(valid_from, valid_to)),
        _month_index(F.coalesce(valid_to, valid_from)),
    )
    periods_by_month = union_all([initial_periods, periods]).withColumn(
        "month", F.explode(months)
    )
    clamped_date = F.when(
        F.isnotnull("last_change"),
        F.greatest(F.least(session_date, "last_change"), "first_change"),
    )
    records = chains.join_parents(
        db, RECORDS, id_sesion=db.sessions, id_rutina_ejercicio=prescriptions
    )
    records = records.withColumn("month", _month_index(clamped_date))

    hot_keys = chains.hot_keys(db, RECORDS, "id_rutina_ejercicio")
    return (
        salted_join(
            records, periods_by_month, ["id_rutina_ejercicio", "month"], hot_keys
        )
        .filter(
            (valid_from.isNull() | (session_date >= valid_from))
            & (valid_to.isNull() | (session_date < valid_to))
        )
        .select(
            "id_registro",
            "id_rutina_ejercicio",
            session_date,
            "peso_utilizado",
            F.col("weight_kg").alias("weight_then"),
        )
        .withColumn("excess_kg", F.col("peso_utilizado") - F.col("weight_then"))
    )


def progression_steps_to_goal(
    spark: SparkSession, data_dir: str, growth: Decimal = Decimal("1.5")
) -> DataFrame:
    """Count the applied suggestions each prescription of an active routine needs to reach ``growth`` times its weight.

    Each step starts from the rounded weight of the previous step. ``reached`` is false if the progression stops
    early because the next increment would be zero or the weight would go out of range.
    """
    db = Database.open(spark, data_dir)
    join_keys = ["start_kg", "porcentaje_incremento_base"]
    active_prescriptions = (
        chains.get_prescriptions_with_trainee(db)
        .filter((F.col("id_estado_rutina") == ACTIVE) & (F.col("peso_objetivo") > 0))
        .withColumnRenamed("peso_objetivo", "start_kg")
        .join(db.levels, "id_nivel_alumno")
    )
    start_kg, level_percentage = map(F.col, join_keys)
    goal_kg = start_kg * F.lit(growth)
    # Weights and percentages have low cardinality, so simulate each distinct pair only once.
    simulations = (
        active_prescriptions.select(join_keys)
        .distinct()
        .withColumn("end", _simulate_progression(start_kg, level_percentage, goal_kg))
    )
    return skew_join(active_prescriptions, simulations, join_keys, "inner").select(
        "id_rutina_ejercicio",
        "start_kg",
        "end.*",
        (F.col("end.final_kg") >= goal_kg).alias("reached"),
    )


def _simulate_progression(
    start_kg: Column, level_percentage: Column, goal_kg: Column
) -> Column:
    """Increase a weight until it reaches the goal or can't increase. Return a struct of ``n_steps`` and ``final_kg``."""

    def apply_step(acc: Column, _: Column) -> Column:
        next_kg = next_progression_weight(acc.final_kg, level_percentage)
        next_state = F.struct(
            (acc.n_steps + 1).alias("n_steps"), next_kg.alias("final_kg")
        )
        return F.when(
            (acc.final_kg < goal_kg) & next_kg.isNotNull(), next_state
        ).otherwise(acc)

    # No increment is smaller than the first, which gives an upper bound on the number of steps.
    max_steps = F.zeroifnull(
        F.floor(
            (goal_kg - start_kg)
            / (next_progression_weight(start_kg, level_percentage) - start_kg)
        )
        + 1
    )
    initial_state = F.struct(F.lit(0).alias("n_steps"), start_kg.alias("final_kg"))
    return F.aggregate(
        F.array_repeat(F.lit(0), max_steps.cast("int")), initial_state, apply_step
    )


def _build_weight_periods(db: Database) -> DataFrame:
    """Return one row per prescription and change date, with the weight before and after that day's changes."""
    date_window = Window.partitionBy("id_rutina_ejercicio").orderBy("valid_from")
    return (
        chains.join_parents(
            db, HISTORY, id_sugerencia=chains.get_applied_suggestions(db)
        )
        .groupBy("id_rutina_ejercicio", F.col("fecha_resolucion").alias("valid_from"))
        .agg(
            F.min_by("peso_anterior", "id_historial").alias("weight_before"),
            F.max_by("peso_nuevo", "id_historial").alias("weight_kg"),
            F.max("id_historial").alias("id_historial"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(date_window))
    )


def _month_index(date_col: Column) -> Column:
    """Return a sequential index for the date's calendar month, or 0 if the date is null."""
    return F.zeroifnull(F.year(date_col) * 12 + F.month(date_col))
