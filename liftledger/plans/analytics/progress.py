"""Progress metrics: personal bests, strength trends and stalled prescriptions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftledger.functions.metrics import is_completed
from liftledger.model.codes import ACTIVE
from liftledger.model.tables import RECORDS
from liftledger.operators.joins import skew_join
from liftledger.plans import chains
from liftledger.sources.database import Database
from liftledger.sources.scratch import materialize

_EPSILON = 1e-9


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day on which a trainee set a new maximum weight in an exercise. The first day always counts."""
    is_valid_lift = (F.least("series_realizadas", "repeticiones_realizadas") > 0) & (
        F.col("peso_utilizado") > 0
    )
    date_window = Window.partitionBy("id_alumno", "id_ejercicio").orderBy("fecha")
    return (
        chains.logged_work(Database.open(spark, data_dir))
        .filter(is_valid_lift)
        .groupBy("id_alumno", "id_ejercicio", "fecha")
        .agg(F.max("peso_utilizado").alias("weight_kg"))
        .withColumn(
            "previous_kg",
            F.max("weight_kg").over(
                date_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(F.col("weight_kg") > F.zeroifnull("previous_kg"))
    )


def strength_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line of weight over time for each trainee and exercise with at least three training days.

    The fit uses one aggregation of exact sums, so there is no catastrophic cancellation and a constant weight has a
    slope of exactly 0.
    """
    day = F.unix_date("fecha").cast("bigint")
    weight = F.col("peso_utilizado")
    weight_hundredths = (weight * 100).cast("bigint")
    terms = {
        "x": day,
        "y": weight_hundredths,
        "xx": day * day,
        "xy": day * weight_hundredths,
    }
    regression_sums = (
        chains.logged_work(Database.open(spark, data_dir))
        .filter(weight > 0)
        .groupBy("id_alumno", "id_ejercicio")
        .agg(
            F.count("*").alias("n_records"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
            *(
                F.sum(term.cast("decimal(18,0)")).alias(name)
                for name, term in terms.items()
            ),
        )
    )
    n, first_day, last_day, sum_x, sum_y, sum_xx, sum_xy = map(
        F.col, ["n_records", "first", "last", *terms]
    )
    # The sum of (day - first_day) * (last_day - day) is positive if and only if a third day lies between the two.
    has_third_day = (first_day + last_day) * sum_x - sum_xx > n.cast(
        "decimal(20,0)"
    ) * (first_day * last_day)
    slope = (n * sum_xy - sum_x * sum_y).cast("double") / (
        n * sum_xx - sum_x * sum_x
    ).cast("double")
    fitted = (sum_y.cast("double") + slope * (n * last_day - sum_x).cast("double")) / n
    return regression_sums.filter(has_third_day).select(
        "id_alumno",
        "id_ejercicio",
        "n_records",
        F.date_from_unix_date(last_day).alias("last_date"),
        _zero_if_negligible(slope * 7 / 100).alias("kg_per_week"),
        _zero_if_negligible(fitted / 100).alias("fitted_kg"),
    )


def stalled_prescriptions(
    spark: SparkSession, data_dir: str, min_misses: int = 3
) -> DataFrame:
    """Return prescriptions of active routines whose latest ``min_misses`` or more records all missed the targets."""
    db = Database.open(spark, data_dir)
    active_prescriptions = chains.get_prescriptions_with_routine(db).filter(
        F.col("id_estado_rutina") == ACTIVE
    )
    session_dates = db.sessions.select("id_sesion", "fecha")
    attempts = materialize(
        chains.join_parents(
            db,
            RECORDS,
            id_rutina_ejercicio=active_prescriptions,
            id_sesion=session_dates,
        ).select(
            "id_rutina_ejercicio",
            "id_alumno",
            "fecha",
            "id_registro",
            is_completed().alias("hit"),
        )
    )
    sort_key = F.struct("fecha", "id_registro")
    last_completions = (
        attempts.filter("hit")
        .groupBy("id_rutina_ejercicio")
        .agg(F.max(sort_key).alias("last_hit"))
    )
    hot_keys = chains.hot_keys(db, RECORDS, "id_rutina_ejercicio")
    return (
        skew_join(
            attempts.filter(~F.col("hit")),
            last_completions,
            "id_rutina_ejercicio",
            hot=hot_keys,
        )
        .filter(F.col("last_hit").isNull() | (sort_key > F.col("last_hit")))
        .groupBy("id_rutina_ejercicio", "id_alumno")
        .agg(
            F.count("*").alias("n_misses"),
            F.min("fecha").alias("since_date"),
            F.max("fecha").alias("last_date"),
        )
        .filter(F.col("n_misses") >= min_misses)
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
