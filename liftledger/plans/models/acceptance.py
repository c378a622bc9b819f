"""Predict which suggestions coaches will accept."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.defaults import HOLDOUT_START
from liftledger.model.codes import ACCEPTED_STATES, RESOLVED_STATES
from liftledger.model.tables import SUGGESTIONS
from liftledger.operators.joins import HotKeys, hot_keys_in, skew_join
from liftledger.operators.learning import fit_probability
from liftledger.plans import chains
from liftledger.sources.database import Database
from liftledger.sources.scratch import materialize

# Categorical columns encoded as their historical log odds of acceptance.
_TARGET_ENCODED_COLUMNS = ("id_coach", "id_nivel_alumno", "tipo_ejercicio")
# Pseudocount added to each class, which shrinks rare categories toward even odds.
_SMOOTHING_WEIGHT = 5


def suggestion_acceptance_model(
    spark: SparkSession, data_dir: str, split_date: date = HOLDOUT_START
) -> DataFrame:
    """Predict ``p_accept``, the probability that a suggestion dated on or after ``split_date`` is approved or applied.

    Fits a logistic regression on earlier resolved suggestions. Features are the size of the increase and target
    encodings of the coach, trainee level and exercise type. ``accepted`` is the actual outcome, if known.
    """
    db = Database.open(spark, data_dir)
    state = F.col("id_estado_sugerencia")
    increase = F.least(F.greatest("porcentaje_incremento", F.lit(0)), F.lit(100)).cast(
        "double"
    )
    suggestions = materialize(
        chains.join_parents(
            db,
            SUGGESTIONS,
            id_rutina_ejercicio=chains.get_prescriptions_with_trainee(db),
        )
        .join(chains.get_exercises_with_names(db), "id_ejercicio", "left")
        # Wrap the join key in a struct to make it null-safe, so unknown exercises are encoded as their own category.
        .withColumn("tipo_ejercicio", F.struct("tipo_ejercicio"))
        .select(
            "id_sugerencia",
            *_TARGET_ENCODED_COLUMNS,
            (F.col("fecha_sugerencia") < split_date).alias("is_past"),
            F.when(state.isin(*RESOLVED_STATES), state.isin(*ACCEPTED_STATES)).alias(
                "accepted"
            ),
            increase.alias("increase"),
            F.log1p(increase).alias("log_increase"),
        )
    )
    is_training_row = F.col("is_past") & F.isnotnull("accepted")
    encoded = suggestions
    hot_keys = hot_keys_in(
        suggestions, suggestions.count(), "id_coach", spread_by="id_sugerencia"
    )
    for column in _TARGET_ENCODED_COLUMNS:
        encoded = _add_target_encoding(
            encoded, suggestions.filter(is_training_row), column, hot_keys
        )

    feature_columns = [
        "increase",
        "log_increase",
        *(f"odds_{column}" for column in _TARGET_ENCODED_COLUMNS),
    ]
    training_rows = materialize(
        encoded.filter(is_training_row).select(*feature_columns, "accepted")
    )
    p_accept = fit_probability(training_rows, feature_columns, "accepted")
    return encoded.filter(~F.col("is_past")).select(
        "id_sugerencia", "accepted", p_accept.alias("p_accept")
    )


def _add_target_encoding(
    suggestions: DataFrame, training_rows: DataFrame, column: str, hot: HotKeys
) -> DataFrame:
    """Add a leave-one-out target encoding of ``column``: the smoothed log odds of acceptance in the training rows."""
    outcomes = {"yes": F.col("accepted"), "no": ~F.col("accepted")}
    counts = training_rows.groupBy(column).agg(
        *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
    )
    n_accepted, n_rejected = (
        F.zeroifnull(name)
        - F.when(F.col("is_past") & condition, 1).otherwise(0)
        + _SMOOTHING_WEIGHT
        for name, condition in outcomes.items()
    )
    with_counts = skew_join(
        suggestions, counts, column, hot=hot if hot.column == column else None
    )
    return with_counts.withColumn(
        f"odds_{column}", F.log(n_accepted / n_rejected)
    ).drop(*outcomes)
