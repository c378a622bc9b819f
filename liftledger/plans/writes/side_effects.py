"""The two side effects of accepted requests, each derived as a separate request with the same log number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.functions.metrics import qualifies_for_increase, next_progression_weight
from liftledger.model.codes import APPLIED
from liftledger.model.operations import (
    AUTO_UPDATE_WEIGHT,
    INSERT_RECORD,
    AUTO_INSERT_SUGGESTION,
    RESOLVE_SUGGESTION,
)
from liftledger.model.tables import LEVELS, PRESCRIPTIONS
from liftledger.operators.joins import skew_join
from liftledger.plans import chains
from liftledger.plans.writes.batch import RequestBatch
from liftledger.plans.writes.requests import ENVELOPE_COLUMNS
from liftledger.sources.scratch import materialize

# The reason stored with every automatically generated suggestion.
AUTOMATIC_REASON = (
    "Sugerencia automática: objetivo de series y repeticiones cumplido con RIR igual o mayor al objetivo. "
    "Incremento aplicado según el nivel del alumno."
)


def applied_weights(batch: RequestBatch) -> DataFrame:
    """Derive requests that copy each applied suggestion's weight to its prescription, without validating it."""
    return (
        batch.accepted(RESOLVE_SUGGESTION)
        .filter(F.col("id_estado_sugerencia") == APPLIED)
        .select(*ENVELOPE_COLUMNS, "id_rutina_ejercicio", "peso_sugerido")
        .withColumn("operacion", F.lit(AUTO_UPDATE_WEIGHT.name))
    )


def proposed_increases(batch: RequestBatch) -> DataFrame:
    """Suggest an increase for each qualifying record, using the weight and level percentage as of that record.

    If the batch can resolve its own suggestions, the weight depends on them and is computed during their resolution.
    """
    records_df = batch.accepted(INSERT_RECORD)
    join_key = PRESCRIPTIONS.id
    progression_df = chains.get_progression_inputs(batch.db, records_df, batch.added)
    client_key_columns = ["clave"] if batch.is_linked else []
    eligible_df = (
        skew_join(
            records_df,
            progression_df,
            join_key,
            "inner",
            batch.hot_keys(join_key, INSERT_RECORD),
        )
        .filter(qualifies_for_increase())
        .select(
            *ENVELOPE_COLUMNS,
            *client_key_columns,
            join_key,
            LEVELS.id,
            "peso_actual",
            "porcentaje_incremento"
        )
        .withColumns(
            {
                "operacion": F.lit(AUTO_INSERT_SUGGESTION.name),
                "motivo": F.lit(AUTOMATIC_REASON),
            }
        )
    )
    eligible_df = batch.as_updated(
        eligible_df,
        INSERT_RECORD,
        LEVELS,
        "porcentaje_incremento_base",
        "porcentaje_incremento",
    )
    if RESOLVE_SUGGESTION not in batch.group_of[AUTO_INSERT_SUGGESTION]:
        eligible_df = batch.as_updated(
            eligible_df, INSERT_RECORD, PRESCRIPTIONS, "peso_sugerido", "peso_actual"
        )
        next_weight = next_progression_weight(
            F.col("peso_actual"), F.col("porcentaje_incremento")
        )
        eligible_df = eligible_df.withColumn("peso_sugerido", next_weight).dropna(
            subset="peso_sugerido"
        )
    return materialize(eligible_df.drop(LEVELS.id))


DERIVED_REQUEST_BUILDERS = {
    AUTO_UPDATE_WEIGHT: applied_weights,
    AUTO_INSERT_SUGGESTION: proposed_increases,
}
