"""Entity resolution for people with multiple trainee accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.text import key_text
from liftledger.operators.components import (
    connected_components,
    build_edges_by_attribute,
)
from liftledger.operators.joins import skew_join
from liftledger.sources.database import Database


def linked_trainee_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by email, or by full name under the same coach.

    ``group_id`` is the group's smallest trainee id. An unlinked account forms its own group.
    """
    trainees = Database.open(spark, data_dir).trainees
    account_id = F.col("id_alumno")
    email_edges = build_edges_by_attribute(trainees, account_id, key_text("email"))
    name_edges = build_edges_by_attribute(
        trainees,
        account_id,
        F.struct(key_text("nombre"), key_text("apellido"), "id_coach"),
    )
    components = connected_components(email_edges.union(name_edges)).toDF(
        "id_alumno", "group_id"
    )

    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    account_groups = trainees.join(components, "id_alumno", "left").withColumn(
        "group_id", F.coalesce("group_id", "id_alumno")
    )
    return (
        skew_join(account_groups, group_sizes, "group_id")
        .select("id_alumno", "group_id", "group_size")
        .fillna({"group_size": 1})
    )
