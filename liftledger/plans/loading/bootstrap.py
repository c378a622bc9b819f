"""Bootstrap a new training log database."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftledger.model.codes import CODE_LISTS, CodeList
from liftledger.model.operations import REQUEST_LOG
from liftledger.model.tables import CODE, GOALS, LEVELS, TABLES, TEXT, Table
from liftledger.operators.joins import union_all
from liftledger.session import run_concurrently
from liftledger.sources.database import Database
from liftledger.sources.literals import create_literal_df
from liftledger.sources.location import Location

# Seed data for goals and levels: id, name, increment percentage (levels only) and description.
_SEED_ROWS = {
    GOALS: [
        (1, "Fuerza", "Mejora de fuerza máxima o relativa."),
        (2, "Hipertrofia", "Aumento de masa muscular."),
        (3, "Rendimiento", "Mejora de performance deportiva."),
        (
            4,
            "Recomposición corporal",
            "Mejora simultánea de composición corporal y rendimiento.",
        ),
        (5, "Salud general", "Entrenamiento orientado a bienestar y adherencia."),
    ],
    LEVELS: [
        (
            1,
            "Novato",
            Decimal("7.50"),
            "Puede progresar con incrementos más altos por adaptación inicial.",
        ),
        (2, "Intermedio", Decimal("5.00"), "Progresión moderada."),
        (
            3,
            "Avanzado",
            Decimal("2.50"),
            "Progresión más conservadora por cercanía a límites de rendimiento.",
        ),
    ],
}


def create_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Write the code tables, seed goals and levels, and create all other tables empty. Existing tables are kept.

    Returns the row count of each table.
    """
    output = Location(spark, output_dir)

    def create_table(table: Table) -> None:
        df = create_literal_df(spark, _SEED_ROWS.get(table, []), table.schema)
        (output / f"{table.name}.parquet").write_once(df.coalesce(1))

    write_code_tables(output)
    run_concurrently(spark, create_table, (*TABLES, REQUEST_LOG))
    db = Database.open(spark, output_dir)
    counts = (
        db[table].agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("n_rows")
        )
        for table in TABLES
    )
    return union_all(counts)


def write_code_tables(output: Location) -> None:
    """Write the six state and action code lists as lookup tables, for tools that join to them."""

    def write_code_table(codes: CodeList) -> None:
        schema = StructType().add(codes.column, CODE).add(codes.label_column, TEXT)
        df = create_literal_df(output.spark, codes.labels.items(), schema)
        (output / f"{codes.name}.parquet").write_once(df.coalesce(1))

    run_concurrently(output.spark, write_code_table, CODE_LISTS)
