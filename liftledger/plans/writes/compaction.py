"""Compact the small files produced by appends and daily updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftledger.session import run_concurrently
from liftledger.sources.database import VERSIONED_TABLES, Database
from liftledger.sources.files import list_small_files
from liftledger.sources.literals import create_literal_df
from liftledger.sources.scratch import output_location
from liftledger.sources.versions import EDITS_FILE, Revision, commit_once


def compact_version(
    spark: SparkSession, data_dir: str | Database, output_dir: str | None = None
) -> DataFrame:
    """Commit a version with the same rows, in which each table's small files are merged and sorted by id.

    Large files are reused, not copied. Processed request ids and client keys are also compacted, and log progress is
    preserved so that a run on the output never reapplies a request. Tables partitioned by month are left unchanged.
    Returns the number of files merged and the file counts before and after, for each table with multiple small files.
    """
    db = Database.open(spark, data_dir)
    output = output_location(spark, output_dir)

    def build_revision() -> Revision:
        tables = [
            table
            for table in VERSIONED_TABLES
            if table.name not in db.monthly and len(db.files(table)) > 1
        ]
        small_files = zip(
            tables,
            run_concurrently(spark, lambda table: list_small_files(db, table), tables),
            strict=True,
        )
        return Revision(
            {}, merged={table: files for table, files in small_files if len(files) > 1}
        )

    edits = (
        commit_once(db, output, build_revision, job="compact_version") / EDITS_FILE
    ).read_json()
    compacted_db = Database.open(spark, output.uri)
    file_counts = [
        (
            table.name,
            len(edits[table.name]["files"]),
            len(db.files(table)),
            len(compacted_db.files(table)),
        )
        for table in VERSIONED_TABLES
        if table.name in edits
    ]
    return create_literal_df(
        spark,
        file_counts,
        StructType.fromDDL("table_name string, merged int, before int, after int"),
    )
