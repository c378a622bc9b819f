"""File-level helpers for copy-on-write, so that a new version can reuse most of the previous version's files."""

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame

from liftledger.limits import FILE_BYTES, FILE_ROWS
from liftledger.model.tables import Table
from liftledger.sources.database import Database

FileSizes = Mapping[str, int]


def list_small_files(db: Database, table: Table) -> FileSizes:
    """Return the sizes of the table's files under half the target size. Lists directories without opening files."""
    if not (paths := db.paths[table.name]):
        return {}
    files_df = db.spark.read.format("binaryFile").load(paths).select("path", "length")
    return dict(
        files_df.filter(files_df["length"] < FILE_BYTES.value(db.spark) // 2).collect()
    )


def list_parts_excluding(
    db: Database, table: Table, excluded_files: Collection[str]
) -> list[str]:
    """List the table's paths without ``excluded_files``. Only affected directories are expanded into their files."""
    if not excluded_files:
        return list(db.paths[table.name])
    paths = set(db.paths[table.name])
    root_by_file = {
        file: next(filter(paths.__contains__, _iter_path_and_parents(file)), file)
        for file in db.files(table)
    }
    affected_roots = {root_by_file[file] for file in excluded_files}
    remaining_paths = (
        file if root in affected_roots else root
        for file, root in root_by_file.items()
        if file not in excluded_files
    )
    return list(dict.fromkeys(remaining_paths))


def repartition_to_file_size(rows: DataFrame, key: str, n_bytes: int) -> DataFrame:
    """Repartition rows with an on-disk size of ``n_bytes`` into one partition per output file.

    Range partitioning on the key means that a later change to neighbouring rows still touches few files.
    """
    n_files = -(-n_bytes // FILE_BYTES.value(rows.sparkSession))
    return (
        rows.repartitionByRange(n_files, key) if n_files > 1 else rows.coalesce(1)
    ).sortWithinPartitions(key)


def estimate_rows_per_file(rows: DataFrame, n_bytes: int) -> int:
    """Estimate how many rows fit in one file, given their total on-disk size ``n_bytes``."""
    spark = rows.sparkSession
    return min(
        rows.count() * FILE_BYTES.value(spark) // n_bytes + 1, FILE_ROWS.value(spark)
    )


def _iter_path_and_parents(path: str) -> Iterator[str]:
    while path:
        yield path
        path = path.rpartition("/")[0]
