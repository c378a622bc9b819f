"""Cluster each table into files of bounded size with non-overlapping id ranges.

An update rewrites the files that contain its rows, locating them by id range. With one huge file, every update rewrites
the whole table. With overlapping ranges, an update to adjacent rows rewrites many files.
"""

from collections.abc import Iterable
from heapq import heappop, heappush

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from liftledger.limits import FILE_BYTES
from liftledger.model.tables import TABLES, Table
from liftledger.operators.joins import union_all
from liftledger.session import run_concurrently
from liftledger.sources.database import Database
from liftledger.sources.files import FileSizes
from liftledger.sources.location import plain_path
from liftledger.sources.scratch import output_location
from liftledger.sources.versions import Revision, commit_once


def cluster_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_overlap: int = 2,
) -> DataFrame:
    """Commit a version with the same rows clustered by id, so that small updates rewrite only a few small files.

    A file is rewritten if it exceeds twice the target size, or if its range includes an id covered by more than
    ``max_overlap`` files. These rows are sorted by id into files of the target size. All other files are reused, and
    only their ids are read. Tables partitioned by month are left unchanged.

    Returns one row per non-empty file in the new version, with its ``first_id``, ``last_id`` and ``n_rows``.
    """
    if max_overlap < 1:
        raise ValueError("an id is spanned by at least its own file")
    db = Database.open(spark, data_dir)
    output = output_location(spark, output_dir)

    def select_files(table: Table) -> FileSizes:
        return find_files_to_recluster(
            _get_file_id_ranges(db, table).collect(),
            2 * FILE_BYTES.value(spark),
            max_overlap,
        )

    def build_revision() -> Revision:
        tables = [table for table in TABLES if table.name not in db.monthly]
        files_to_rewrite = zip(
            tables, run_concurrently(spark, select_files, tables), strict=True
        )
        return Revision(
            {}, merged={table: files for table, files in files_to_rewrite if files}
        )

    commit_once(
        db, output, build_revision, job="cluster_version", max_overlap=max_overlap
    )
    clustered_db = Database.open(spark, output.uri)
    return union_all(_get_file_id_ranges(clustered_db, table) for table in TABLES).drop(
        "file_path", "file_size"
    )


def find_files_to_recluster(
    files: Iterable[Row], max_bytes: int, max_overlap: int
) -> FileSizes:
    """Find the files that exceed ``max_bytes`` or ``max_overlap``, using a sweep line over their id ranges."""
    selected, range_end_heap, candidates = [], [], []
    for file in sorted(files, key=lambda file: file.first_id):
        while range_end_heap and range_end_heap[0] < file.first_id:
            heappop(range_end_heap)
        heappush(range_end_heap, file.last_id)
        candidates = [
            other for other in (*candidates, file) if other.last_id >= file.first_id
        ]
        if len(range_end_heap) > max_overlap:
            selected += candidates
            candidates = []
        elif file.file_size > max_bytes:
            selected.append(file)
    return {plain_path(file.file_path): file.file_size for file in selected}


def _get_file_id_ranges(db: Database, table: Table) -> DataFrame:
    """Return each file's id range and row count. The result has no more rows than Spark's own file listing."""
    paths = db.paths[table.name]
    metadata = (
        F.col("_metadata")
        if paths
        else F.lit(None).cast("struct<file_path string, file_size long>")
    )
    by_file = db.read_parts(table, paths).groupBy(
        F.lit(table.name).alias("table_name"),
        *(metadata[name].alias(name) for name in ("file_path", "file_size"))
    )
    id_bounds = F.min(table.id).alias("first_id"), F.max(table.id).alias("last_id")
    return by_file.agg(*id_bounds, F.count("*").alias("n_rows"))
