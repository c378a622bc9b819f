"""Test that clustering preserves rows, reuses already clustered files and reduces later file rewrites."""

from itertools import pairwise
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from liftledger import limits
from liftledger.model.tables import RECORDS
from liftledger.plans.writes.clustering import cluster_version, find_files_to_recluster
from liftledger.sources.database import Database
from liftledger.sources.location import Location
from liftledger.sources.versions import EDITS_FILE, Changes, Revision, commit_once
from tests.support.compare import collect_tuples
from tests.support.datasets import write_rows, write_tables


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.integers(0, 8), st.integers(1, 12)), max_size=9
    ),
    st.integers(1, 3),
)
def test_find_files_to_recluster_matches_brute_force(file_specs, max_overlap):
    files = [
        Row(
            file_path=f"file:/{index}",
            file_size=size,
            first_id=first,
            last_id=first + width,
        )
        for index, (first, width, size) in enumerate(file_specs)
    ]
    files_per_id = (
        [file for file in files if file.first_id <= key <= file.last_id]
        for key in range(30)
    )
    overlapping_files = {
        file for group in files_per_id if len(group) > max_overlap for file in group
    }
    expected = {
        file.file_path: file.file_size
        for file in files
        if file in overlapping_files or file.file_size > 10
    }
    assert find_files_to_recluster(files, 10, max_overlap) == expected


def test_oversized_and_overlapping_files_are_range_partitioned(
    spark, tmp_path, output_dir, configure
):
    configure({limits.FILE_BYTES.key: "6000"})
    layout = {
        "large": range(1000, 7000),
        "tidy": range(8000, 8050),
        **{key: range(key, 90, 3) for key in range(3)},
    }
    for name, keys in layout.items():
        path = tmp_path / f"{RECORDS}.parquet" / f"{name}.parquet"
        write_rows(path, RECORDS.name, [{"id_registro": key} for key in keys])
    ranges = sorted(
        collect_tuples(
            cluster_version(spark, write_tables(tmp_path), output_dir),
            "first_id",
            "last_id",
        )
    )
    assert len(ranges) > 4 and all(
        last < first for (_, last), (first, _) in pairwise(ranges)
    )

    before = Database.open(spark, str(tmp_path))
    after = Database.open(spark, output_dir)
    assert sorted(collect_tuples(after.records)) == sorted(
        collect_tuples(before.records)
    )
    assert [
        Path(file).name
        for file in set(before.files(RECORDS)) & set(after.files(RECORDS))
    ] == ["tidy.parquet"]
    range_deletion = Revision(
        {RECORDS: Changes(removed=spark.range(3).toDF(RECORDS.id))}
    )
    version = commit_once(
        after, Location(spark, f"{tmp_path}/changed"), lambda: range_deletion
    )
    assert len((version / EDITS_FILE).read_json()[RECORDS.name]["files"]) == 1
