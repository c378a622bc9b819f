"""Tests that jobs avoid shuffling unchanged rows and collect keys to the driver in a compact form."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from liftledger import limits
from liftledger.model.operations import (
    DELETE_RECORD,
    ALL_OPERATIONS,
    INSERT_RECORD,
    REQUEST_LOG,
)
from liftledger.model.tables import RECORDS, SESSIONS
from liftledger.operators.ordered import number_series
from liftledger.plans.audits.declared import audit_references
from liftledger.plans.loading.initial import initial_load
from liftledger.plans.loading.intake import load_delimited
from liftledger.plans.reports.publish import publish_reports
from liftledger.plans.stores.archive import archive_departed_trainees
from liftledger.plans.stores.monthly import prepare_training_store
from liftledger.plans.writes import batch
from liftledger.plans.writes.arrivals import read_new_requests
from liftledger.plans.writes.merging import merge_feed, undo_feed
from liftledger.plans.writes.runs import run_requests
from liftledger.sources.database import Database
from liftledger.sources.delimited import write_delimited
from liftledger.sources.location import Location
from liftledger.sources.narrowing import KeyFilter
from liftledger.sources.versions import Changes, Revision, commit_once
from liftledger.streaming.training import TraineeTotals
from tests.support.compare import collect_tuples, assert_same_rows
from tests.support.datasets import (
    write_inbox_file,
    read_tables,
    request_log,
    rows,
    write_tables,
)
from tests.support.events import recording

NUM_RECORDS = 6000
RECORD_ROWS = rows(
    "id_registro id_sesion id_rutina_ejercicio",
    *((key, key // 60, key % 60) for key in range(NUM_RECORDS)),
)
PARENT_TABLES = dict.fromkeys(["nivel_alumno", "coach", "rutina"], [{}]) | {
    "alumno": rows("id_alumno id_estado_alumno email", (1, 1, "a"), (2, 3, "b")),
    "ejercicio": rows("id_ejercicio nombre", *((key, str(key)) for key in range(60))),
    "rutina_ejercicio": rows(
        "id_rutina_ejercicio id_ejercicio", *((key, key) for key in range(60))
    ),
    "sesion_entrenamiento": rows(
        "id_sesion id_alumno fecha",
        *(
            (key, 1 + (key == 50), date(2026, 1, 1) + timedelta(key))
            for key in range(100)
        ),
    ),
}
WORKOUT_FIELDS = {"series": 3, "repeticiones": 10, "peso": 20, "rir": 2}
EXPECTED_CHANGES = [(0, "deleted"), (3000, "updated"), (NUM_RECORDS, "inserted")]


@pytest.fixture(autouse=True)
def as_if_too_large_to_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({limits.FILTERED_TABLE_BYTES.key: "8000", limits.FILE_BYTES.key: "8000"})


@pytest.fixture(scope="module")
def old_dir(tmp_path_factory):
    deletions = request_log(
        *(("delete_registro", {"id_registro": key}) for key in (7, NUM_RECORDS - 7))
    )
    return write_tables(
        tmp_path_factory.mktemp("old"),
        **PARENT_TABLES,
        registro_ejercicio=RECORD_ROWS,
        solicitud=deletions,
    )


@pytest.fixture(scope="module")
def new_dir(tmp_path_factory):
    records = [
        *RECORD_ROWS[1:3000],
        RECORD_ROWS[3000] | {"observaciones": ""},
        *RECORD_ROWS[3001:],
        RECORD_ROWS[0] | {"id_registro": NUM_RECORDS},
    ]
    return write_tables(
        tmp_path_factory.mktemp("new"), **PARENT_TABLES, registro_ejercicio=records
    )


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory):
    """Write tables with three invalid records: an orphan, a duplicate key and a check violation.

    The third record also duplicates a key, but fails its check first and so must not displace the valid row.
    """
    invalid_records = [
        {"id_registro": NUM_RECORDS, "id_sesion": 777},
        RECORD_ROWS[9] | {"id_registro": NUM_RECORDS + 1},
        RECORD_ROWS[5] | {"id_registro": -1, "rir_promedio": 11},
    ]
    return write_tables(
        tmp_path_factory.mktemp("faulty"),
        **PARENT_TABLES,
        registro_ejercicio=RECORD_ROWS + invalid_records,
    )


def read_record_file_metadata(spark, data_dir):
    return [
        pq.read_metadata(Path(file.removeprefix("file:")))
        for file in Database.open(spark, data_dir).files(RECORDS)
    ]


@pytest.mark.parametrize("broadcast_rows", ["1000", "0"])
def test_rewrite_shuffles_only_changed_rows(
    spark, old_dir, tmp_path, output_dir, configure, broadcast_rows
):
    configure({limits.BROADCAST_BATCH_ROWS.key: broadcast_rows})
    patches_df = spark.sql(
        "SELECT explode(array(0L, 5001L)) AS id_registro, 9 AS rir_promedio"
    )
    revision = Revision(
        {
            RECORDS: Changes(
                patches=patches_df,
                removed=spark.range(0, NUM_RECORDS, 100).toDF(RECORDS.id),
            )
        }
    )
    with recording(spark, tmp_path / "events") as events:
        commit_once(
            Database.open(spark, old_dir), Location(spark, output_dir), lambda: revision
        )
    remaining_rows = [
        row for row in read_tables(old_dir)[RECORDS.name] if row[RECORDS.id] % 100
    ]
    expected = [
        row | {"rir_promedio": 9} if row[RECORDS.id] == 5001 else row
        for row in remaining_rows
    ]
    assert_same_rows(Database.open(spark, output_dir).records, expected)
    assert events.shuffled_rows() < NUM_RECORDS / 4
    assert (
        max(
            metadata.num_rows
            for metadata in read_record_file_metadata(spark, output_dir)
        )
        < NUM_RECORDS / 3
    )


def test_large_rewrite_uses_zstd_without_key_filter(
    spark, old_dir, output_dir, configure
):
    configure(
        {limits.BROADCAST_BATCH_ROWS.key: "0", limits.BLOOM_FILTER_BYTES.key: "0"}
    )
    revision = Revision({RECORDS: Changes(removed=spark.range(3).toDF(RECORDS.id))})
    commit_once(
        Database.open(spark, old_dir), Location(spark, output_dir), lambda: revision
    )
    assert_same_rows(
        Database.open(spark, output_dir).records, read_tables(old_dir)[RECORDS.name][3:]
    )
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in read_record_file_metadata(spark, output_dir)
    } == {"ZSTD"}


def test_key_filter_collects_few_bytes_per_key_to_driver(spark, tmp_path):
    n_keys = 300_000
    spark.range(4 * n_keys).selectExpr("xxhash64(id) AS id_sesion").write.parquet(
        f"{tmp_path}/{SESSIONS}.parquet"
    )
    keys_df = spark.range(n_keys).selectExpr("xxhash64(id) AS id_sesion")
    with recording(spark, tmp_path / "events") as events:
        n_passed = (
            KeyFilter(Database.open(spark, str(tmp_path)), keys_df)
            .stored_rows(SESSIONS)
            .count()
        )
    assert n_keys <= n_passed < 1.02 * n_keys
    assert (
        sum(task["Task Metrics"]["Result Size"] for task in events.of_kind("TaskEnd"))
        < 5 * n_keys
    )


def test_key_filter_skips_broadcast_when_keys_exceed_table_size(spark, old_dir):
    keys_df = spark.range(10 * NUM_RECORDS).toDF(RECORDS.id)
    filtered_df = KeyFilter(Database.open(spark, old_dir), keys_df).stored_rows(RECORDS)
    assert (
        "Broadcast" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert filtered_df.count() == NUM_RECORDS


def test_initial_load_shuffles_only_keys_of_valid_rows(spark, faulty_dir, tmp_path):
    with recording(spark, tmp_path / "events") as events:
        summary_df = (
            initial_load(spark, faulty_dir)
            .filter(f"table_name = '{RECORDS}'")
            .drop("table_name")
        )
    assert sorted(collect_tuples(summary_df)) == [
        ("check", 1, -1, -1),
        ("loaded", NUM_RECORDS, 0, NUM_RECORDS - 1),
        ("reference", 1, NUM_RECORDS, NUM_RECORDS),
        ("unique", 1, NUM_RECORDS + 1, NUM_RECORDS + 1),
    ]
    assert events.shuffled_rows() < 2 * NUM_RECORDS


def test_large_log_shuffles_only_ids_of_unique_requests(spark, tmp_path):
    rng = random.Random(1)
    log = request_log(
        *(
            (INSERT_RECORD.name, {"texto": rng.randbytes(100).hex()})
            for _ in range(NUM_RECORDS)
        )
    )
    null_id_request = log[2] | {"id_solicitud": None}
    log += [log[1] | {"texto": "another"}, null_id_request, null_id_request, log[0]]
    data_dir = write_tables(tmp_path / "tables", solicitud=log)
    with recording(spark, tmp_path / "events") as events:
        new_requests = read_new_requests(
            Database.open(spark, data_dir), REQUEST_LOG, ALL_OPERATIONS
        )
    assert_same_rows(new_requests.due, read_tables(data_dir)[REQUEST_LOG.name][:-2])
    shuffle_metrics = (
        task["Task Metrics"]["Shuffle Write Metrics"]
        for task in events.of_kind("TaskEnd")
    )
    assert (
        sum(metrics["Shuffle Bytes Written"] for metrics in shuffle_metrics)
        < 20 * NUM_RECORDS
    )


def test_large_batch_sorts_only_requests_assigned_an_id(
    spark, tmp_path, output_dir, configure, monkeypatch
):
    def spy_number_series(outcomes_df, *args):
        row_counts.append(outcomes_df.count())
        return number_series(outcomes_df, *args)

    log = request_log(
        *(
            (
                INSERT_RECORD.name,
                {"id_sesion": key, "id_rutina_ejercicio": 1} | WORKOUT_FIELDS,
            )
            for key in (5, 777, 5, 4)
        ),
        (DELETE_RECORD.name, {"id_registro": 0}),
    )
    data_dir = write_tables(
        tmp_path / "tables",
        **PARENT_TABLES,
        registro_ejercicio=RECORD_ROWS[:2],
        solicitud=log,
    )
    row_counts = []
    configure({limits.SMALL_GROUP_ROWS.key: "4"})
    monkeypatch.setattr(batch, "number_series", spy_number_series)
    run = run_requests(spark, data_dir, [INSERT_RECORD, DELETE_RECORD], output_dir)
    assert sorted(collect_tuples(run.after.records, "id_registro", "id_sesion")) == [
        (1, 0),
        (2, 5),
        (3, 4),
    ]
    assert sorted(collect_tuples(run.accepted, "id_solicitud", "new_id")) == [
        (1, 2),
        (4, 3),
        (5, None),
    ]
    assert sorted(collect_tuples(run.rejected, "id_solicitud", "outcome")) == [
        (2, "constraint"),
        (3, "duplicate"),
    ]
    assert row_counts == [2]


def test_archiving_shuffles_only_records_of_departed_trainees(
    spark, old_dir, tmp_path, output_dir
):
    with recording(spark, tmp_path / "events") as events:
        archived_df = archive_departed_trainees(spark, old_dir, output_dir).filter(
            f"table_name = '{RECORDS}'"
        )
    assert sorted(collect_tuples(archived_df, "row_id", "archived")) == [
        (key, True) for key in range(3000, 3060)
    ]
    assert Database.open(spark, output_dir).records.count() == NUM_RECORDS - 60
    assert events.shuffled_rows() < NUM_RECORDS / 2


def test_streaming_totals_shuffle_session_aggregates_once(spark, tmp_path):
    records = rows("id_registro id_sesion", *((key, key) for key in range(NUM_RECORDS)))
    data_dir = write_tables(
        tmp_path / "in",
        rutina_ejercicio=[{}],
        sesion_entrenamiento=records,
        registro_ejercicio=records,
    )
    job = TraineeTotals(spark, data_dir)
    for batch_id in range(2):
        write_inbox_file(tmp_path / "inbox", RECORDS, records)
        with recording(spark, tmp_path / f"events{batch_id}") as events:
            totals_df = job.catch_up(job.watch(f"{tmp_path}/inbox"))
    assert collect_tuples(totals_df, "n_records", "n_sessions") == [
        (2 * NUM_RECORDS, NUM_RECORDS)
    ]
    # Allow one shuffle each for the records, their aggregates, the sessions and the previously counted sessions.
    assert events.shuffled_rows() < 4.5 * NUM_RECORDS


def test_store_bucket_size_stays_within_file_size_limit(spark, old_dir, output_dir):
    totals_df = prepare_training_store(spark, old_dir, output_dir)
    assert (
        sum(n_records for (n_records,) in collect_tuples(totals_df, "n_records"))
        == NUM_RECORDS
    )
    n_bytes = sum(map(Database.open(spark, old_dir).stored_bytes, (SESSIONS, RECORDS)))
    assert n_bytes / Database.open(spark, output_dir).monthly[
        RECORDS.name
    ].buckets <= limits.FILE_BYTES.value(spark)


def test_delimited_load_shuffles_only_ids_of_unique_rows(spark, old_dir, tmp_path):
    records_df = Database.open(spark, old_dir).records
    write_delimited(
        records_df.union(records_df.filter("id_registro = 7")), f"{tmp_path}/text"
    )
    with recording(spark, tmp_path / "events") as events:
        loaded_df = load_delimited(spark, f"{tmp_path}/text")
    assert_same_rows(loaded_df, read_tables(old_dir)[RECORDS.name])
    assert events.shuffled_rows() < 1.5 * NUM_RECORDS


def test_reference_audit_shuffles_only_distinct_foreign_keys(
    spark, faulty_dir, tmp_path
):
    with recording(spark, tmp_path / "events") as events:
        assert collect_tuples(audit_references(spark, faulty_dir)) == [
            (RECORDS.name, NUM_RECORDS, "id_sesion", 777)
        ]
    assert events.shuffled_rows() < NUM_RECORDS / 4
