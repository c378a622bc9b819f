"""Test that commits rewrite only changed files, compaction merges small files, and exports are self-contained."""

from datetime import date, datetime
from pathlib import Path

import pytest

from liftledger import limits
from liftledger.model import operations as ops
from liftledger.model.operations import CLIENT_KEYS, PROCESSED_IDS
from liftledger.model.tables import COACHES, RECORDS, SESSIONS
from liftledger.plans.writes.appends import append_coaches
from liftledger.plans.writes.compaction import compact_version
from liftledger.plans.writes.corrections import delete_records
from liftledger.plans.writes.daily import (
    DAILY_OPERATIONS,
    commit_daily_versions,
    table_as_of,
)
from liftledger.plans.writes.runs import run_requests
from liftledger.sources.database import Database, LogProgress
from liftledger.sources.literals import create_literal_df
from liftledger.sources.location import Location
from liftledger.sources.versions import Changes, Revision, commit_once
from tests.support.compare import collect_tuples, assert_same_rows
from tests.support.datasets import (
    compute_checksum,
    get_file_mtimes,
    read_tables,
    request_log,
    write_split_table,
    write_tables,
)
from tests.support.serial import SerialRun

# Synthetic coach data.
INSERT_COACH_REQUEST = "insert_coach", {"nombre": "a", "apellido": "b", "email": "c"}


def test_noop_update_skips_rewrite_and_files_respect_row_limit(
    spark, tmp_path, configure
):
    configure({limits.FILE_ROWS.key: "4", limits.FILTERED_TABLE_BYTES.key: "0"})
    write_split_table(
        tmp_path, SESSIONS.name, [{"id_sesion": key} for key in range(30)], 3
    )
    states = [(5, 2), (5, 1), (15, 3)]
    updates = [
        ("update_estado_sesion", {"id_sesion": key, "estado": state})
        for key, state in states
    ]
    run = run_requests(
        spark,
        write_tables(tmp_path, solicitud=request_log(*updates)),
        [ops.UPDATE_SESSION_STATE],
    )

    old_files = set(run.before.files(SESSIONS))
    new_files = set(run.after.files(SESSIONS))
    assert (
        [Path(file).name for file in old_files - new_files],
        len(new_files - old_files),
    ) == (["1.parquet"], 3)
    states = sorted(collect_tuples(run.after.sessions, "id_sesion", "id_estado_sesion"))
    assert states == [(key, 3 if key == 15 else 1) for key in range(30)]


def test_compaction_merges_small_files_and_reuses_large_file(
    spark, tmp_path, output_dir, configure
):
    configure({limits.FILE_BYTES.key: "100000"})
    existing_coaches = [
        {"id_coach": -key, "email": str(key**7)} for key in range(1, 4000)
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        coach=existing_coaches,
        solicitud=request_log(*[INSERT_COACH_REQUEST] * 31),
    )
    for request_id in range(1, 31):
        coach = request_id, "a", "b", str(request_id), None, 1
        row_by_table = {
            COACHES: coach,
            PROCESSED_IDS: [request_id],
            CLIENT_KEYS: (7, "x", request_id, 1),
        }
        changes = {
            table: Changes(added=create_literal_df(spark, [values], table.schema))
            for table, values in row_by_table.items()
        }
        revision = Revision(changes, progress=LogProgress({"insert_coach": request_id}))
        db = Database.open(spark, data_dir)
        data_dir = str(tmp_path / str(request_id))
        commit_once(db, Location(spark, data_dir), lambda revision=revision: revision)

    compaction_stats = collect_tuples(compact_version(spark, data_dir, output_dir))
    assert compaction_stats == [
        ("coach", 30, 31, 2),
        ("judged_ids", 30, 30, 1),
        ("client_keys", 30, 30, 1),
    ]
    before = Database.open(spark, data_dir)
    after = Database.open(spark, output_dir)
    assert (
        after.progress == before.progress
        and after.paths["coach"][0] == before.paths["coach"][0]
    )
    for table in row_by_table:
        assert sorted(collect_tuples(after[table])) == sorted(
            collect_tuples(before[table])
        )
    assert collect_tuples(
        append_coaches(spark, output_dir), "id_solicitud", "new_id"
    ) == [(31, 31)]


def test_daily_versions_match_serial_runs_after_restart(
    spark, messy_dir, tmp_path, output_dir, monkeypatch
):
    stored = read_tables(messy_dir)
    operation_names = {operation.name for operation in DAILY_OPERATIONS}
    log = {
        request["id_solicitud"]: request
        for request in stored["solicitud"]
        if request["operacion"] in operation_names
    }
    # Simulate one day of clock skew. The last date's only request is early in the log, so that date is a no-op.
    for index, request_id in enumerate(sorted(log)):
        day = 9 if index == 5 else 2 + 2 * index // len(log) - (index == len(log) // 4)
        log[request_id] = log[request_id] | {"recibida_en": datetime(2026, 7, day)}
    data_dir = write_tables(
        tmp_path / "tables", **stored | {"solicitud": 2 * list(log.values())}
    )

    expected = []
    snapshot = {table: stored[table.name] for table in (SESSIONS, RECORDS)}
    for day in (date(2026, 7, day_of_month) for day_of_month in (1, 2, 3, 9)):
        cutoff_id = max(
            request_id
            for request_id, request in log.items()
            if request["recibida_en"].date() <= day
        )
        run = SerialRun(
            stored
            | {
                "solicitud": [
                    log[request_id] for request_id in log if request_id <= cutoff_id
                ]
            },
            DAILY_OPERATIONS,
        )
        for table in snapshot:
            old, new = (
                {row[table.id]: row for row in rows}
                for rows in (snapshot[table], run.table(table.name))
            )
            n_updated = sum(old[key] != new[key] for key in old.keys() & new.keys())
            change_counts = (
                len(new.keys() - old.keys()),
                n_updated,
                len(old.keys() - new.keys()),
            )
            snapshot[table] = run.table(table.name)
            expected.append(
                (
                    day,
                    table.name,
                    *change_counts,
                    len(new),
                    compute_checksum(new.values(), table.columns),
                )
            )

    def fail_on_second_day(location, target):
        if target.uri.endswith("2026-07-02/version"):
            raise InterruptedError
        original_move_to(location, target)

    original_move_to = Location.move_to
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_on_second_day)
        commit_daily_versions(spark, data_dir, output_dir)
    first_day_mtimes = get_file_mtimes(f"{output_dir}/2026-07-01")
    assert (
        table_as_of(spark, output_dir, SESSIONS, date(2026, 8, 1)).count()
        == expected[0][-2]
    )

    assert collect_tuples(commit_daily_versions(spark, data_dir, output_dir)) == sorted(
        expected
    )
    assert get_file_mtimes(f"{output_dir}/2026-07-01") == first_day_mtimes
    assert_same_rows(
        table_as_of(spark, output_dir, RECORDS, date(2026, 7, 5)), snapshot[RECORDS]
    )
    rejected_df = spark.read.parquet(f"{output_dir}/2026-*/version/rejected").select(
        "id_solicitud", "outcome"
    )
    assert_same_rows(
        rejected_df, [result for result in run.verdicts if result["outcome"] != "ok"]
    )
    assert commit_daily_versions(spark, f"{output_dir}/compacted").isEmpty()
    with pytest.raises(ValueError, match="no version as of"):
        table_as_of(spark, output_dir, RECORDS, date(2026, 6, 30))
