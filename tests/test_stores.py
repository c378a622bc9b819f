"""Test that the stores return the same rows as the source tables while scanning and shuffling far less data."""

from collections import defaultdict
from datetime import date
from math import prod
from pathlib import Path

import pytest
from liftledger.model.tables import RECORDS, SESSIONS
from liftledger.plans import chains
from liftledger.plans.reports.people import inactive_trainees
from liftledger.plans.reports.training import recent_training_load, session_volume
from liftledger.plans.stores import archive
from liftledger.plans.stores.archive import ARCHIVED_TABLES, archive_departed_trainees
from liftledger.plans.stores.monthly import (
    prepare_training_store,
    refresh_training_store,
)
from liftledger.plans.writes.corrections import correct_records
from liftledger.reference_sql import load_reference_sql
from liftledger.sources.database import Database
from liftledger.sources.location import Location
from liftledger.sources.versions import Changes, Revision, commit_once
from tests.support.compare import (
    collect_tuples,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
)
from tests.support.datasets import compute_checksum, read_tables, rows, write_tables

REFERENCE_SQL = load_reference_sql()
KEY_COLUMNS = "id_registro id_sesion"
TRAINING_LOAD_COLUMNS = (
    "series_realizadas",
    "repeticiones_realizadas",
    "peso_utilizado",
)


def simulate_app_restart(spark, store_dir):
    """Drop the store's tables from the catalog, since a new application starts with an empty one."""
    for layout in Database.open(spark, store_dir).monthly.values():
        spark.sql(f"DROP TABLE IF EXISTS {layout.name}")
    return store_dir


def test_monthly_store_matches_source_avoids_shuffle_and_prunes_partitions(
    spark, messy_dir, tmp_path, configure
):
    tables = read_tables(messy_dir)
    rows_by_month = defaultdict(lambda: ([], []))
    month_by_session = {
        session["id_sesion"]: session["fecha"].replace(day=1)
        for session in tables[SESSIONS.name]
    }
    for table_index, table in enumerate((SESSIONS, RECORDS)):
        for row in tables[table.name]:
            rows_by_month[month_by_session.get(row["id_sesion"])][table_index].append(
                row
            )
    expected = [
        {
            "month": month,
            "n_sessions": len(sessions),
            "n_empty_sessions": len(
                {row["id_sesion"] for row in sessions}
                - {row["id_sesion"] for row in records}
            ),
            "n_trainees": len({row["id_alumno"] for row in sessions}),
            "n_records": len(records),
            "volume_kg": sum(
                prod(row[name] for name in TRAINING_LOAD_COLUMNS) for row in records
            ),
            "sessions_checksum": compute_checksum(sessions, SESSIONS.columns),
            "records_checksum": compute_checksum(records, RECORDS.columns),
        }
        for month, (sessions, records) in rows_by_month.items()
    ]
    store_dir = str(tmp_path / "the gym's store")
    summary_df = prepare_training_store(spark, messy_dir, store_dir)
    assert [dtype for _, dtype in summary_df.dtypes[4:]] == [
        "bigint",
        "decimal(38,2)",
        "decimal(38,0)",
        "decimal(38,0)",
    ]
    assert_same_rows(summary_df, expected)
    assert None in rows_by_month

    for job in (session_volume, correct_records):
        assert_matches_sql(
            job(spark, simulate_app_restart(spark, store_dir)),
            REFERENCE_SQL[job.__name__],
            messy_dir,
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = chains.get_records_with_session(Database.open(spark, store_dir))
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
    expected_join = run_sql(
        "FROM registro_ejercicio JOIN sesion_entrenamiento USING (id_sesion)", messy_dir
    )
    assert_same_rows(joined_df, expected_join.to_pylist())

    # Corrupt every file in the earlier and null month partitions. Reports on the last 30 days must prune them.
    corrupt_files = [
        file
        for file in Path(store_dir).rglob("*.parquet")
        if not "2026-06" <= file.parent.name[6:] < "2027"
    ]
    for file in corrupt_files:
        file.write_text("not Parquet")
    assert {file.parents[1].name for file in corrupt_files} == {
        SESSIONS.name,
        RECORDS.name,
    }
    for job in (inactive_trainees, recent_training_load):
        assert_matches_sql(
            job(spark, simulate_app_restart(spark, store_dir)),
            REFERENCE_SQL[job.__name__],
            messy_dir,
        )


def test_refresh_writes_only_changed_month_partitions(spark, tmp_path, configure):
    def write_training_tables(name, session_ids, records):
        sessions = [
            {"id_sesion": key, "fecha": date(2026, key % 10, 15)} for key in session_ids
        ]
        return write_tables(
            tmp_path / name,
            sesion_entrenamiento=sessions,
            registro_ejercicio=rows(KEY_COLUMNS, *records),
        )

    def commit_and_refresh(store_dir, changes):
        changed_dir = f"{store_dir} changed"
        new_dir = f"{store_dir}+"
        commit_once(
            Database.open(spark, store_dir),
            Location(spark, changed_dir),
            lambda: Revision(changes),
        )
        written_counts = collect_tuples(
            refresh_training_store(spark, store_dir, changed_dir, new_dir),
            "month",
            "n_records",
        )
        return new_dir, {
            month and month.month: n_records for month, n_records in written_counts
        }

    # A session's month is the last digit of its ID. Record 9's session arrives late, and record 7 stays orphaned.
    store_dir = str(tmp_path / "the gym's store")
    new_db = Database.open(spark, write_training_tables("new", [9, 12], [(13, 3)]))
    prepare_training_store(
        spark,
        write_training_tables("old", range(1, 7), [(n, n) for n in (*range(1, 8), 9)]),
        store_dir,
    )
    session_changes = Changes(
        added=new_db.sessions, removed=spark.sql("SELECT 1L AS id_sesion")
    )
    second_dir, written_counts = commit_and_refresh(
        store_dir, {SESSIONS: session_changes, RECORDS: Changes(added=new_db.records)}
    )
    assert written_counts == {None: 2, 2: 1, 3: 2, 9: 1}
    third_dir, written_counts = commit_and_refresh(
        second_dir, {RECORDS: Changes(removed=spark.sql("SELECT 4L AS id_registro"))}
    )
    assert written_counts == {None: 2, 4: 0}

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    db = Database.open(spark, simulate_app_restart(spark, third_dir))
    assert [
        path[-10:] for path in db.paths[RECORDS.name] if f"{store_dir}/" in path
    ] == ["2026-05-01", "2026-06-01"]
    joined_df = db.records.join(db.sessions, "id_sesion")
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(collect_tuples(joined_df, *KEY_COLUMNS.split())) == [
        (2, 2),
        (3, 3),
        (5, 5),
        (6, 6),
        (9, 9),
        (13, 3),
    ]
    with pytest.raises(ValueError, match="not stored by month"):
        refresh_training_store(spark, f"{store_dir} changed", third_dir)


@pytest.fixture
def departures_dir(tmp_path):
    """Write data where trainees 1 and 2 have left and trainee 3 has a record for one of trainee 2's two routines."""
    return write_tables(
        tmp_path / "tables",
        alumno=rows("id_alumno id_estado_alumno", (1, 3), (2, 3), (3, 1)),
        rutina=rows("id_rutina id_alumno", (1, 1), (2, 2), (3, 2)),
        rutina_ejercicio=rows("id_rutina_ejercicio id_rutina", (1, 1), (2, 2), (3, 2)),
        sesion_entrenamiento=rows("id_sesion id_alumno", (1, 1), (3, 3)),
        registro_ejercicio=rows(
            "id_registro id_sesion id_rutina_ejercicio", (1, 3, 2), (9, 1, 3)
        ),
        sugerencia_progresion=rows("id_sugerencia id_rutina_ejercicio", (1, 1), (2, 2)),
        historial_progresion=rows("id_historial id_sugerencia", (1, 1), (2, 2)),
    )


def test_archive_splits_source_rows_into_live_and_archived(
    spark, departures_dir, output_dir
):
    archived_ids = dict(
        zip(ARCHIVED_TABLES, [{1}, {1, 3}, {1, 3}, {1}, {9}, {1}, {1}], strict=True)
    )
    result_df = archive_departed_trainees(spark, departures_dir, output_dir).filter(
        "archived"
    )
    assert set(collect_tuples(result_df, "table_name", "row_id")) == {
        (t.name, key) for t in archived_ids for key in archived_ids[t]
    }
    tables = read_tables(departures_dir)
    live_db = Database.open(spark, output_dir)
    for table, ids in archived_ids.items():
        archived_df = spark.read.schema(table.schema).parquet(
            f"{output_dir}/version/archive/{table}.parquet"
        )
        assert_same_rows(
            archived_df, [row for row in tables[table.name] if row[table.id] in ids]
        )
        assert_same_rows(
            live_db[table],
            [row for row in tables[table.name] if row[table.id] not in ids],
        )
    assert live_db.last_ids([RECORDS]) == {RECORDS.name: 9}
    assert archive_departed_trainees(spark, output_dir).filter("archived").isEmpty()


def test_archive_is_not_committed_if_it_would_orphan_rows(
    spark, departures_dir, output_dir, monkeypatch
):
    invalid_df = spark.sql(
        "SELECT 'sesion_entrenamiento' AS table_name, 3L AS row_id, 3L AS id_alumno, true AS archived"
    )
    monkeypatch.setattr(archive, "_owned_rows", lambda _: invalid_df)
    with pytest.raises(ValueError, match="registro_ejercicio would lose row 3"):
        archive_departed_trainees(spark, departures_dir, output_dir)
    assert not Path(output_dir, "version").exists()
