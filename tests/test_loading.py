"""Tests that loaders preserve valid data, quarantine invalid rows and are idempotent."""

from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from liftledger.model.operations import INSERT_GOAL
from liftledger.model.tables import GOALS, LEVELS, ROUTINES, TABLES
from liftledger.plans.audits.declared import (
    audit_references,
    audit_row_checks,
    audit_single_active,
    audit_unique_keys,
)
from liftledger.plans.loading.bootstrap import create_tables
from liftledger.plans.loading.initial import initial_load
from liftledger.plans.loading.intake import load_delimited, screen_request_log
from liftledger.plans.writes.runs import run_requests
from liftledger.reference_sql import load_reference_sql
from liftledger.sources.database import Database
from liftledger.sources.delimited import read_delimited, write_delimited
from liftledger.sources.location import Location
from tests.support.compare import collect_tuples, assert_same_rows, run_sql
from tests.support.datasets import (
    get_file_mtimes,
    read_tables,
    request_log,
    write_rows,
    write_tables,
)
from tests.support.serial import normalize_for_collation


def load_row_by_row(data_dir):
    """Simulate the initial load row by row and return row ids grouped by (table name, outcome)."""
    failed_checks = run_sql(
        load_reference_sql()["audit_row_checks"], data_dir
    ).to_pylist()
    failed_rows = {(check["table_name"], check["row_id"]) for check in failed_checks}
    input_tables = read_tables(data_dir)
    row_ids = defaultdict(set)
    for table in TABLES:
        seen_keys, parents_with_active_row = set(), set()
        for row in sorted(input_tables[table.name], key=lambda row: row[table.id]):
            key = tuple(
                normalize_for_collation(row[name])
                for name in table.unique or [table.id]
            )
            status = row[table.codes.column] if table.codes else None
            is_orphan = any(
                row[p.id] is not None and row[p.id] not in row_ids[p.name, "loaded"]
                for p in table.parents
            )
            if any(
                len(row[column.name] or "") > column.max_length
                for column in table.fields
                if column.max_length
            ):
                outcome = "length"
            elif (table.name, row[table.id]) in failed_rows:
                outcome = "check"
            elif is_orphan or (table.codes and status not in table.codes.labels):
                outcome = "reference"
            elif key in seen_keys:
                outcome = "unique"
            else:
                seen_keys.add(key)
                parent_ids = (
                    {row[table.single_per]}
                    if table.single_per and status == 1
                    else set()
                )
                outcome = "single" if parent_ids & parents_with_active_row else "loaded"
                parents_with_active_row |= parent_ids
            row_ids[table.name, outcome].add(row[table.id])
    return row_ids


def assert_load_matches_brute_force(summary_df, data_dir):
    expected = [
        (*group, len(ids), min(ids), max(ids))
        for group, ids in load_row_by_row(data_dir).items()
        if ids
    ]
    assert sorted(collect_tuples(summary_df)) == sorted(expected)


def test_initial_load_matches_brute_force_and_passes_audits(
    spark, sample_dir, output_dir
):
    assert_load_matches_brute_force(
        initial_load(spark, sample_dir, output_dir), sample_dir
    )
    for audit in (
        audit_unique_keys,
        audit_single_active,
        audit_references,
        audit_row_checks,
    ):
        assert audit(spark, output_dir).count() == 0
    assert not Database.open(spark, output_dir).request_log.isEmpty()
    actions_df = spark.read.parquet(f"{output_dir}/accion_progresion.parquet")
    assert actions_df.dtypes == [
        ("id_accion_progresion", "smallint"),
        ("nombre_accion", "string"),
    ]
    assert collect_tuples(actions_df) == [
        (1, "Aprobada"),
        (2, "Rechazada"),
        (3, "Modificada"),
    ]


def test_initial_load_resumes_after_interruptions_without_reloading(
    spark, messy_dir, output_dir, monkeypatch
):
    original_move = Location.move_to
    failure_paths = ["output/alumno.parquet", "quarantine/alumno.parquet"]

    def move_or_fail(source, target):
        if failure_paths and target.uri.endswith(failure_paths[0]):
            raise InterruptedError(failure_paths.pop(0))
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_fail)
    while failure_paths:
        with pytest.raises(InterruptedError):
            initial_load(spark, messy_dir, output_dir)
    mtimes_before = get_file_mtimes(f"{output_dir}/coach.parquet")

    assert_load_matches_brute_force(
        initial_load(spark, messy_dir, output_dir), messy_dir
    )
    assert get_file_mtimes(f"{output_dir}/coach.parquet") == mtimes_before


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda table: table.drop_columns("fecha_fin"), "no column fecha_fin"),
        (
            lambda table: table.set_column(1, "id_alumno", pa.array([], pa.int32())),
            "id_alumno is int, not bigint",
        ),
    ],
)
def test_initial_load_fails_on_schema_mismatch(spark, tmp_path, damage, message):
    path = Path(write_tables(tmp_path)) / "rutina.parquet"
    pq.write_table(damage(pq.read_table(path)), path)
    with pytest.raises(ValueError, match=message):
        initial_load(spark, str(tmp_path))


def test_new_database_can_be_populated_by_requests(spark, tmp_path, output_dir):
    counts = dict(collect_tuples(create_tables(spark, output_dir)))
    assert {name: n_rows for name, n_rows in counts.items() if n_rows} == {
        GOALS.name: 5,
        LEVELS.name: 3,
    }

    log_path = tmp_path / "log.parquet"
    write_rows(
        log_path,
        "solicitud",
        request_log(
            *(("insert_objetivo", {"nombre": name}) for name in ("FUERZA", "Yoga"))
        ),
    )
    run = run_requests(spark, output_dir, [INSERT_GOAL], log_path=str(log_path))
    assert collect_tuples(run.accepted, "new_id", "nombre") == [(6, "Yoga")]


def test_delimited_load_round_trips_records_and_is_idempotent(
    spark, data_dir, tmp_path, output_dir
):
    text_dir = str(tmp_path / "text")
    write_delimited(Database.open(spark, data_dir).records, text_dir)
    input_rows = read_tables(data_dir)["registro_ejercicio"]
    valid_rows = [
        row
        for row in input_rows
        if min(
            row["series_realizadas"],
            row["repeticiones_realizadas"],
            row["peso_utilizado"],
        )
        >= 0
        and 0 <= row["rir_promedio"] <= 10
        and len(row["observaciones"] or "") <= 250
    ]
    for _ in range(2):
        assert_same_rows(load_delimited(spark, text_dir, output_dir), valid_rows)
        assert spark.read.parquet(f"{output_dir}/quarantine").count() == len(
            input_rows
        ) - len(valid_rows)


def test_delimited_round_trip_preserves_dates_and_codes(spark, messy_dir, output_dir):
    write_delimited(Database.open(spark, messy_dir).routines, output_dir)
    actual_df = read_delimited(spark, output_dir, ROUTINES).select(ROUTINES.columns)
    assert_same_rows(actual_df, read_tables(messy_dir)["rutina"])


def test_invalid_lines_are_quarantined_with_reason(spark, tmp_path, output_dir):
    # These lines are synthetic and intentionally invalid.
    reasons = {
        "2\t1\t1\t3\t10\t20.00\t2": "unparsable",
        "3\t1\t1\t3\t10\t20.00\t2\tnote\textra": "unparsable",
        "4\t1\t1\tthree\t10\t20.00\t2\t": "unparsable",
        "5\t1\t1\t3\t10\t20.005\t2\t": "unparsable",
        "6\t1\t1\t3\t10\t10000\t2\t": "unparsable",
        "7\t1\t1\t3.5\t10\t20.00\t2\t": "unparsable",
        "": "unparsable",
        "8\t\\N\t1\t3\t10\t20.00\t2\t": "required",
        "9\t1\t1\t3\t10\t20.00\t2\t" + "n" * 251: "length",
        "10\t1\t1\t3\t10\t20.00\t11\t": "check",
    }
    input_path = tmp_path / "delivery.tsv"
    input_path.write_text("\n".join(["1\t1\t1\t3\t10\t20.500\t2\t\\\\N", *reasons]))

    assert collect_tuples(load_delimited(spark, str(input_path), output_dir)) == [
        (1, 1, 1, 3, 10, Decimal("20.5"), 2, r"\N")
    ]
    assert (
        dict(
            collect_tuples(
                spark.read.parquet(f"{output_dir}/quarantine"), "line", "reason"
            )
        )
        == reasons
    )


def test_delimited_load_deduplicates_ids_without_losing_lines(
    spark, tmp_path, output_dir
):
    # These lines are synthetic, and the last line of each file is intentionally malformed.
    def make_line(row_id, note):
        return f"{row_id}\t1\t1\t3\t10\t20.00\t2\t{note}"

    lines_by_file = {
        "monday": [
            make_line(1, r"\N"),
            make_line(2, "b"),
            make_line(2, "a"),
            make_line(3, "c"),
            make_line(3, "c"),
            "?",
        ],
        "tuesday": [
            make_line(1, r"\N"),
            make_line(3, "altered"),
            make_line(4, "d"),
            "?",
        ],
    }
    for name in [*lines_by_file, *lines_by_file]:
        (tmp_path / name).write_text("\n".join(lines_by_file[name]))
        loaded_df = load_delimited(spark, str(tmp_path / name), output_dir)
    assert sorted(collect_tuples(loaded_df, "id_registro", "observaciones")) == [
        (1, None),
        (2, "a"),
        (3, "c"),
        (4, "d"),
    ]
    quarantined = collect_tuples(
        spark.read.parquet(f"{output_dir}/quarantine"), "file", "line", "reason"
    )
    assert sorted((Path(file).name, *rest) for file, *rest in quarantined) == [
        ("monday", make_line(2, "b"), "conflict"),
        ("monday", make_line(3, "c"), "repeated"),
        ("monday", "?", "unparsable"),
        ("tuesday", make_line(3, "altered"), "conflict"),
        ("tuesday", "?", "unparsable"),
    ]


def test_screen_request_log_partitions_by_operation_and_is_idempotent(
    spark, messy_dir, output_dir
):
    first_run_rows = sorted(
        collect_tuples(screen_request_log(spark, messy_dir, output_dir))
    )
    assert (
        sorted(collect_tuples(screen_request_log(spark, messy_dir, output_dir)))
        == first_run_rows
    )
    assert len(list(Path(output_dir).glob("requests/*/operacion=*"))) == 20
    statuses = collect_tuples(spark.read.parquet(f"{output_dir}/quarantine"), "status")
    assert sorted(statuses) == sorted(
        (status,) for _, _, _, status, _ in first_run_rows if status != "ok"
    )
