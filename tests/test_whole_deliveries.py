"""Test session uploads and delimited record ingestion against brute-force reference implementations."""

import random
import re
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from liftledger.model.tables import RECORDS
from liftledger.plans.loading.delivery import ingest_record_delivery
from liftledger.plans.writes.gate import append_session_batches
from liftledger.reference_sql import load_reference_sql
from liftledger.sources.database import Database
from liftledger.sources.delimited import parse_quoted
from tests.support.compare import collect_tuples, assert_same_rows, run_sql
from tests.support.datasets import read_tables, request_log, rows, write_tables

VALID_LINE_PATTERN = re.compile(
    r"(-?[0-9]+)," * 5
    + r'(-?[0-9]+(?:\.[0-9]{1,2})?),(-?[0-9]+),(?:([^,"]*)|"((?:[^"]|"")*)")',
    re.DOTALL,
)


def process_uploads_serially(tables):
    trainee_states = {
        trainee["id_alumno"]: trainee["id_estado_alumno"]
        for trainee in tables["alumno"]
    }
    existing_keys = {
        (session["id_alumno"], session["fecha"])
        for session in tables["sesion_entrenamiento"]
    }
    last_id = max(session["id_sesion"] for session in tables["sesion_entrenamiento"])
    uploads = defaultdict(list)
    for _, request in sorted(
        {request["id_solicitud"]: request for request in tables["solicitud"]}.items()
    ):
        if request["operacion"] == "insert_sesion":
            uploads[request["id_lote"]].append(request)

    def is_valid(r):
        is_complete = r["id_alumno"] in trainee_states and r["fecha"] is not None
        return (
            is_complete
            and r["estado"] in (None, 1, 2, 3)
            and len(r["texto"] or "") <= 300
        )

    for upload in uploads.values():
        upload_keys = {(request["id_alumno"], request["fecha"]) for request in upload}
        violations = {
            "constraint": not all(map(is_valid, upload)),
            "duplicate": len(upload_keys - existing_keys) < len(upload),
            "trainee_not_active": any(
                trainee_states.get(trainee_id) != 1 for trainee_id, _ in upload_keys
            ),
        }
        if outcome := next(filter(violations.get, violations), None):
            yield from (
                r | {"outcome": outcome, "new_id": None, "id_estado_sesion": None}
                for r in upload
            )
            continue
        existing_keys |= upload_keys
        for request in upload:
            last_id += 1
            yield request | {
                "outcome": "ok",
                "new_id": last_id,
                "id_estado_sesion": request["estado"] or 1,
            }


def test_uploads_match_brute_force(spark, sample_dir, output_dir):
    tables = read_tables(sample_dir)
    expected = list(process_uploads_serially(tables))
    assert_same_rows(append_session_batches(spark, sample_dir, output_dir), expected)
    new_sessions = [
        r | {"id_sesion": r["new_id"], "comentarios_generales": r["texto"]}
        for r in expected
        if r["new_id"]
    ]
    assert_same_rows(
        Database.open(spark, output_dir).sessions,
        tables["sesion_entrenamiento"] + new_sessions,
    )
    assert append_session_batches(spark, output_dir).isEmpty()


def test_interleaved_uploads_with_conflicting_keys_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    requests = [
        (rng.randrange(300), rng.randrange(60), date(2026, 1, 1) + timedelta(n % 7))
        for n in range(800)
    ]
    data_dir = write_tables(
        tmp_path,
        alumno=rows(
            "id_alumno id_estado_alumno", (1, 2), *((key, 1) for key in range(2, 60))
        ),
        sesion_entrenamiento=[{"id_alumno": 2}],
        solicitud=request_log(
            *(
                ("insert_sesion", row)
                for row in rows("id_lote id_alumno fecha", *requests)
            )
        ),
    )
    assert_same_rows(
        append_session_batches(spark, data_dir),
        process_uploads_serially(read_tables(data_dir)),
    )


def test_rejected_upload_flags_invalid_request_without_blocking_others(
    spark, tmp_path, output_dir
):
    requests = [
        (upload_id, 1, date(2026, 7, day))
        for upload_id, day in [(9, 1), (8, 2), (9, 2), (8, 3), (7, 3)]
    ]
    log = request_log(
        *(("insert_sesion", row) for row in rows("id_lote id_alumno fecha", *requests))
    )
    result_df = append_session_batches(
        spark, write_tables(tmp_path / "tables", alumno=[{}], solicitud=log), output_dir
    )
    assert dict(collect_tuples(result_df, "id_solicitud", "new_id")) == {
        1: 1,
        2: None,
        3: 2,
        4: None,
        5: 3,
    }
    rejected = collect_tuples(
        spark.read.parquet(f"{output_dir}/version/refused"),
        "id_solicitud",
        "outcome",
        "at_fault",
    )
    assert sorted(rejected) == [(2, "duplicate", True), (4, "duplicate", False)]


def parse_record(line):
    if not (match := VALID_LINE_PATTERN.fullmatch(line or "")):
        return None
    *numbers, unquoted, quoted = match.groups()
    values = [
        cast(text)
        for cast, text in zip([int] * 5 + [Decimal, int], numbers, strict=True)
    ]
    limits = [2**63] * 3 + [2**31, 2**31, Decimal("9999.995"), 2**31]
    note = unquoted or None if quoted is None else quoted.replace('""', '"')
    in_range = all(
        -limit <= value < limit for value, limit in zip(values, limits, strict=True)
    )
    return (
        dict(zip(RECORDS.columns, [*values, note], strict=True)) if in_range else None
    )


def process_lines_serially(tables):
    records_by_id = {record["id_registro"]: record for record in tables[RECORDS.name]}
    existing_keys = {
        (record["id_sesion"], record["id_rutina_ejercicio"])
        for record in tables[RECORDS.name]
    }
    parent_keys = {
        (parent.id, row[parent.id])
        for parent in RECORDS.parents
        for row in tables[parent.name]
    }

    def process_record(record):
        *_, sets, repetitions, weight, rir, note = record.values()
        if min(sets, repetitions, weight, rir) < 0 or rir > 10 or len(note or "") > 250:
            return "invalid"
        if any((name, record[name]) not in parent_keys for name in RECORDS.unique):
            return "reference"
        if (
            first_seen := records_by_id.setdefault(record["id_registro"], record)
        ) is not record:
            return "repeat" if first_seen == record else "conflict"
        if (
            unique_key := (record["id_sesion"], record["id_rutina_ejercicio"])
        ) in existing_keys:
            return "duplicate"
        existing_keys.add(unique_key)
        return "loaded"

    for line in sorted(tables["entrega_registro"], key=lambda line: line["id_linea"]):
        record = parse_record(line["linea"])
        yield line | (record or dict.fromkeys(RECORDS.columns)) | {
            "outcome": process_record(record) if record else "damaged"
        }


def test_delivery_ingestion_matches_brute_force_and_is_idempotent(
    spark, data_dir, tmp_path, output_dir
):
    tables = read_tables(data_dir)
    lines = list(process_lines_serially(tables))
    loaded = [line for line in lines if line["outcome"] == "loaded"]
    loaded_only_dir = write_tables(
        tmp_path / "alone", **(tables | {RECORDS.name: loaded})
    )
    new_suggestions = run_sql(
        load_reference_sql()["generate_suggestions"], loaded_only_dir
    ).to_pylist()
    weights = {
        ("loaded", row["id_registro"]): row["peso_sugerido"] for row in new_suggestions
    }
    assert new_suggestions

    expected = [
        line | {"peso_sugerido": weights.get((line["outcome"], line["id_registro"]))}
        for line in lines
    ]
    assert_same_rows(ingest_record_delivery(spark, data_dir, output_dir), expected)
    quarantined = [
        line for line in lines if line["outcome"] not in ("loaded", "repeat")
    ]
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/version/quarantine"), quarantined
    )

    ingest_record_delivery(spark, output_dir, str(tmp_path / "again"))
    rerun_db = Database.open(spark, str(tmp_path / "again"))
    assert_same_rows(rerun_db.records, tables[RECORDS.name] + loaded)
    assert_same_rows(
        rerun_db.suggestions, tables["sugerencia_progresion"] + new_suggestions
    )


def test_parse_quoted_handles_edge_cases(spark):
    # These lines are synthetic, and most are intentionally malformed.
    notes = [
        "",
        '""',
        '"',
        '"""',
        '""""',
        '"a"b"',
        '"a,b"',
        "a,b",
        'a"',
        " NULL\n",
        '"a" ',
        '"' + 'x""' * 50_000 + '"',
    ]
    numbers = [
        "-0",
        "007",
        "+1",
        "1.",
        ".5",
        "1.5",
        "1.234",
        "1e2",
        "٣",
        "1\n",
        "",
        "9999.99",
        "10000",
        str(2**63),
    ]
    lines = [f"1,2,3,4,5,6,7,{note}" for note in notes] + [
        f"1,2,3,4,5,{number},7," for number in numbers
    ]
    lines += [f"{number},2,3,4,5,6,7," for number in numbers] + [
        None,
        "1,2,3,4,5,6,7",
        f"1,2,3,{2**31},5,6,7,",
    ]
    parsed_df = parse_quoted(
        spark.createDataFrame([[line] for line in lines], "line string"),
        "line",
        RECORDS,
    )
    records = [parse_record(line) or dict.fromkeys(RECORDS.columns) for line in lines]
    assert_same_rows(
        parsed_df.drop("parsed"),
        [record | {"line": line} for record, line in zip(records, lines)],
    )
