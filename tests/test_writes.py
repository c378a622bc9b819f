"""Batch processing must produce the same request outcomes and tables as serial execution."""

from collections import Counter
from datetime import date

import pytest

from liftledger.model import operations as ops
from liftledger.model.operations import ALL_OPERATIONS
from liftledger.model.tables import TABLES
from liftledger.plans.writes.cycle import CYCLE_OPERATIONS, progression_cycle
from liftledger.plans.writes.patches import (
    patch_coaches,
    patch_exercises,
    patch_routines,
)
from liftledger.plans.writes.runs import run_requests
from tests.support.compare import collect_tuples, assert_same_rows
from tests.support.datasets import read_tables, request_log, rows, write_tables
from tests.support.serial import SerialRun


@pytest.fixture(params=["small_sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "operation"),
    [
        (patch_coaches, ops.UPDATE_COACH),
        (patch_exercises, ops.UPDATE_EXERCISE),
        (patch_routines, ops.UPDATE_ROUTINE),
    ],
)
def test_patches_with_unique_constraints_match_serial_run(
    spark, data_dir, job, operation
):
    expected = SerialRun(read_tables(data_dir), [operation])
    assert_same_rows(
        job(spark, data_dir), expected.table_with_request_counts(operation.table.name)
    )


def test_progression_cycle_matches_serial_run(spark, data_dir):
    expected = SerialRun(read_tables(data_dir), CYCLE_OPERATIONS)
    key = "id_rutina_ejercicio"
    suggestions = expected.stored["sugerencia_progresion"]
    record_counts = Counter(
        record[key] for record in expected.added["registro_ejercicio"]
    )
    history_counts = Counter(
        suggestions[row["id_sugerencia"]][key]
        for row in expected.added["historial_progresion"]
    )
    pending = Counter(
        row[key]
        for row in expected.table("sugerencia_progresion")
        if row["id_estado_sugerencia"] == 1
    )
    proposed_weights = {
        row[key]: row["peso_sugerido"]
        for row in expected.added["sugerencia_progresion"]
    }
    assert proposed_weights

    expected_rows = [
        row
        | {
            "records_added": record_counts[row[key]],
            "history_added": history_counts[row[key]],
            "n_pending": pending[row[key]],
        }
        | {"proposed_weight": proposed_weights.get(row[key])}
        for row in expected.table("rutina_ejercicio")
    ]
    assert_same_rows(progression_cycle(spark, data_dir), expected_rows)


def test_email_can_be_reused_after_release_but_not_swapped(spark, tmp_path):
    # The email addresses are synthetic test data.
    data_dir = write_tables(
        tmp_path,
        coach=rows("id_coach email", (1, "a@example.test"), (2, "b@example.test")),
        solicitud=request_log(
            (
                "update_coach",
                {"id_coach": 1, "email": "B@example.test ", "nombre": "never stored"},
            ),
            ("update_coach", {"id_coach": 2, "email": "a@example.test"}),
            ("update_coach", {"id_coach": 1, "email": "c@example.test"}),
            ("update_coach", {"id_coach": 2, "email": "A@example.test"}),
        ),
    )
    coaches = patch_coaches(spark, data_dir).orderBy("id_coach")
    assert collect_tuples(coaches, "nombre", "email", "n_applied", "n_rejected") == [
        ("x", "c@example.test", 1, 1),
        ("x", "A@example.test", 1, 1),
    ]


def test_suggestion_uses_weight_and_percentage_as_of_request(spark, tmp_path):
    def make_record_request(session_id):
        metrics = {"series": 1, "repeticiones": 1, "peso": 1, "rir": 1}
        return "insert_registro", {
            "id_sesion": session_id,
            "id_rutina_ejercicio": 1,
            **metrics,
        }

    data_dir = write_tables(
        tmp_path,
        **dict.fromkeys(["nivel_alumno", "alumno", "rutina", "rutina_ejercicio"], [{}]),
        sesion_entrenamiento=rows("id_sesion", [1], [2], [3], [4]),
        sugerencia_progresion=rows("id_sugerencia peso_sugerido", (1, 80), (2, 90)),
        solicitud=request_log(
            make_record_request(1),
            ("resolver_sugerencia", {"id_sugerencia": 1, "estado": 4}),
            make_record_request(2),
            ("resolver_sugerencia", {"id_sugerencia": 2, "estado": 3}),
            ("update_nivel", {"id_nivel_alumno": 1, "porcentaje": 10}),
            make_record_request(3),
            ("update_nivel", {"id_nivel_alumno": 1, "porcentaje": 50}),
            ("update_peso", {"id_rutina_ejercicio": 1, "peso": 20}),
            make_record_request(4),
        ),
    )
    inserted = run_requests(
        spark, data_dir, [*CYCLE_OPERATIONS, ops.UPDATE_LEVEL]
    ).applied(ops.AUTO_INSERT_SUGGESTION)
    assert collect_tuples(
        inserted, "id_solicitud", "new_id", "peso_actual", "peso_sugerido"
    ) == [(6, 3, 80, 88)]


def test_inserts_and_updates_enforce_single_active_routine_and_unique_names(
    spark, tmp_path
):
    insert_request = "insert_rutina", {
        "id_alumno": 1,
        "nombre": "BASE",
        "fecha": date(2026, 1, 1),
    }
    data_dir = write_tables(
        tmp_path,
        alumno=[{}],
        rutina=[{"nombre": "Base", "fecha_inicio": date(2026, 1, 1)}],
        solicitud=request_log(
            insert_request,
            ("update_rutina", {"id_rutina": 1, "estado": 2}),
            insert_request,
            ("update_rutina", {"id_rutina": 1, "nombre": "Old base"}),
            insert_request,
            ("update_rutina", {"id_rutina": 1, "estado": 1}),
            ("update_rutina", {"id_rutina": 1, "nombre": "base "}),
        ),
    )
    rejected = run_requests(
        spark, data_dir, [ops.INSERT_ROUTINE, ops.UPDATE_ROUTINE]
    ).rejected
    expected_reasons = {
        1: "has_active_routine",
        3: "constraint",
        6: "has_active_routine",
        7: "constraint",
    }
    assert dict(collect_tuples(rejected, "id_solicitud", "outcome")) == expected_reasons
