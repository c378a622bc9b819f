"""Test that each audit detects an injected violation of each rule and ignores valid boundary cases."""

from datetime import date

from liftledger.plans.audits import consistency, declared, reentries
from tests.support.compare import collect_tuples
from tests.support.datasets import ALL_TABLES, request_log, rows, write_tables

FOREIGN_KEY_COLUMNS = {
    "coach": "id_estado_coach",
    "alumno": "id_coach id_nivel_alumno id_objetivo_entrenamiento id_estado_alumno",
    "rutina": "id_alumno id_objetivo_entrenamiento id_estado_rutina",
    "rutina_ejercicio": "id_rutina id_ejercicio",
    "sesion_entrenamiento": "id_alumno id_estado_sesion",
    "registro_ejercicio": "id_sesion id_rutina_ejercicio",
    "sugerencia_progresion": "id_rutina_ejercicio id_estado_sugerencia",
    "historial_progresion": "id_sugerencia id_accion_progresion",
}
# Boundary cases as (table, checked column, valid value, invalid value).
CHECK_CONSTRAINT_CASES = [
    ("nivel_alumno", "porcentaje_incremento_base", 100, 0),
    ("rutina", "fecha_fin", date(2026, 1, 1), date(2025, 12, 31)),
    ("rutina_ejercicio", "series_objetivo", 1, 0),
    ("rutina_ejercicio", "repeticiones_objetivo", 1, 0),
    ("rutina_ejercicio", "peso_sugerido", 0, -0.01),
    ("rutina_ejercicio", "rir_objetivo", 10, 11),
    ("registro_ejercicio", "series_realizadas", 0, -1),
    ("registro_ejercicio", "repeticiones_realizadas", 0, -1),
    ("registro_ejercicio", "peso_utilizado", 0, -0.01),
    ("registro_ejercicio", "rir_promedio", 0, -1),
    ("sugerencia_progresion", "peso_actual", 0, -0.01),
    ("sugerencia_progresion", "porcentaje_incremento", 0.01, 100.01),
    ("sugerencia_progresion", "peso_sugerido", 1, -0.01),
    ("historial_progresion", "peso_anterior", 0, -0.01),
    ("historial_progresion", "peso_nuevo", 0, -0.01),
]


def findings(audit, spark, data_dir, **tables):
    """Write the tables with sequential IDs starting at 1, run the audit and return its sorted findings."""
    tables_with_ids = {
        name: [
            {ALL_TABLES[name].id: row_id} | row
            for row_id, row in enumerate(table_rows, start=1)
        ]
        for name, table_rows in tables.items()
    }
    return sorted(
        collect_tuples(audit(spark, write_tables(data_dir, **tables_with_ids)))
    )


def test_detects_foreign_key_violations(spark, tmp_path):
    tables = {
        name: [{}, *({column: 77} for column in columns.split())]
        for name, columns in FOREIGN_KEY_COLUMNS.items()
    }
    tables |= dict.fromkeys(
        ["objetivo_entrenamiento", "nivel_alumno", "ejercicio"], [{}]
    )
    expected = [
        (name, n, column, 77)
        for name, columns in FOREIGN_KEY_COLUMNS.items()
        for n, column in enumerate(columns.split(), 2)
    ]
    assert findings(declared.audit_references, spark, tmp_path, **tables) == sorted(
        expected
    )


def test_detects_check_constraint_violations(spark, tmp_path):
    tables = {}
    expected = [("sugerencia_progresion", 6, "incremento_real")]
    for name, column, valid_value, invalid_value in CHECK_CONSTRAINT_CASES:
        tables.setdefault(name, []).extend(
            [{column: valid_value}, {column: invalid_value}]
        )
        expected.append((name, len(tables[name]), column))
    assert findings(declared.audit_row_checks, spark, tmp_path, **tables) == sorted(
        expected
    )


def test_detects_unique_key_violations(spark, tmp_path):
    text_keys = {
        "objetivo_entrenamiento": "nombre_objetivo",
        "nivel_alumno": "nombre_nivel",
        "ejercicio": "nombre",
    }
    text_keys |= {"coach": "email", "alumno": "email", "rutina": "nombre"}
    id_keys = {"rutina_ejercicio": "id_ejercicio", "sesion_entrenamiento": "id_alumno"}
    id_keys |= {
        "registro_ejercicio": "id_sesion",
        "historial_progresion": "id_sugerencia",
    }
    tables = {
        name: rows(column, ["ana"], ["ANA "], ["aná"], [" ana"])
        for name, column in text_keys.items()
    }
    tables |= {name: rows(column, [1], [1], [2]) for name, column in id_keys.items()}
    expected = sorted((name, row_id, 1, 2) for name in tables for row_id in (1, 2))
    assert findings(declared.audit_unique_keys, spark, tmp_path, **tables) == expected


def test_detects_multiple_active_rows_per_parent(spark, tmp_path):
    states = [(1, 1), (1, 2), (1, 1), (2, 1), (2, 3)]
    tables = {
        "rutina": rows("id_alumno id_estado_rutina", *states),
        "sugerencia_progresion": rows(
            "id_rutina_ejercicio id_estado_sugerencia", *states
        ),
    }
    assert findings(declared.audit_single_active, spark, tmp_path, **tables) == [
        (name, 1, 2, 1, 3) for name in tables
    ]


def test_detects_record_ownership_mismatch(spark, tmp_path):
    tables = {
        "rutina": [{}],
        "rutina_ejercicio": [{}],
        "sesion_entrenamiento": rows("id_alumno", [1], [5]),
    }
    tables["registro_ejercicio"] = rows("id_sesion", [1], [2])
    assert findings(consistency.audit_record_ownership, spark, tmp_path, **tables) == [
        (2, 2, 1, 5, 1, 1)
    ]


def test_detects_history_gaps(spark, tmp_path):
    tables = {
        "sugerencia_progresion": rows("id_estado_sugerencia", [1], [1], [3], [3]),
        "historial_progresion": rows("id_sugerencia", [2], [2], [3]),
    }
    assert findings(consistency.audit_history_gaps, spark, tmp_path, **tables) == [
        (2, 1, 1, "pending_with_history", 2),
        (4, 1, 3, "resolved_without_history", 0),
    ]


def test_detects_history_conflicts(spark, tmp_path):
    history_values = [(1, 1, 2), (2, 2, 1), (2, 1, 1), (1, 2, 1), (2, 2, 2)]
    history_rows = rows(
        "id_sugerencia id_accion_progresion peso_nuevo", *history_values
    )
    tables = {
        "sugerencia_progresion": rows("id_estado_sugerencia", [4], [3]),
        "historial_progresion": [
            *history_rows,
            {"fecha_resolucion": date(2025, 12, 31)},
        ],
    }
    assert findings(consistency.audit_history_conflicts, spark, tmp_path, **tables) == [
        (3, 2, "rejected_but_filed_as_approved"),
        (4, 1, "accepted_but_filed_as_rejected"),
        (5, 2, "rejection_changes_weight"),
        (6, 1, "filed_before_suggested"),
    ]


def test_detects_active_rows_with_inactive_parents(spark, tmp_path):
    tables = {
        "coach": rows("id_estado_coach", [1], [3]),
        "alumno": rows("id_coach id_estado_alumno", (1, 1), (2, 2), (2, 1)),
        "rutina": rows("id_alumno id_estado_rutina", (1, 1), (2, 2), (2, 1)),
        "rutina_ejercicio": rows("id_rutina", [1], [2]),
        "sugerencia_progresion": rows(
            "id_rutina_ejercicio id_estado_sugerencia", (1, 1), (2, 2), (2, 1)
        ),
    }
    assert findings(consistency.audit_stranded_rows, spark, tmp_path, **tables) == [
        ("alumno", 3, "coach", 2, 3),
        ("rutina", 3, "alumno", 2, 2),
        ("sugerencia_progresion", 3, "rutina", 2, 2),
    ]


def test_detects_weight_outliers(spark, tmp_path):
    tables = {"rutina_ejercicio": [{}], "sesion_entrenamiento": [{}]}
    tables["registro_ejercicio"] = rows(
        "peso_utilizado", [10], [10.01], [50], [249.99], [250]
    )
    actual = findings(consistency.audit_weight_outliers, spark, tmp_path, **tables)
    assert actual == [
        (1, 1, 1, date(2026, 1, 1), 10, 50),
        (5, 1, 1, date(2026, 1, 1), 250, 50),
    ]


def test_detects_weight_drift(spark, tmp_path):
    early, late = date(2026, 1, 1), date(2026, 2, 1)
    suggestions = [
        (1, 4, late, 60),
        (1, 4, early, 55),
        (1, 2, late, 65),
        (2, 4, early, 20),
        (2, 4, early, 25),
    ]
    tables = {
        "rutina_ejercicio": rows("peso_sugerido", [60], [20]),
        "sugerencia_progresion": rows(
            "id_rutina_ejercicio id_estado_sugerencia fecha_sugerencia peso_sugerido",
            *suggestions
        ),
    }
    assert findings(consistency.audit_weight_drift, spark, tmp_path, **tables) == [
        (2, 5, 25, 20, -5)
    ]


def test_detects_reentered_records(spark, tmp_path):
    payload = {
        "id_sesion": 1,
        "id_rutina_ejercicio": 1,
        "series": 1,
        "repeticiones": 1,
        "peso": 1,
        "rir": 1,
    }
    overrides = [{}, {"peso": 2}, {"rir": None}, {"id_sesion": 3}, {"id_sesion": None}]
    log = request_log(
        *(("insert_registro", payload | override) for override in overrides),
        ("delete_registro", payload)
    )
    records = rows("id_registro id_sesion", (1, 1), (2, 1), (3, 2))
    data_dir = write_tables(tmp_path, registro_ejercicio=records, solicitud=2 * log)
    actual = collect_tuples(reentries.audit_reentered_records(spark, data_dir))
    assert sorted(actual) == [(1, 1, 1, 3, 2, 3), (2, 1, 1, 3, 2, 3)]
