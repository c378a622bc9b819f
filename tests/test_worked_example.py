"""Test jobs against hand-calculated results for a small gym dataset of ten trainees."""

from datetime import date
from decimal import Decimal

import pytest

from liftledger.plans.reports import catalogs, people, progression, training
from liftledger.plans.reports.panel import build_coach_panel
from liftledger.plans.writes.bulk import generate_suggestions
from liftledger.plans.writes.cycle import apply_progressions
from tests.support.compare import collect_tuples
from tests.support.datasets import request_log, rows, write_tables


def numbered(columns, *values):
    """Build rows whose first column is a sequential ID starting at 1."""
    return rows(
        columns, *((row_id, *row) for row_id, row in enumerate(values, start=1))
    )


def june_date(day):
    return date(2025, 6, day)


@pytest.fixture(scope="module")
def gym(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("gym"),
        nivel_alumno=numbered(
            "id_nivel_alumno porcentaje_incremento_base", [7.5], [5], [2.5]
        ),
        ejercicio=numbered(
            "id_ejercicio nombre",
            *([f"Exercise {exercise_id}"] for exercise_id in range(1, 13)),
        ),
        coach=[{"id_coach": coach_id} for coach_id in range(1, 11)],
        alumno=numbered(
            "id_alumno id_coach id_nivel_alumno",
            *[
                (1, 3),
                (1, 2),
                (2, 1),
                (3, 2),
                (4, 3),
                (5, 1),
                (6, 2),
                (8, 3),
                (9, 1),
                (10, 2),
            ],
        ),
        rutina=numbered(
            "id_rutina id_alumno id_estado_rutina",
            (1, 2),
            (2, 2),
            *((n, 1) for n in range(1, 11)),
        ),
        rutina_ejercicio=numbered(
            "id_rutina_ejercicio id_rutina id_ejercicio series_objetivo repeticiones_objetivo peso_sugerido"
            " rir_objetivo",
            *[(3, 1, 4, 5, 100, 2), (3, 2, 4, 5, 82.5, 2), (3, 3, 3, 5, 120, 2)],
            *[
                (4, 1, 4, 8, 70, 2),
                (4, 2, 4, 8, 55, 2),
                (5, 8, 3, 1, 0, 0),
                (5, 9, 3, 12, 10, 3),
            ],
            *[
                (6, 7, 4, 10, 50, 2),
                (6, 1, 3, 10, 40, 3),
                (7, 3, 4, 4, 150, 1),
                (7, 4, 4, 6, 60, 2),
            ],
            *[(8, 3, 3, 10, 40, 3), (8, 5, 3, 10, 40, 3)],
            *[(9, 10, 4, 10, 40, 2), (9, 11, 3, 12, 15, 2), (9, 12, 3, 12, 12.5, 2)],
            *[(10, 1, 5, 3, 140, 1), (10, 2, 5, 3, 115, 1), (10, 3, 4, 3, 180, 1)],
            *[(11, 6, 4, 8, 0, 2), (11, 5, 3, 12, 30, 3), (11, 11, 3, 12, 12.5, 2)],
            *[(12, 7, 4, 12, 40, 2), (12, 8, 3, 1, 0, 0)],
        ),
        sesion_entrenamiento=numbered(
            "id_sesion id_alumno id_estado_sesion fecha",
            *[
                (1, 1, date(2025, 5, 15)),
                (8, 1, date(2025, 5, 20)),
                (1, 1, june_date(1)),
                (2, 1, june_date(2)),
            ],
            *[
                (3, 1, june_date(2)),
                (4, 2, june_date(3)),
                (5, 1, june_date(3)),
                (6, 1, june_date(4)),
            ],
            *[
                (7, 2, june_date(4)),
                (8, 1, june_date(5)),
                (9, 1, june_date(5)),
                (10, 3, june_date(6)),
            ],
        ),
        registro_ejercicio=numbered(
            "id_registro id_sesion id_rutina_ejercicio series_realizadas repeticiones_realizadas peso_utilizado"
            " rir_promedio",
            *[(1, 1, 4, 5, 100, 2), (1, 2, 4, 5, 80, 2), (2, 17, 5, 3, 140, 1)],
            *[(3, 1, 4, 5, 100, 1), (3, 2, 4, 5, 80, 1), (3, 3, 3, 5, 120, 2)],
            *[
                (4, 4, 4, 8, 70, 2),
                (4, 5, 4, 8, 55, 2),
                (5, 6, 3, 1, 0, 0),
                (5, 7, 3, 12, 10, 3),
            ],
            *[(6, 8, 4, 10, 50, 2), (7, 10, 4, 4, 150, 1), (7, 11, 4, 6, 60, 2)],
            *[(8, 12, 3, 10, 40, 3), (8, 13, 3, 10, 40, 3), (9, 14, 4, 10, 40, 2)],
            *[
                (10, 17, 5, 3, 142.5, 0),
                (10, 18, 5, 3, 112.5, 1),
                (10, 19, 4, 3, 182.5, 1),
            ],
            *[(11, 20, 4, 8, 0, 2), (11, 21, 3, 12, 30, 3)],
        ),
        sugerencia_progresion=numbered(
            "id_sugerencia id_rutina_ejercicio id_estado_sugerencia fecha_sugerencia peso_sugerido",
            *[
                (1, 1, june_date(6), 102.5),
                (17, 1, june_date(6), 145),
                (3, 2, june_date(1), 122.5),
                (5, 2, june_date(6), 57.5),
            ],
            *[
                (10, 3, june_date(6), 155),
                (12, 3, june_date(7), 42.5),
                (4, 1, june_date(7), 75),
                (8, 1, june_date(8), 52.5),
            ],
            *[(18, 4, june_date(10), 115), (2, 4, june_date(10), 82.5)],
        ),
        historial_progresion=numbered(
            "id_historial id_sugerencia id_accion_progresion fecha_resolucion peso_anterior peso_nuevo",
            *[
                (3, 1, june_date(6), 120, 122.5),
                (4, 1, june_date(11), 55, 57.5),
                (5, 2, june_date(6), 150, 150),
            ],
            *[
                (6, 2, june_date(11), 40, 40),
                (9, 1, june_date(11), 110, 115),
                (10, 1, june_date(11), 80, 82.5),
            ],
        ),
        solicitud=request_log(
            ("resolver_sugerencia", {"id_sugerencia": 7, "estado": 4})
        ),
    )


def test_session_volumes(spark, gym):
    expected_volumes = [
        3600,
        2100,
        5400,
        4000,
        360,
        2000,
        3840,
        2400,
        1600,
        6015,
        1080,
        0,
    ]
    actual = collect_tuples(
        training.session_volume(spark, gym), "id_sesion", "volumen_kg"
    )
    assert sorted(actual) == list(enumerate(expected_volumes, start=1))


def test_trainee_volume_ranking(spark, gym):
    ranking = collect_tuples(
        training.trainee_volume_ranking(spark, gym),
        "id_alumno",
        "total_sesiones",
        "volumen_total_kg",
    )
    assert ranking[:3] == [(1, 2, 9000), (8, 2, 8115), (2, 1, 4000)]
    assert [row[0] for row in ranking[3:]] == [5, 6, 4, 7, 9, 3, 10]


def test_top_exercises(spark, gym):
    top_by_volume = collect_tuples(
        catalogs.top_exercises_by_average_volume(spark, gym),
        "id_ejercicio",
        "volumen_promedio_kg",
    )
    assert top_by_volume == [
        (1, 2095.5),
        (7, 2000),
        (3, 1897.5),
        (2, Decimal("1661.88")),
        (10, 1600),
    ]
    most_prescribed = collect_tuples(
        catalogs.top_prescribed_exercises(spark, gym),
        "id_ejercicio",
        "veces_prescripto",
    )
    assert most_prescribed == [(1, 4), (3, 4), (2, 3), (5, 2), (7, 2)]


@pytest.mark.parametrize(
    ("run_date", "idle"), [(date(2025, 7, 1), []), (date(2025, 7, 4), [1, 2, 3, 4, 5])]
)
def test_inactive_trainees_depend_on_run_date(spark, gym, run_date, idle):
    assert [
        row[0] for row in collect_tuples(people.inactive_trainees(spark, gym, run_date))
    ] == idle


def test_weight_series_and_history_for_single_trainee(spark, gym):
    series_df = training.weight_series(spark, gym, trainee_id=1, exercise="exercise 1")
    assert collect_tuples(series_df) == [
        (1, date(2025, 5, 15), 100, 4, 5, 2, "-"),
        (4, june_date(1), 100, 4, 5, 1, "-"),
    ]
    history_df = progression.history_of_trainee(spark, gym, trainee_id=1)
    assert collect_tuples(history_df, "seq", "id_historial", "diferencia_kg") == [
        (1, 6, 2.5),
        (2, 1, 2.5),
    ]
    assert progression.history_of_trainee(spark, gym, trainee_id=99).isEmpty()


def test_panel_for_single_coach(spark, gym):
    card_df, followup_df, session_stats_df = build_coach_panel(
        spark, gym, coach_id=1, run_date=date(2025, 7, 4)
    )
    assert collect_tuples(card_df, "id_coach", "total_alumnos_activos") == [(1, 2)]
    assert collect_tuples(
        followup_df, "id_alumno", "sugerencias_pendientes", "dias_sin_sesion"
    ) == [(1, 1, 33), (2, 1, 32)]
    assert collect_tuples(session_stats_df) == [
        (1, "Completa", 3, 13000, Decimal("4333.33"))
    ]


def test_panel_returns_card_for_coach_without_trainees_and_raises_for_unknown_coach(
    spark, gym
):
    assert [df.count() for df in build_coach_panel(spark, gym, coach_id=7)] == [1, 0, 0]
    with pytest.raises(LookupError):
        build_coach_panel(spark, gym, coach_id=99)


def test_generates_suggestions_from_all_records(spark, gym):
    suggestions = collect_tuples(
        generate_suggestions(spark, gym), "id_rutina_ejercicio", "peso_sugerido"
    )
    assert {
        prescription_id: float(weight) for prescription_id, weight in suggestions
    } == {
        **{2: 84.56, 3: 123.00, 5: 57.75, 7: 10.75, 10: 153.75, 11: 61.50},
        **{12: 43.00, 13: 43.00, 14: 42.00, 18: 117.88, 19: 184.50, 21: 32.25},
    }


def test_applying_suggestion_updates_only_its_prescription_weight(spark, gym):
    assert collect_tuples(
        apply_progressions(spark, gym).filter("weight_before <> peso_sugerido")
    ) == [(4, 70, 75, 7)]
