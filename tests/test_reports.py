"""Test named views, parameters and report-writing jobs. Report rows are validated against reference SQL."""

from datetime import date
from pathlib import Path

import pytest
from liftledger.plans.reports.catalogs import goals
from liftledger.plans.reports.panel import coach_panel, coach_trainee_followup
from liftledger.plans.reports.progression import pending_suggestions_by_coach_name
from liftledger.plans.reports.publish import publish_reports
from liftledger.reference_sql import load_reference_sql
from tests.support.compare import collect_tuples, assert_same_rows, run_sql
from tests.support.datasets import rows, write_tables

REFERENCE_SQL = load_reference_sql()


def test_coach_name_search_treats_wildcards_as_literals(spark, tmp_path):
    parent_tables = dict.fromkeys(
        ["nivel_alumno", "ejercicio", "alumno", "rutina", "rutina_ejercicio"], [{}]
    )
    data_dir = write_tables(
        tmp_path, **parent_tables, coach=[{"nombre": "A_b"}], sugerencia_progresion=[{}]
    )
    counts = {
        text: pending_suggestions_by_coach_name(spark, data_dir, text).count()
        for text in ("a_B x", "a%", "__b")
    }
    assert counts == {"a_B x": 1, "a%": 0, "__b": 0}


def test_unknown_goal_returns_no_rows(spark, messy_dir):
    assert goals(spark, messy_dir, goal_id=5000).isEmpty()


@pytest.mark.parametrize(
    ("never_trained_first", "order"), [(False, [(2,), (1,)]), (True, [(1,), (2,)])]
)
def test_followup_order_respects_never_trained_first(
    spark, tmp_path, never_trained_first, order
):
    data_dir = write_tables(
        tmp_path,
        coach=[{}],
        nivel_alumno=[{}],
        alumno=rows("id_alumno", [1], [2]),
        sesion_entrenamiento=[{"id_alumno": 2}],
    )
    followup_df = coach_trainee_followup(
        spark, data_dir, never_trained_first=never_trained_first
    )
    assert collect_tuples(followup_df.orderBy("place"), "id_alumno") == order


def test_coach_panel_writes_all_three_reports(
    spark, messy_dir, output_dir, as_if_large
):
    coach_panel(spark, messy_dir, output_dir)
    reports = {
        "cards": "coach_panel",
        "followup": "coach_trainee_followup",
        "session_stats": "coach_session_stats",
    }
    for subdir, name in reports.items():
        expected = run_sql(REFERENCE_SQL[name], messy_dir).to_pylist()
        assert_same_rows(spark.read.parquet(f"{output_dir}/panel/{subdir}"), expected)
