"""Test approximations and edge cases in analytics jobs. Exact results are checked against reference SQL elsewhere."""

from decimal import Decimal

import pytest

from liftledger.plans.analytics.accounts import linked_trainee_accounts
from liftledger.plans.analytics.norms import approx_exercise_reach
from liftledger.plans.analytics.weights import progression_steps_to_goal
from tests.support.compare import collect_tuples, query_tuples
from tests.support.datasets import rows, write_tables
from tests.support.serial import increase_weight


def test_exercise_reach_approximates_exact_count(spark, data_dir):
    query = """
        SELECT id_ejercicio, label, count(*) AS records, count(DISTINCT id_alumno) AS trainees
        FROM (SELECT *, unnest([strftime(fecha, '%Y-%m'), 'all']) AS label FROM sesion_entrenamiento)
        JOIN registro_ejercicio USING (id_sesion) JOIN rutina_ejercicio USING (id_rutina_ejercicio)
        GROUP BY ALL ORDER BY ALL
    """
    exact = query_tuples(query, data_dir)
    estimated = sorted(collect_tuples(approx_exercise_reach(spark, data_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03, abs=1
    )


def test_exercise_reach_ignores_order_and_duplicates_above_sketch_size(spark, tmp_path):
    trainee_ids = list(range(40_000))

    def compute_estimates(subdir, session_ids):
        data_dir = write_tables(
            tmp_path / subdir,
            rutina_ejercicio=[{}],
            sesion_entrenamiento=rows(
                "id_sesion id_alumno", *zip(trainee_ids, trainee_ids)
            ),
            registro_ejercicio=rows("id_registro id_sesion", *enumerate(session_ids)),
        )
        return {
            n_trainees
            for (n_trainees,) in collect_tuples(
                approx_exercise_reach(spark, data_dir), "n_trainees"
            )
        }

    (estimate,) = compute_estimates("once", trainee_ids) | compute_estimates(
        "repeated", trainee_ids[::-1] + trainee_ids[::3]
    )
    assert estimate == pytest.approx(len(trainee_ids), rel=0.03)


def test_steps_to_goal_has_no_iteration_limit_and_stops_at_weight_bounds(
    spark, tmp_path
):
    percentage = Decimal("0.01")
    start_weights = [Decimal(weight) for weight in ("49.99", "99.99", "9990.00")]
    data_dir = write_tables(
        tmp_path,
        nivel_alumno=[{"porcentaje_incremento_base": percentage}],
        alumno=[{}],
        rutina=[{}],
        rutina_ejercicio=rows(
            "id_rutina_ejercicio peso_sugerido", *enumerate(start_weights)
        ),
    )

    def simulate_progression(start_weight):
        steps, weight = 0, start_weight
        while 2 * weight < 3 * start_weight and (
            next_weight := increase_weight(weight, percentage)
        ):
            steps, weight = steps + 1, next_weight
        return start_weight, steps, weight, 2 * weight >= 3 * start_weight

    result = collect_tuples(
        progression_steps_to_goal(spark, data_dir).drop("id_rutina_ejercicio")
    )
    assert sorted(result) == [
        simulate_progression(start_weight) for start_weight in start_weights
    ]
    assert sorted(row[1] for row in result) == [0, 9, 5000]


def test_accounts_link_transitively_by_alternating_email_and_name(spark, tmp_path):
    chain = [
        {"id_alumno": 100 - n, "email": f"e{n // 2}", "nombre": f"n{(n + 1) // 2}"}
        for n in range(20)
    ]
    same_name_other_coach = {
        "id_alumno": 1,
        "email": "other",
        "nombre": "N3 ",
        "id_coach": 2,
    }
    result_df = linked_trainee_accounts(
        spark, write_tables(tmp_path, alumno=[*chain, same_name_other_coach])
    )
    assert sorted(collect_tuples(result_df)) == [
        (1, 1, 1),
        *((trainee_id, 81, 20) for trainee_id in range(81, 101)),
    ]
