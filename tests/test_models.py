"""Tests that models are accurate on holdout data and free of data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftledger.defaults import HOLDOUT_START
from liftledger.plans.models import acceptance
from liftledger.plans.models.acceptance import suggestion_acceptance_model
from liftledger.plans.models.inactivity import inactivity_risk_model
from liftledger.plans.models.percentages import learn_level_percentages
from liftledger.plans.models.tastes import exercise_recommendations, trainee_segments
from tests.support.compare import collect_tuples, run_sql, query_tuples
from tests.support.datasets import read_tables, rows, write_tables


def compute_roc_auc(labeled_scores):
    positives, negatives = (
        np.array([score for label, score in labeled_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


def test_acceptance_model_ranks_holdout_suggestions_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = collect_tuples(suggestion_acceptance_model(spark, sample_dir))
    labeled_scores = [
        (accepted, p) for _, accepted, p in predictions if accepted is not None
    ]
    assert compute_roc_auc(labeled_scores) >= 0.7
    assert np.mean([p - accepted for accepted, p in labeled_scores]) == pytest.approx(
        0, abs=0.04
    )

    modified_tables = read_tables(sample_dir)
    for suggestion in modified_tables["sugerencia_progresion"]:
        if suggestion["fecha_sugerencia"] >= HOLDOUT_START:
            suggestion["id_estado_sugerencia"] = 3
    for prescription in modified_tables["rutina_ejercicio"]:
        prescription["peso_sugerido"] = 1
    rescored_df = suggestion_acceptance_model(
        spark, write_tables(tmp_path, **modified_tables)
    )
    assert dict(collect_tuples(rescored_df, "id_sugerencia", "p_accept")) == {
        key: p for key, _, p in predictions
    }


def test_inactivity_model_predicts_churn_without_temporal_leakage(
    spark, sample_dir, tmp_path
):
    cutoff = date(2026, 6, 1)
    predictions = collect_tuples(inactivity_risk_model(spark, sample_dir))
    labels_query = """
        SELECT id_alumno, NOT bool_or(fecha BETWEEN '2026-06-01' AND '2026-06-30') AS idle
        FROM sesion_entrenamiento JOIN alumno USING (id_alumno)
        GROUP BY ALL HAVING bool_or(fecha BETWEEN '2026-05-02' AND '2026-05-31')
    """
    assert sorted(row[:2] for row in predictions) == sorted(
        query_tuples(labels_query, sample_dir)
    )
    assert compute_roc_auc([row[1:] for row in predictions]) >= 0.8

    modified_tables = read_tables(sample_dir)
    modified_tables["sesion_entrenamiento"] = [
        row for row in modified_tables["sesion_entrenamiento"] if row["fecha"] < cutoff
    ]
    modified_tables["alumno"] = [
        row | {"id_estado_alumno": 2} for row in modified_tables["alumno"]
    ]
    rescored_df = inactivity_risk_model(
        spark, write_tables(tmp_path, **modified_tables)
    )
    assert dict(collect_tuples(rescored_df, "id_alumno", "p_idle")) == {
        key: p for key, _, p in predictions
    }


@pytest.mark.parametrize("model", [suggestion_acceptance_model, inactivity_risk_model])
def test_probabilities_stay_in_range_on_messy_tables(spark, messy_dir, model):
    probabilities = [row[-1] for row in collect_tuples(model(spark, messy_dir))]
    assert probabilities and all(0 <= p <= 1 for p in probabilities)


def test_segments_are_compact_and_assign_trainees_to_nearest_centroid(
    spark, sample_dir
):
    query = """
        SELECT id_alumno, grupo_muscular
        FROM registro_ejercicio JOIN sesion_entrenamiento USING (id_sesion)
        JOIN rutina_ejercicio USING (id_rutina_ejercicio) JOIN ejercicio USING (id_ejercicio)
    """
    counts = (
        run_sql(query, sample_dir)
        .to_pandas()
        .value_counts()
        .unstack(fill_value=0)
        .sort_index()
    )
    result = trainee_segments(spark, sample_dir).orderBy("id_alumno").toArrow()
    assert result["id_alumno"].to_pylist() == list(counts.index)
    assert result["n_records"].to_pylist() == list(counts.sum(axis=1))

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    segments = result["segment"].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((profiles[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.98
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.55 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_segment_count_does_not_exceed_distinct_profiles(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ejercicio=rows(
            "id_ejercicio grupo_muscular", (1, "a.b`"), (2, "A.B`"), (3, "id_alumno")
        ),
        rutina_ejercicio=rows(
            "id_rutina_ejercicio id_ejercicio", (1, 1), (2, 2), (3, 3)
        ),
        sesion_entrenamiento=rows(
            "id_sesion id_alumno", (1, 1), (2, 2), (3, 3), (4, 4)
        ),
        registro_ejercicio=rows(
            "id_registro id_sesion id_rutina_ejercicio",
            (1, 1, 1),
            (2, 2, 2),
            (3, 3, 3),
            (4, 4, 1),
        ),
    )
    segments = dict(
        collect_tuples(trainee_segments(spark, data_dir), "id_alumno", "segment")
    )
    assert segments[1] == segments[4] and len(set(segments.values())) == 3


def get_known_and_future_exercises(data_dir):
    query = "FROM rutina_ejercicio JOIN rutina USING (id_rutina) SEMI JOIN ejercicio USING (id_ejercicio)"
    known, future = defaultdict(set), defaultdict(set)
    for row in run_sql(query, data_dir).to_pylist():
        (known if row["fecha_inicio"] < HOLDOUT_START else future)[
            row["id_alumno"]
        ].add(row["id_ejercicio"])
    return known, future


def get_validated_recommendations(spark, data_dir):
    """Return recommendations by trainee, asserting that each gets five unseen exercises, or all if fewer remain."""
    known, _ = get_known_and_future_exercises(data_dir)
    catalog = {row["id_ejercicio"] for row in read_tables(data_dir)["ejercicio"]}
    recommended = defaultdict(list)
    for trainee, rank, exercise in sorted(
        collect_tuples(exercise_recommendations(spark, data_dir))
    ):
        recommended[trainee].append(exercise)
        assert rank == len(recommended[trainee])
    assert recommended.keys() <= known.keys()
    for trainee, exercises in known.items():
        assert len(recommended[trainee]) == len(
            set(recommended[trainee]) & (catalog - exercises)
        )
        assert len(recommended[trainee]) == min(5, len(catalog - exercises))
    return recommended


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    known, future = get_known_and_future_exercises(sample_dir)
    trainee_counts = Counter(
        exercise for exercises in known.values() for exercise in exercises
    )
    by_popularity = sorted(
        trainee_counts, key=lambda exercise: (-trainee_counts[exercise], exercise)
    )
    baseline = {
        trainee: [exercise for exercise in by_popularity if exercise not in seen][:5]
        for trainee, seen in known.items()
    }

    def count_hits(recommended):
        return sum(
            len(future[trainee].intersection(exercises))
            for trainee, exercises in recommended.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, sample_dir)
    ) > 1.2 * count_hits(baseline)


def test_returns_fewer_recommendations_only_when_catalog_is_exhausted(spark, tmp_path):
    # Trainee 1 was prescribed four of the seven exercises, one of them twice. Exercise 7 has never been prescribed.
    prescriptions = rows(
        "id_rutina id_ejercicio",
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (1, 99),
        (2, 5),
        (3, 6),
    )
    data_dir = write_tables(
        tmp_path,
        ejercicio=[{"id_ejercicio": exercise} for exercise in range(1, 8)],
        rutina=rows("id_rutina id_alumno", (1, 1), (2, 2), (3, 3)),
        rutina_ejercicio=[
            row | {"id_rutina_ejercicio": row_id}
            for row_id, row in enumerate(prescriptions)
        ],
    )
    assert get_validated_recommendations(spark, data_dir)[1] == [5, 6, 7]


def test_level_percentages_recover_synthetic_ground_truth(spark, tmp_path):
    # Completion probability starts at 90% and drops 2 or 5 points per 1% increase, reaching 70% at 10% and 4%.
    drop_per_point = {1: 0.02, 2: 0.05}
    rng = random.Random(1)
    tables = defaultdict(list)
    for key in range(12_000):
        level, increase = key % 2 + 1, rng.randint(1, 16)
        completed = rng.random() < 0.9 - drop_per_point[level] * increase
        ids = dict.fromkeys(
            ["id_rutina_ejercicio", "id_sugerencia", "id_historial", "id_registro"], key
        )
        tables["rutina_ejercicio"].append(ids | {"id_rutina": level})
        tables["sugerencia_progresion"].append(ids | {"id_estado_sugerencia": 4})
        tables["historial_progresion"].append(
            ids | {"peso_anterior": 100, "peso_nuevo": 100 + increase}
        )
        attempt = {
            "id_sesion": level,
            "peso_utilizado": 100 + increase,
            "series_realizadas": int(completed),
        }
        later_success = attempt | {
            "id_registro": -key - 1,
            "id_sesion": level + 2,
            "series_realizadas": 1,
        }
        tables["registro_ejercicio"] += [ids | attempt, ids | later_success]
    first_day = date(2026, 2, 1)
    later_day = date(2026, 2, 8)
    data_dir = write_tables(
        tmp_path,
        nivel_alumno=rows(
            "id_nivel_alumno porcentaje_incremento_base", (1, 5), (2, 5), (3, 5)
        ),
        alumno=rows("id_alumno id_nivel_alumno", (1, 1), (2, 2)),
        rutina=rows("id_rutina id_alumno", (1, 1), (2, 2)),
        sesion_entrenamiento=rows(
            "id_sesion id_alumno fecha",
            (1, 1, first_day),
            (2, 2, first_day),
            (3, 1, later_day),
            (4, 2, later_day),
        ),
        **tables,
    )
    result_df = learn_level_percentages(spark, data_dir)
    estimates = collect_tuples(
        result_df, "n_increases", "is_learned", "learned_pct", "low_pct", "high_pct"
    )
    assert all(
        low < true_pct < high < low + 2
        for (*_, low, high), true_pct in zip(estimates, [10, 4])
    )
    assert [row[:2] for row in estimates] == [(6000, True), (6000, True), (0, False)]
    assert [float(row[2]) for row in estimates] == pytest.approx([10, 4, 5], abs=0.75)


def test_weight_reduction_after_increase_counts_as_not_sustained(spark, tmp_path):
    same_day = date(2026, 1, 1)
    next_session_day = date(2026, 1, 3)
    later_day = date(2026, 1, 9)
    records = [
        (1, 1, 1, 55),
        (2, 2, 1, 50),
        (3, 3, 1, 55),
        (4, 2, 2, 57.5),
        (5, 4, 3, 55),
    ]
    data_dir = write_tables(
        tmp_path,
        **dict.fromkeys(["nivel_alumno", "alumno", "rutina"], [{}]),
        rutina_ejercicio=rows("id_rutina_ejercicio", [1], [2], [3]),
        sugerencia_progresion=[
            {
                "id_sugerencia": key,
                "id_rutina_ejercicio": key,
                "id_estado_sugerencia": 4,
            }
            for key in (1, 2, 3)
        ],
        historial_progresion=[
            {
                "id_historial": key,
                "id_sugerencia": key,
                "peso_anterior": 50,
                "peso_nuevo": 55,
            }
            for key in (1, 2, 3)
        ],
        sesion_entrenamiento=rows(
            "id_sesion id_alumno fecha",
            (1, 1, same_day),
            (2, 1, next_session_day),
            (3, 1, later_day),
            (4, 2, next_session_day),
        ),
        registro_ejercicio=rows(
            "id_registro id_sesion id_rutina_ejercicio peso_utilizado", *records
        ),
    )
    result_df = learn_level_percentages(spark, data_dir)
    assert collect_tuples(
        result_df, "n_increases", "pct_sustained", "is_learned", "low_pct"
    ) == [(2, 50, False, None)]


def test_acceptance_model_encodes_unknown_exercises_as_separate_category(
    spark, tmp_path
):
    # The approval rate is 90% for unknown exercises and 10% otherwise.
    training_rows = [
        (
            key,
            key % 2 + 1,
            2 if (key % 20 > 1) == (key % 2 == 1) else 3,
            date(2026, 1, 1),
        )
        for key in range(400)
    ]
    columns = "id_sugerencia id_rutina_ejercicio id_estado_sugerencia fecha_sugerencia"
    data_dir = write_tables(
        tmp_path,
        **dict.fromkeys(["ejercicio", "alumno", "rutina"], [{}]),
        rutina_ejercicio=rows("id_rutina_ejercicio id_ejercicio", (1, 1), (2, 99)),
        sugerencia_progresion=rows(
            columns,
            *training_rows,
            (-1, 1, 1, HOLDOUT_START),
            (-2, 2, 1, HOLDOUT_START),
        ),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            acceptance, "fit_probability", lambda *_: F.exp("odds_tipo_ejercicio")
        )
        odds = dict(
            collect_tuples(
                suggestion_acceptance_model(spark, data_dir),
                "id_sugerencia",
                "p_accept",
            )
        )
    assert odds == pytest.approx({-1: 25 / 185, -2: 185 / 25})


def test_inactivity_model_trains_on_full_session_history(spark, tmp_path):
    # Fifty trainees have a single session in 2020 and no later activity.
    sessions = [(key, key, date(2020, 3, 1)) for key in range(50)] + [
        (50, 50, date(2026, 5, 20))
    ]
    data_dir = write_tables(
        tmp_path,
        alumno=[{"id_alumno": key} for key in range(51)],
        sesion_entrenamiento=rows("id_sesion id_alumno fecha", *sessions),
    )
    assert collect_tuples(inactivity_risk_model(spark, data_dir)) == [
        (50, True, 51 / 52)
    ]
