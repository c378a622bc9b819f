"""Test that work is distributed across tasks, is not recomputed, and stays bounded in long-running streams."""

import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from liftledger import limits
from liftledger.model import operations as ops
from liftledger.operators import joins
from liftledger.plans import chains
from liftledger.plans.models.acceptance import suggestion_acceptance_model
from liftledger.plans.reports.panel import coach_session_stats, build_coach_panel
from liftledger.plans.reports.publish import publish_reports
from liftledger.plans.reports.training import weight_evolution
from liftledger.plans.writes.bulk import suggestions_for
from liftledger.plans.writes.corrections import delete_records
from liftledger.plans.writes.cycle import CYCLE_OPERATIONS
from liftledger.plans.writes.runs import run_requests
from liftledger.sources.database import Database
from liftledger.streaming.monitors import ResolutionFilings
from liftledger.streaming.training import SuggestionRaiser, TraineeTotals
from liftledger.streaming.writes import RecordIntake
from tests.support.compare import collect_tuples
from tests.support.datasets import write_inbox_file, request_log, write_tables
from tests.support.events import recording

WORKOUT_FIELDS = {"series": 1, "repeticiones": 1, "peso": 1, "rir": 1}
NUM_SKEWED_ROWS = 6000


def build_independent_trainees(count):
    """Build tables where each trainee has their own level, routine, prescription and session, all with the same ID."""
    id_columns = [
        "id_nivel_alumno",
        "id_alumno",
        "id_rutina",
        "id_rutina_ejercicio",
        "id_sesion",
    ]
    rows = [
        dict.fromkeys(id_columns, key)
        | {"id_coach": key % 3 and key, "peso_sugerido": 50}
        for key in range(count)
    ]
    tables = dict.fromkeys(
        [
            "nivel_alumno",
            "alumno",
            "rutina",
            "rutina_ejercicio",
            "sesion_entrenamiento",
        ],
        rows,
    )
    return tables | {"coach": [{"id_coach": 4}]}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write data where one prescription has a third of the records and requests, and one coach a third of trainees."""
    keys = range(NUM_SKEWED_ROWS)
    records = [
        {"id_registro": key, "id_sesion": key, "id_rutina_ejercicio": key % 3 and key}
        for key in keys
    ]
    requests = [
        ("insert_registro", row | WORKOUT_FIELDS | {"id_sesion": row["id_sesion"] + 1})
        for row in records
    ]
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        **build_independent_trainees(NUM_SKEWED_ROWS),
        registro_ejercicio=records,
        sugerencia_progresion=[
            {"id_sugerencia": k, "id_rutina_ejercicio": k, "id_estado_sugerencia": 2}
            for k in keys
        ],
        solicitud=request_log(
            *requests, ("update_peso", {"id_rutina_ejercicio": 0, "peso": 60})
        ),
    )


@pytest.fixture
def salted(monkeypatch):
    """Spy on salted_join and record the hot values it receives, keyed by column."""
    salted_join = joins.salted_join
    hot_values_by_column = {}

    def salted_join_spy(df, lookup_df, keys, hot_keys, how):
        hot_values_by_column[hot_keys.column] = hot_keys.values
        return salted_join(df, lookup_df, keys, hot_keys, how)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    return hot_values_by_column


@pytest.mark.parametrize("job", ["requests", "totals"])
def test_hot_prescription_key_is_distributed_across_tasks(
    spark, skewed_dir, tmp_path, configure, job
):
    unoptimized_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    configure(
        {
            **unoptimized_conf,
            "spark.sql.shuffle.partitions": "16",
            limits.SMALL_GROUP_ROWS.key: "100",
        }
    )
    with recording(spark, tmp_path / "events") as events:
        if job == "requests":
            assert (
                run_requests(spark, skewed_dir, CYCLE_OPERATIONS)
                .applied(ops.AUTO_INSERT_SUGGESTION)
                .count()
                == 2 * NUM_SKEWED_ROWS / 3
            )
        else:
            totals_job = TraineeTotals(spark, skewed_dir)
            assert (
                totals_job.catch_up(
                    totals_job.watch(f"{skewed_dir}/registro_ejercicio.*")
                ).count()
                == NUM_SKEWED_ROWS
            )
    assert max(map(max, events.shuffled_rows_by_stage())) < 0.75 * NUM_SKEWED_ROWS / 3


def test_batch_hot_key_is_detected_regardless_of_stored_table_size(
    spark, skewed_dir, salted, configure, monkeypatch
):
    configure({limits.SMALL_GROUP_ROWS.key: "100"})
    monkeypatch.setattr(Database, "stored_bytes", lambda *_: 100 * 1024**4)
    db = Database.open(spark, skewed_dir)
    suggestions_for(db.records, db, date(2026, 7, 1))
    assert salted == {"id_rutina_ejercicio": [0]}


def test_acceptance_model_salts_join_on_hot_coach_key(
    spark, skewed_dir, salted, configure
):
    configure({limits.SMALL_GROUP_ROWS.key: "100"})
    suggestion_acceptance_model(spark, skewed_dir)
    assert salted == {"id_coach": [0]}


def test_weight_evolution_is_lazy_and_delete_result_does_not_rescan_records(
    spark, messy_dir, tmp_path
):
    with recording(spark, tmp_path / "events") as events:
        weight_evolution(spark, messy_dir)
    assert events.n_jobs() == 0
    assert not any(
        "registro_ejercicio" in path
        for path in delete_records(spark, messy_dir).inputFiles()
    )


def test_publish_reports_samples_each_column_once(
    spark, messy_dir, configure, monkeypatch
):
    configure({limits.SALTED_TABLE_BYTES.key: "0"})
    sample_counts = Counter()
    monkeypatch.setattr(
        chains,
        "find_hot_values",
        lambda df, column, _: sample_counts.update([(df.columns[0], column)]),
    )
    publish_reports(spark, messy_dir)
    assert set(sample_counts.values()) == {1}


def test_single_coach_panel_filters_records_before_aggregation(spark, skewed_dir):
    stats_df = build_coach_panel(spark, skewed_dir, coach_id=4).session_stats
    assert collect_tuples(stats_df) == collect_tuples(
        coach_session_stats(spark, skewed_dir).filter("id_coach = 4")
    )
    plan = stats_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(
        r"Aggregate \[id_sesion.*\n(.*Project.*\n)?.*Join LeftSemi, \(id_sesion", plan
    )


@pytest.mark.parametrize(
    "kind", [RecordIntake, SuggestionRaiser, TraineeTotals, ResolutionFilings]
)
def test_rows_scanned_per_micro_batch_do_not_grow(
    spark, tmp_path, inbox, configure, kind
):
    configure({limits.FILTERED_TABLE_BYTES.key: "0"})
    num_batches, batch_size = 6, 50
    job = kind(
        spark,
        write_tables(
            tmp_path / "tables", **build_independent_trainees(num_batches * batch_size)
        ),
    )
    for batch in range(num_batches):
        id_columns = [
            "id_solicitud",
            "id_registro",
            "id_sesion",
            "id_rutina_ejercicio",
            "id_sugerencia",
        ]
        operation = (
            "resolver_sugerencia" if kind is ResolutionFilings else "insert_registro"
        )
        payload = WORKOUT_FIELDS | {
            "operacion": operation,
            "recibida_en": datetime(2026, 7, 1) + timedelta(days=2 * batch),
        }
        write_inbox_file(
            inbox,
            job.source,
            [
                payload | dict.fromkeys(id_columns, key)
                for key in range(batch * batch_size, (batch + 1) * batch_size)
            ],
        )
    with recording(spark, tmp_path / "events") as events:
        assert (
            job.catch_up(job.watch(str(inbox), files_per_batch=1)).count()
            == num_batches * batch_size
        )
    rows_scanned = events.scanned_rows_by_micro_batch()
    assert len(rows_scanned) == num_batches and max(rows_scanned[3:]) <= rows_scanned[2]
