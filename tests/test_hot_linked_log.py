"""Tests for linked requests skewed on a single row, email, owner or prescription.

Hot keys must be distributed across tasks and produce the same outcomes as a serial run.
All names and emails are synthetic.
"""

import random
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from liftledger import limits
from liftledger.functions.metrics import next_progression_weight
from liftledger.model.operations import ALL_OPERATIONS, LINKED_LOG
from liftledger.operators.scans import scan_components
from liftledger.plans.writes.loops import compute_next_weight
from liftledger.streaming.writes import ProgressionCycle
from tests.support.compare import collect_tuples, assert_same_rows
from tests.support.datasets import write_inbox_file, request_log, write_tables
from tests.support.events import recording

NUM_ROWS = 1500
NAME_FIELDS = {"nombre": "a", "apellido": "b"}
WORKOUT_FIELDS = {"series": 1, "repeticiones": 1, "peso": 1, "rir": 1}


def test_scan_handles_sequentially_dependent_steps(spark, configure):
    def apply_step(step, state):
        # The state key to increment depends on the value of another key.
        total = state["total"] = (state["total"] * 3 + step["id"]) % 1000
        state[f"visits {total % 3}"] = visits = (state[f"visits {total % 3}"] or 0) + 1
        return {"id": step["id"], "total": total, "visits": visits}

    steps_df = spark.range(90).selectExpr(
        "id", "0L AS circle", "'total' AS cell", "'5' AS guess"
    )
    initial_state_df = spark.sql("SELECT 0L AS circle, 'total' AS cell, '7' AS value")
    configure({limits.SMALL_GROUP_ROWS.key: "0", "spark.sql.shuffle.partitions": "3"})
    serial_state = {"total": 7} | {f"visits {i}": 0 for i in range(3)}
    expected = [apply_step({"id": step_id}, serial_state) for step_id in range(90)]
    assert_same_rows(
        scan_components(
            steps_df,
            initial_state_df,
            "id",
            apply_step,
            "id long, total long, visits long",
        ),
        expected,
    )


def test_compute_next_weight_matches_column_expression(spark):
    weights = ["-1", "0", "0.10", "0.20", "82.50", "115", "9756.09", "9756.10"]
    percentages = ["-250", "0", "2.5", "150"]
    cases = list(product(map(Decimal, weights), map(Decimal, percentages)))
    df = spark.createDataFrame(cases, "weight decimal(6,2), percentage decimal(5,2)")
    assert collect_tuples(
        df, next_progression_weight(F.col("weight"), F.col("percentage"))
    ) == [(compute_next_weight(*c),) for c in cases]


def test_single_request_micro_batch_runs_few_spark_jobs(spark, tmp_path, inbox):
    parent_tables = dict.fromkeys(
        ["nivel_alumno", "alumno", "rutina", "sesion_entrenamiento"], [{}]
    )
    job = ProgressionCycle(
        spark,
        write_tables(
            tmp_path / "tables",
            **parent_tables,
            rutina_ejercicio=[{"peso_sugerido": 50}],
        ),
    )
    insert_request = "insert_registro", {
        "clave": 1,
        "id_sesion": 1,
        "id_rutina_ejercicio": 1,
        **WORKOUT_FIELDS,
    }
    for request in request_log(
        insert_request, ("resolver_sugerencia", {"ref_sugerencia": 1, "estado": 4})
    ):
        write_inbox_file(inbox, LINKED_LOG, [request])
        with recording(spark, tmp_path / request["operacion"]) as events:
            result_df = job.catch_up(job.watch(str(inbox)))
        assert events.n_jobs() < 40
    assert collect_tuples(result_df, "id_solicitud", "resolved_by") == [(1, 2)]
    assert collect_tuples(job.current_tables().prescriptions, "peso_sugerido") == [
        (50.5,)
    ]
