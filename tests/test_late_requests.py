"""Tests that a late-arriving request never overwrites a newer one, regardless of operation."""

from datetime import date

import pytest

from liftledger.model import operations as ops
from liftledger.plans.writes.gate import append_session_batches
from liftledger.plans.writes.runs import run_requests
from liftledger.sources.database import Database
from liftledger.streaming.writes import ProgressionCycle
from tests.support.compare import collect_tuples
from tests.support.datasets import write_inbox_file, write_rows, write_tables

APPLIED_REQUEST = {
    "id_solicitud": 10,
    "operacion": "resolver_sugerencia",
    "id_sugerencia": 1,
    "estado": 4,
}
LATE_WEIGHT_UPDATE = {
    "id_solicitud": 5,
    "operacion": "update_peso",
    "id_rutina_ejercicio": 1,
    "peso": 50,
}


@pytest.fixture
def data_dir(tmp_path):
    logs = dict.fromkeys(["solicitud", "solicitud_enlazada"], [APPLIED_REQUEST])
    suggestions = [{"peso_sugerido": 60}]
    return write_tables(
        tmp_path / "tables",
        rutina_ejercicio=[{}],
        sugerencia_progresion=suggestions,
        **logs,
    )


def test_stream_rejects_late_request(spark, data_dir, inbox):
    job = ProgressionCycle(spark, data_dir)
    for request in (APPLIED_REQUEST, LATE_WEIGHT_UPDATE):
        write_inbox_file(inbox, job.source, [request])
    job.catch_up(job.watch(str(inbox), files_per_batch=1))
    assert collect_tuples(job.rejected(), "id_solicitud", "outcome") == [
        (5, "out_of_order")
    ]
    assert collect_tuples(job.current_tables().prescriptions, "peso_sugerido") == [
        (60,)
    ]


def test_batch_run_rejects_late_request_for_different_operation_on_same_table(
    spark, data_dir, tmp_path, output_dir
):
    write_rows(tmp_path / "late", "solicitud", [LATE_WEIGHT_UPDATE])
    run_requests(
        spark, data_dir, [ops.RESOLVE_SUGGESTION, ops.AUTO_UPDATE_WEIGHT], output_dir
    )
    run = run_requests(
        spark, output_dir, [ops.UPDATE_WEIGHT], log_path=f"{tmp_path}/late"
    )
    assert collect_tuples(run.rejected, "id_solicitud", "outcome") == [
        (5, "out_of_order")
    ]


def test_session_batch_with_late_request_is_rejected_atomically(spark, tmp_path):
    def make_request(request_id, batch_id, day):
        metadata = {
            "id_solicitud": request_id,
            "id_lote": batch_id,
            "operacion": "insert_sesion",
        }
        return metadata | {"id_alumno": 1, "fecha": date(2026, 7, day)}

    data_dir = write_tables(
        tmp_path / "tables", alumno=[{}], solicitud=[make_request(10, 1, 1)]
    )
    write_rows(
        tmp_path / "late",
        "solicitud",
        [make_request(5, 7, 2), make_request(11, 7, 3), make_request(12, 8, 3)],
    )
    append_session_batches(spark, data_dir, f"{tmp_path}/first")
    result_df = append_session_batches(
        spark, f"{tmp_path}/first", f"{tmp_path}/second", f"{tmp_path}/late"
    )
    outcomes = sorted(collect_tuples(result_df, "id_solicitud", "outcome", "new_id"))
    assert outcomes == [
        (5, "out_of_order", None),
        (11, "out_of_order", None),
        (12, "ok", 2),
    ]
    assert Database.open(spark, f"{tmp_path}/second").sessions.count() == 2
    rejected_df = spark.read.parquet(f"{tmp_path}/second/version/refused")
    assert sorted(collect_tuples(rejected_df, "id_solicitud", "at_fault")) == [
        (5, True),
        (11, False),
    ]
