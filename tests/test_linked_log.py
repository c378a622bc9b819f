"""Tests that requests referencing inserted rows get the outcomes and ids of a serial run, regardless of batching."""

from datetime import date

from liftledger.model.operations import ALL_OPERATIONS, LINKED_LOG
from liftledger.model.tables import TABLES
from liftledger.streaming.writes import ProgressionCycle
from tests.support.compare import collect_tuples, assert_same_rows
from tests.support.datasets import write_inbox_file, read_tables, request_log
from tests.support.serial import LinkedSerialRun


def assert_matches_serial_run(result_df, data_dir, actual_tables):
    input_tables = read_tables(data_dir)
    expected = LinkedSerialRun(input_tables, ALL_OPERATIONS)
    default_outcome = {
        "outcome": "unknown_operation",
        "row_id": None,
        "raised_id": None,
    }
    outcomes = {
        request["id_solicitud"]: request | default_outcome
        for request in input_tables[LINKED_LOG.name]
    }
    outcomes |= {outcome["id_solicitud"]: outcome for outcome in expected.verdicts}
    assert_same_rows(
        result_df,
        [
            outcome | {"accepted": outcome["outcome"] == "ok"}
            for outcome in outcomes.values()
        ],
    )
    for table in TABLES:
        assert_same_rows(actual_tables[table], expected.table(table.name))
    return outcomes.values()


def test_progression_stream_matches_serial_run_after_restart(
    spark, small_sample_dir, inbox, output_dir
):
    input_tables = read_tables(small_sample_dir)
    log = sorted(
        input_tables[LINKED_LOG.name], key=lambda request: request["id_solicitud"]
    )
    late_request = log[0] | {"id_solicitud": -1}
    for batch in (log[: len(log) // 2], [late_request, *log[len(log) // 3 :]]):
        write_inbox_file(inbox, LINKED_LOG, batch)
        job = ProgressionCycle(spark, small_sample_dir, output_dir)
        result_df = job.catch_up(job.watch(str(inbox)))

    expected = LinkedSerialRun(input_tables, ALL_OPERATIONS)
    request_ids = {
        (outcome["operacion"], outcome["row_id"]): outcome["id_solicitud"]
        for outcome in expected.verdicts
    }
    trigger_request_ids = {
        outcome["raised_id"]: outcome["id_solicitud"] for outcome in expected.verdicts
    }
    new_suggestions = [
        row
        | {
            "id_solicitud": trigger_request_ids.get(key)
            or request_ids["insert_sugerencia", key],
            "automatic": key in trigger_request_ids,
        }
        | {
            "resolved_by": request_ids.get(("resolver_sugerencia", key)),
            "filed_by": None,
        }
        for key, row in expected.stored["sugerencia_progresion"].items()
        if key not in expected.original_ids["sugerencia_progresion"]
    ]
    history_ids = {
        entry["id_sugerencia"]: entry["id_historial"]
        for entry in expected.table("historial_progresion")
    }
    for row in new_suggestions:
        if row["id_sugerencia"] in history_ids:
            row["filed_by"] = request_ids[
                "insert_historial", history_ids[row["id_sugerencia"]]
            ]
    assert_same_rows(result_df, new_suggestions)
    assert len({row["id_rutina_ejercicio"] for row in new_suggestions}) < len(
        new_suggestions
    )
    assert collect_tuples(
        job.rejected().filter("outcome = 'out_of_order'"), "id_solicitud"
    ) == [(-1,)]
    actual_tables = job.current_tables()
    for table in TABLES:
        assert_same_rows(actual_tables[table], expected.table(table.name))
