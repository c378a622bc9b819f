"""Check that every job handles empty tables and has no unscalable operators in its physical plan."""

import inspect
import re
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter

from liftledger.catalog import BATCH_JOBS, STREAM_JOBS
from liftledger.model.tables import TABLES
from liftledger.plans.analytics.load import monthly_top_trainees_per_coach
from liftledger.plans.reports.training import session_volume
from tests.support.ahead import running_ahead
from tests.support.large import UNSCALABLE_OPERATOR_PATTERN


def requires_only_tables(job):
    required = [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
    return required == ["spark", "data_dir"]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


TABLE_ONLY_JOB_NAMES = [
    name for name, job in BATCH_JOBS.items() if requires_only_tables(job)
]
# These jobs report table or run metadata, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "audit_columns": sum(len(table.fields) for table in TABLES),
    "publish_reports": 14,
}


@pytest.fixture(scope="module")
def runs_on_empty_tables(spark, empty_dir):
    """Yield a lookup of each job's physical plans (including intermediate writes) and result rows."""
    plans = ContextVar("plans")
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *path, **options):
        plans.get([]).append(get_executed_plan(writer._df))
        original_write(writer, *path, **options)

    def run_job(name):
        plans.set([])
        result_df = BATCH_JOBS[name](spark, empty_dir)
        return (
            "\n".join([*plans.get(), get_executed_plan(result_df)]),
            result_df.collect(),
        )

    with pytest.MonkeyPatch.context() as patch, running_ahead(
        run_job, TABLE_ONLY_JOB_NAMES
    ) as get_result:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield get_result


@pytest.mark.parametrize("name", TABLE_ONLY_JOB_NAMES)
def test_batch_job_on_empty_tables(runs_on_empty_tables, name):
    plans, rows = runs_on_empty_tables(name)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plans)
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("kind", STREAM_JOBS.values())
def test_stream_job_before_and_after_empty_batch(spark, empty_dir, kind):
    job = kind(spark, empty_dir)
    assert job.result().isEmpty()
    assert job.catch_up(job.watch(f"{empty_dir}/{job.source.name}.*")).isEmpty()
    assert job.journal.last.batch == 0


def test_scans_prune_unused_columns(spark, empty_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_executed_plan(session_volume(spark, empty_dir))
    )
    scanned_columns = set(re.findall(r"(\w+):", ",".join(schemas)))
    assert "peso_utilizado" in scanned_columns
    assert not scanned_columns & {
        "observaciones",
        "comentarios_generales",
        "email",
        "id_registro",
    }


def test_top_trainees_per_coach_applies_group_limit_before_shuffle(spark, empty_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(monthly_top_trainees_per_coach(spark, empty_dir)),
    )
