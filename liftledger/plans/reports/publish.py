"""Scheduled job that publishes all standard reports from a single database version."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.defaults import RUN_DATE
from liftledger.operators.joins import union_all
from liftledger.plans.chains import materialize_logged_work, materialize_session_volumes
from liftledger.plans.reports import catalogs, people, progression, training, views
from liftledger.session import run_concurrently
from liftledger.sources.database import Database
from liftledger.sources.scratch import output_location, scratch_scope

_LOGGED_WORK_REPORTS = (
    "completion_by_trainee",
    "weight_evolution",
    "record_compliance",
)


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write each report to ``<output_dir>/<name>`` and return the manifest of their row counts.

    ``<output_dir>/manifest`` is written last, so consumers can use it as a completion marker. Rerunning an interrupted
    job computes only the missing reports. The reports share one database version, so table listing and sampling,
    session volume aggregation and the join of records to their parent tables each run only once.
    """
    db = Database.open(spark, data_dir)
    output = output_location(spark, output_dir)
    output.reserve(
        job="publish_reports", tables=db.paths, run_date=run_date.isoformat()
    )
    views.register_views(spark, db)
    reports = _get_standard_reports(run_date)

    def publish_report(shared_db: Database, name: str) -> DataFrame:
        report_dir = output / name
        if not report_dir.exists():
            with scratch_scope(spark):
                report_dir.write_once(reports[name](spark, shared_db))
        return report_dir.read().agg(
            F.lit(name).alias("report"),
            F.lit(run_date).alias("as_of"),
            F.count("*").alias("n_rows"),
        )

    manifest = output / "manifest"
    if not manifest.exists():
        with scratch_scope(spark):
            shared_db = materialize_session_volumes(db)
            if sum(not (output / name).exists() for name in _LOGGED_WORK_REPORTS) > 1:
                shared_db = materialize_logged_work(shared_db)
            row_counts = run_concurrently(
                spark, partial(publish_report, shared_db), reports
            )
        manifest.write_once(union_all(row_counts))
    return manifest.read()


def _get_standard_reports(
    run_date: date,
) -> dict[str, Callable[[SparkSession, Database], DataFrame]]:
    return {
        "trainee_directory": people.trainee_directory,
        "active_trainees_per_coach": people.active_trainees_per_coach,
        "session_volume": training.session_volume,
        "top_exercises_by_average_volume": catalogs.top_exercises_by_average_volume,
        "inactive_trainees": partial(people.inactive_trainees, run_date=run_date),
        "pending_suggestions": views.pending_suggestions,
        "top_prescribed_exercises": catalogs.top_prescribed_exercises,
        "completion_by_trainee": training.completion_by_trainee,
        "weight_evolution": training.weight_evolution,
        "suggestion_outcomes_by_level": progression.suggestion_outcomes_by_level,
        "progression_history": progression.progression_history,
        "trainee_volume_ranking": training.trainee_volume_ranking,
        "record_compliance": views.record_compliance,
        "trainee_summary": views.trainee_summary,
    }
