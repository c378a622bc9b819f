"""Registry of batch and streaming jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from liftledger.plans.analytics import (
    accounts,
    engagement,
    load,
    norms,
    progress,
    weights,
)
from liftledger.plans.audits import changes, consistency, declared, reentries
from liftledger.plans.loading import bootstrap, delivery, initial, intake
from liftledger.plans.models import acceptance, inactivity, percentages, tastes
from liftledger.plans.reports import (
    catalogs,
    panel,
    people,
    progression,
    publish,
    refresh,
    totals,
    training,
    views,
)
from liftledger.plans.stores import archive, logbooks, monthly, refiling
from liftledger.plans.writes import (
    appends,
    bulk,
    clustering,
    compaction,
    copies,
    corrections,
    cycle,
    daily,
    gate,
    merging,
    patches,
    replay,
)
from liftledger.streaming.job import StreamJob
from liftledger.streaming.monitors import HourlyLoad, ResolutionFilings
from liftledger.streaming.training import (
    InactivityGaps,
    SuggestionRaiser,
    TraineeTotals,
)
from liftledger.streaming.writes import (
    ProgressionCycle,
    RecordIntake,
    SessionIntake,
    WeightUpdates,
)

_REPORT_JOBS = (
    people.trainee_directory,
    people.active_trainees_per_coach,
    people.inactive_trainees,
    catalogs.goals,
    catalogs.read_goals,
    catalogs.top_exercises_by_average_volume,
    catalogs.top_prescribed_exercises,
    training.session_volume,
    training.session_volume_lookup,
    training.recent_training_load,
    training.completion_by_trainee,
    training.trainee_volume_ranking,
    training.weight_evolution,
    training.weight_series,
    progression.pending_suggestions_by_coach_name,
    progression.suggestion_outcomes_by_level,
    progression.progression_history,
    progression.trainee_history,
    progression.history_of_trainee,
    views.record_compliance,
    views.trainee_summary,
    views.pending_suggestions,
    panel.coach_panel,
    panel.coach_trainee_followup,
    panel.coach_session_stats,
    publish.publish_reports,
    refresh.write_views,
    refresh.refresh_written_views,
    totals.write_trainee_totals,
    totals.written_trainee_totals,
    totals.refresh_trainee_totals,
    refresh.written_view,
)
_WRITE_JOBS = (
    appends.append_catalog_entries,
    appends.append_coaches,
    appends.append_trainees,
    appends.append_routines,
    appends.append_prescriptions,
    appends.append_sessions,
    appends.append_records,
    appends.append_manual_suggestions,
    appends.append_history,
    patches.patch_levels,
    patches.patch_exercises,
    patches.patch_coaches,
    patches.patch_routines,
    patches.change_trainee_states,
    patches.change_session_states,
    patches.set_prescription_weights,
    corrections.delete_records,
    corrections.correct_records,
    cycle.record_intake_with_suggestions,
    cycle.resolve_suggestions,
    cycle.apply_progressions,
    cycle.progression_cycle,
    bulk.generate_suggestions,
    bulk.apply_approved_suggestions,
    gate.session_batch_gate,
    gate.append_session_batches,
    replay.replay_request_log,
    replay.replay_linked_log,
    replay.chained_replay,
    copies.change_feed,
    copies.export_tables,
    daily.commit_daily_versions,
    daily.table_as_of,
    compaction.compact_version,
    clustering.cluster_version,
    merging.merge_feed,
    merging.undo_feed,
)
_STORE_JOBS = (
    monthly.prepare_training_store,
    monthly.refresh_training_store,
    logbooks.build_trainee_logbooks,
    refiling.refresh_trainee_logbooks,
    logbooks.logbook_history,
    logbooks.logbook_weight_evolution,
    archive.archive_departed_trainees,
)
_LOAD_JOBS = (
    bootstrap.create_tables,
    initial.initial_load,
    intake.load_delimited,
    intake.screen_request_log,
    delivery.ingest_record_delivery,
)
_AUDIT_JOBS = (
    declared.audit_unique_keys,
    declared.audit_single_active,
    declared.audit_references,
    declared.audit_row_checks,
    declared.audit_columns,
    changes.audit_changes,
    consistency.audit_record_ownership,
    consistency.audit_history_gaps,
    consistency.audit_history_conflicts,
    consistency.audit_stranded_rows,
    consistency.audit_weight_outliers,
    reentries.audit_reentered_records,
    consistency.audit_weight_drift,
)
_ANALYSIS_JOBS = (
    load.rolling_training_load,
    load.weekly_muscle_volume,
    load.monthly_top_trainees_per_coach,
    load.coach_volume_rollup,
    weights.prescription_weight_timeline,
    weights.load_against_weight_then,
    weights.progression_steps_to_goal,
    progress.personal_bests,
    progress.strength_trends,
    progress.stalled_prescriptions,
    engagement.routine_adherence,
    engagement.cohort_retention,
    engagement.coach_response_times,
    norms.approx_exercise_reach,
    norms.approx_weight_norms,
    accounts.linked_trainee_accounts,
)
_MODEL_JOBS = (
    acceptance.suggestion_acceptance_model,
    inactivity.inactivity_risk_model,
    tastes.trainee_segments,
    tastes.exercise_recommendations,
    percentages.learn_level_percentages,
)

BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        *_REPORT_JOBS,
        *_WRITE_JOBS,
        *_STORE_JOBS,
        *_LOAD_JOBS,
        *_AUDIT_JOBS,
        *_ANALYSIS_JOBS,
        *_MODEL_JOBS,
    )
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "stream_session_intake": SessionIntake,
    "stream_record_intake": RecordIntake,
    "stream_apply_progressions": WeightUpdates,
    "stream_progression_cycle": ProgressionCycle,
    "stream_generate_suggestions": SuggestionRaiser,
    "stream_trainee_totals": TraineeTotals,
    "stream_inactivity_gaps": InactivityGaps,
    "stream_hourly_load": HourlyLoad,
    "stream_unfiled_resolutions": ResolutionFilings,
}
