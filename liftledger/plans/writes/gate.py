"""Jobs that accept or reject each session upload atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.logic import any_of, first_true_name
from liftledger.model.codes import ACTIVE
from liftledger.model.operations import INSERT_SESSION, PROCESSED_IDS, REQUEST_LOG
from liftledger.model.tables import SESSIONS
from liftledger.operators.claims import find_blocked_claims
from liftledger.operators.joins import (
    flag_matches,
    skew_join,
    union_all,
    composite_key_expr,
)
from liftledger.plans.writes.arrivals import read_new_requests
from liftledger.plans.writes.batch import RequestBatch
from liftledger.plans.writes.judging import prevalidate_requests, open_batch
from liftledger.plans.writes.outcomes import (
    MALFORMED,
    OK,
    OUT_OF_ORDER,
    PARENT_INACTIVE,
    is_accepted,
)
from liftledger.plans.writes.requests import (
    ENVELOPE_COLUMNS,
    LOG_NUMBER,
    to_table_columns,
    inserted_row,
)
from liftledger.plans.writes.runs import open_with_input
from liftledger.sources.database import Database
from liftledger.sources.scratch import materialize, output_location
from liftledger.sources.versions import Changes, Revision, commit_once

_SESSION_DAY_KEY = list(SESSIONS.unique)


def append_session_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Append each session upload (``id_lote``) atomically, ordering uploads by their first request.

    An upload's ``outcome`` is the first that applies to any of its requests: 'out_of_order' (a previous run processed
    a later request), 'constraint', 'duplicate' (the same trainee and day appear in a stored session, elsewhere in the
    upload or in an earlier accepted upload), 'trainee_not_active', or else 'ok'. A rejected upload does not block
    others. Its requests are written to ``refused``, where ``at_fault`` marks those that caused the rejection.

    Returns every request with its upload's outcome, and the id and state of its session if one was inserted.
    """
    db = open_with_input(spark, data_dir, REQUEST_LOG, log_path)

    def build_revision() -> Revision:
        batch = open_batch(
            db,
            [INSERT_SESSION],
            REQUEST_LOG,
            read_new_requests(db, REQUEST_LOG, [INSERT_SESSION]),
        )
        requests = batch.numbered(
            _validate_uploads(batch), [INSERT_SESSION], ["turn", LOG_NUMBER]
        )
        accepted = requests.filter(is_accepted()).select(
            *ENVELOPE_COLUMNS, "outcome", *inserted_row(INSERT_SESSION)
        )
        late_requests = to_table_columns(
            batch.arrivals.refused, INSERT_SESSION, "outcome", "true AS at_fault"
        )
        rejected = (
            requests.filter(~is_accepted())
            .select(late_requests.columns)
            .union(late_requests)
        )
        new_rows = {
            SESSIONS: accepted.select(SESSIONS.columns),
            PROCESSED_IDS: batch.arrivals.ids,
        }
        changes = {table: Changes(added=df) for table, df in new_rows.items()}
        return Revision(
            changes, {"stored": accepted, "refused": rejected}, batch.progress()
        )

    version = commit_once(
        db,
        output_location(spark, output_dir),
        build_revision,
        job="append_session_batches",
    )
    result_columns = [LOG_NUMBER, "id_lote", "outcome"]
    accepted = (
        (version / "stored")
        .read()
        .selectExpr(*result_columns, "id_sesion AS new_id", "id_estado_sesion")
    )
    return union_all([accepted, (version / "refused").read().select(result_columns)])


def session_batch_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reject each upload (``id_lote``) that contains a session for a trainee who exists but is not active.

    Writes the requests of valid uploads to ``passed`` and those of rejected uploads to ``refused``, where
    ``offender`` marks the inactive trainees. Returns both flags for every request. No other rule is checked.
    """
    db = Database.open(spark, data_dir)

    def build_revision() -> Revision:
        requests = db.request_log.filter(F.col("operacion") == INSERT_SESSION.name)
        validated = flag_valid_uploads(
            requests.select(*ENVELOPE_COLUMNS, *INSERT_SESSION.columns).distinct(),
            db.trainees,
        )
        return Revision(
            {},
            {
                "passed": validated.filter("passed"),
                "refused": validated.filter(~F.col("passed")),
            },
        )

    version = commit_once(
        db, output_location(spark, output_dir), build_revision, job="session_batch_gate"
    )
    validated = spark.read.parquet(f"{version}/passed", f"{version}/refused")
    return validated.select(LOG_NUMBER, "id_lote", "id_alumno", "offender", "passed")


def flag_valid_uploads(sessions: DataFrame, trainees: DataFrame) -> DataFrame:
    """Add the ``offender`` and ``passed`` flags to new sessions. Requires ``id_alumno`` and ``id_lote`` columns."""
    inactive_trainees = trainees.filter(F.col("id_estado_alumno") != ACTIVE).select(
        "id_alumno"
    )
    flagged = materialize(flag_matches(sessions, inactive_trainees, "offender"))
    validated = flag_matches(
        flagged, flagged.filter("offender").select("id_lote").distinct(), "refused"
    )
    return validated.withColumn("passed", ~F.col("refused")).drop("refused")


def _validate_uploads(batch: RequestBatch) -> DataFrame:
    """Return each request with its upload's order (``turn``) and ``outcome``, and its own ``at_fault`` flag."""
    raw_requests = batch.requests(INSERT_SESSION)
    hot_uploads = batch.hot_keys("id_lote", INSERT_SESSION)
    stored_days = (
        batch.key_filter(INSERT_SESSION)
        .stored_rows(SESSIONS, _SESSION_DAY_KEY)
        .select(_SESSION_DAY_KEY)
        .distinct()
    )
    duplicate_days = (
        raw_requests.groupBy("id_lote", *_SESSION_DAY_KEY)
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    late_uploads = (
        batch.arrivals.refused.filter(F.col("outcome") == OUT_OF_ORDER)
        .select("id_lote")
        .distinct()
    )
    requests = flag_matches(
        prevalidate_requests(batch, INSERT_SESSION),
        late_uploads,
        "is_late",
        hot_uploads,
    )
    requests = flag_matches(
        requests,
        stored_days,
        "day_stored",
        batch.hot_keys(composite_key_expr(_SESSION_DAY_KEY), INSERT_SESSION),
    )
    hot_duplicate_keys = batch.hot_keys(
        composite_key_expr(duplicate_days.columns), INSERT_SESSION
    )
    requests = materialize(
        flag_matches(requests, duplicate_days, "day_doubled", hot_duplicate_keys)
    )

    violations = {
        "constraint": F.col(MALFORMED),
        "duplicate": F.col("day_stored") | F.col("day_doubled") | F.col("day_lost"),
        "trainee_not_active": F.col(PARENT_INACTIVE),
    }

    def add_upload_outcomes(df: DataFrame) -> DataFrame:
        reasons = {OUT_OF_ORDER: F.col("is_late"), **violations}
        outcome = first_true_name(
            {name: F.max(condition) for name, condition in reasons.items()}, OK
        ).alias("outcome")
        return skew_join(
            df,
            df.groupBy("id_lote").agg(F.min(LOG_NUMBER).alias("turn"), outcome),
            "id_lote",
            hot=hot_uploads,
        )

    conflicts = _find_day_conflicts(
        add_upload_outcomes(requests.withColumn("day_lost", F.lit(False))),
        batch.may_be_hot(INSERT_SESSION),
    )
    validated = add_upload_outcomes(flag_matches(requests, conflicts, "day_lost"))
    return validated.withColumn(
        "at_fault",
        any_of(
            (F.col("outcome") == name) & condition
            for name, condition in violations.items()
        ),
    )


def _find_day_conflicts(requests: DataFrame, may_be_hot: bool) -> DataFrame:
    """Find requests whose trainee and day were claimed by an earlier upload. Uploads claim all their keys atomically."""
    shared_keys = (
        requests.groupBy(*_SESSION_DAY_KEY)
        .agg((F.min("turn") < F.max("turn")).alias("by_several"))
        .filter("by_several")
    )
    competing_requests = materialize(
        skew_join(requests, shared_keys, _SESSION_DAY_KEY, "left_semi").select(
            LOG_NUMBER,
            F.col("turn").alias("request"),
            F.col("id_lote").cast("string").alias("holder"),
            F.concat_ws(" ", *_SESSION_DAY_KEY).alias("slot"),
            F.lit("taken").alias("value"),
            is_accepted().alias("binding"),
        )
    )
    claims = competing_requests.drop(LOG_NUMBER).distinct()
    blocked = find_blocked_claims(
        claims.select("holder", "slot", "value").limit(0), claims, may_be_hot
    )
    return competing_requests.join(blocked, ["request", "slot"], "left_semi").select(
        LOG_NUMBER
    )
