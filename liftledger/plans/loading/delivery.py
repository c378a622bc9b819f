"""Ingest a delimited text delivery of records and generate the suggestions they trigger."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.defaults import RUN_DATE
from liftledger.functions.logic import first_true_name
from liftledger.model import rules
from liftledger.model.tables import DELIVERED_LINES, RECORDS, SUGGESTIONS
from liftledger.operators.joins import (
    HotKeys,
    flag_matches,
    hot_keys_in,
    skew_join,
    union_all,
    composite_key_expr,
)
from liftledger.plans.writes.bulk import suggestions_for
from liftledger.plans.writes.runs import open_with_input
from liftledger.sources.database import Database
from liftledger.sources.delimited import parse_quoted
from liftledger.sources.narrowing import KeyFilter
from liftledger.sources.scratch import materialize, output_location
from liftledger.sources.versions import Changes, Revision, commit_once

_LINE_ID = DELIVERED_LINES.id


def ingest_record_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_path: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Append a delivery's valid records, preserving their ids, and the suggestions they trigger in a single version.

    A line's ``outcome`` is the first that applies: 'damaged' (malformed), 'invalid' (value out of range), 'reference'
    (unknown session or prescription), 'repeat' or 'conflict' (duplicate id with identical or different values),
    'duplicate' (its session already has that prescription), otherwise 'loaded'. Earlier lines take precedence. Lines
    that are neither loaded nor repeats go to ``quarantine``. Re-ingesting the same delivery is idempotent.

    Returns each line's outcome and main values, plus the suggested weight for lines that triggered a suggestion.
    """
    db = open_with_input(spark, data_dir, DELIVERED_LINES, delivery_path)

    def build_revision() -> Revision:
        lines = _validate_lines(db)
        records = lines.filter(F.col("outcome") == "loaded")
        suggestions = suggestions_for(records, db, run_date)
        suggested_weights = (
            records.select(_LINE_ID, RECORDS.id)
            .join(suggestions, RECORDS.id)
            .select(_LINE_ID, "peso_sugerido")
        )
        report = lines.select(
            _LINE_ID, "outcome", RECORDS.id, "peso_utilizado", "observaciones"
        )
        quarantine = lines.select(*DELIVERED_LINES.columns, "outcome").filter(
            "outcome NOT IN ('loaded', 'repeat')"
        )
        inserts = {RECORDS: records, SUGGESTIONS: suggestions}
        changes = {
            table: Changes(added=df.select(table.columns))
            for table, df in inserts.items()
        }
        return Revision(
            changes,
            {
                "lines": report.join(suggested_weights, _LINE_ID, "left"),
                "quarantine": quarantine,
            },
        )

    output = output_location(spark, output_dir)
    return (
        commit_once(
            db,
            output,
            build_revision,
            job="ingest_record_delivery",
            run_date=str(run_date),
        )
        / "lines"
    ).read()


def _validate_lines(db: Database) -> DataFrame:
    lines = materialize(parse_quoted(db[DELIVERED_LINES], "linea", RECORDS))
    parsed = lines.filter("parsed")
    n_lines = lines.count()
    key_filter = KeyFilter(db, parsed)
    get_hot_keys = partial(hot_keys_in, parsed, n_lines, spread_by=_LINE_ID)

    for parent in RECORDS.parents:
        parsed = flag_matches(
            parsed,
            key_filter.stored_rows(parent).select(parent.id),
            f"has_{parent}",
            get_hot_keys(parent.id),
        )
    is_orphan = ~F.least(*(f"has_{parent}" for parent in RECORDS.parents))
    violations = {
        "invalid": rules.fails_check(RECORDS) | rules.exceeds_max_length(RECORDS),
        "reference": is_orphan,
    }
    validated = materialize(
        parsed.select(*lines.columns, first_true_name(violations).alias("outcome"))
    )

    is_duplicate = F.isnotnull("first") & ~F.col(f"first.{_LINE_ID}").eqNullSafe(
        F.col(_LINE_ID)
    )
    id_violations = {
        "repeat": is_duplicate & (F.struct(*RECORDS.columns) == F.col("first.values")),
        "conflict": is_duplicate,
    }
    for key, violations in {
        (RECORDS.id,): id_violations,
        RECORDS.unique: {"duplicate": is_duplicate},
    }.items():
        with_first = _add_first_record_for_key(
            validated,
            key_filter.stored_rows(RECORDS, key),
            key,
            get_hot_keys(composite_key_expr(key)),
        )
        validated = materialize(
            with_first.withColumn(
                "outcome", F.coalesce("outcome", first_true_name(violations))
            ).drop("first")
        )
    malformed = lines.filter(~F.col("parsed")).withColumn("outcome", F.lit("damaged"))
    return validated.fillna({"outcome": "loaded"}).unionByName(malformed)


def _add_first_record_for_key(
    lines: DataFrame, stored_records: DataFrame, key: tuple[str, ...], hot_keys: HotKeys
) -> DataFrame:
    """Add the ``first`` record for each duplicated key: a stored record (null line id) or the earliest still-valid line."""
    candidate = F.struct(_LINE_ID, F.struct(*RECORDS.columns).alias("values"))
    candidates_by_key = union_all(
        [stored_records, lines.filter(F.isnull("outcome"))]
    ).groupBy(*key)
    first_records = candidates_by_key.agg(
        F.min(candidate).alias("first"), F.count("*").alias("n_holders")
    )
    return skew_join(
        lines,
        first_records.filter(F.col("n_holders") > 1).drop("n_holders"),
        key,
        hot=hot_keys,
    )
