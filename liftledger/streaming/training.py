"""Streaming jobs for records and sessions. Rows may arrive out of order and arbitrarily late."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.defaults import IDLE_DAYS, RUN_DATE
from liftledger.functions.metrics import qualifies_for_increase
from liftledger.model.tables import (
    PRESCRIPTIONS,
    RECORDS,
    SESSIONS,
    SUGGESTIONS,
    TRAINEES,
)
from liftledger.operators.joins import HotKeys, Salting, hot_keys_in, skew_join
from liftledger.plans import chains
from liftledger.plans.writes.bulk import (
    SUGGESTION_VALUE_COLUMNS,
    build_pending_suggestions,
    add_suggested_weight,
)
from liftledger.sources.bucketed import (
    BucketedTable,
    compute_bucket_count,
    write_buckets,
)
from liftledger.sources.narrowing import KeyFilter
from liftledger.sources.scratch import materialize
from liftledger.streaming.job import StreamJob
from liftledger.streaming.journal import JournalEntry, JournalTable

_ADDED_SUGGESTIONS = JournalTable(f"{SUGGESTIONS}_added", SUGGESTIONS.schema)
_TOTALS = JournalTable(
    "totals",
    "id_alumno long, n_records long, n_sessions long, volume_kg decimal(38,2), n_completed long, last_date date",
    key="id_alumno",
)
_COUNTED_SESSIONS = JournalTable("counted_sessions", "id_sesion long")
_GAPS = JournalTable(
    "gaps",
    "id_alumno long, gaps array<struct<last_date: date, return_date: date>>",
    key="id_alumno",
)


class SuggestionRaiser(StreamJob):
    """Appends suggestions for qualifying records. An earlier suggestion stays pending, so it blocks later ones.

    Each prescription's proposed weight is computed once, on the first start, and stored in a bucketed table. Spark's
    state store then tracks which prescriptions have qualified, so no micro-batch reads the output of earlier ones.
    """

    source = RECORDS
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        run_date: date = RUN_DATE,
    ):
        super().__init__(spark, data_dir, output_dir)
        self.run_date = run_date

    def prepare(self, stream: DataFrame) -> DataFrame:
        proposals, salting = self._proposals()
        qualifying_df = (
            salting.deal(stream)
            .join(proposals.read(self.spark), list(proposals.keys))
            .filter(qualifies_for_increase())
        )
        # Unlike dropDuplicates, partial aggregation reduces a hot prescription's rows before the shuffle. The timestamp
        # only identifies the micro-batch: Spark keeps it constant for each batch, even across a restart.
        timestamped_df = qualifying_df.withColumn("micro_batch", F.current_timestamp())
        is_first = (F.min("micro_batch") == F.max("micro_batch")).alias("is_first")
        return (
            timestamped_df.groupBy(PRESCRIPTIONS.id, *SUGGESTION_VALUE_COLUMNS)
            .agg(is_first)
            .filter("is_first")
        )

    def process(self, batch_df: DataFrame) -> JournalEntry:
        last_id = (self.journal.last.notes or self.db.last_ids([SUGGESTIONS]))[
            SUGGESTIONS.name
        ]
        qualifying_df = materialize(batch_df)
        suggestions = build_pending_suggestions(qualifying_df, last_id, self.run_date)
        return JournalEntry(
            {_ADDED_SUGGESTIONS: suggestions.select(SUGGESTIONS.columns)},
            {SUGGESTIONS.name: last_id + qualifying_df.count()},
        )

    def _proposals(self) -> tuple[BucketedTable, Salting]:
        """Return targets and proposed values for prescriptions with no pending suggestion.

        Prescriptions that are hot keys in the stored records are salted.
        """
        db = self.db
        key = PRESCRIPTIONS.id
        folder = self.journal.folder / "proposals"
        if not folder.exists():
            pending_keys = chains.get_pending_suggestions(db).select(key).distinct()
            proposals = add_suggested_weight(
                chains.get_all_progression_inputs(db)
            ).join(pending_keys, key, "left_anti")
            proposals = proposals.select(
                key,
                "series_objetivo",
                "repeticiones_objetivo",
                "rir_objetivo",
                *SUGGESTION_VALUE_COLUMNS,
            )
            salting = Salting.of(self.spark, chains.hot_keys(db, RECORDS, key))
            bucket_keys = [key, Salting.COLUMN]
            n_buckets = compute_bucket_count(self.spark, db.stored_bytes(PRESCRIPTIONS))
            with folder.staged() as staging_dir:
                table = write_buckets(
                    salting.copy(proposals),
                    f"{staging_dir}/rows",
                    f"{folder}/rows",
                    bucket_keys,
                    n_buckets,
                )
                (staging_dir / "_layout.json").write_json(
                    {"table": asdict(table), **asdict(salting)}
                )
        layout = (folder / "_layout.json").read_json()
        return BucketedTable(**layout["table"]), Salting(
            HotKeys(*layout["hot"]), layout["salts"]
        )

    def result(self) -> DataFrame:
        """Return the suggestions generated so far, each with its trainee id."""
        return (
            self.journal.read(_ADDED_SUGGESTIONS)
            .join(chains.get_prescriptions_with_routine(self.db), "id_rutina_ejercicio")
            .select(
                "id_rutina_ejercicio",
                "id_alumno",
                "peso_actual",
                "peso_sugerido",
                "porcentaje_incremento",
            )
        )


class TraineeTotals(StreamJob):
    """Maintains ``totals``: each trainee's record, session and completed record counts, volume and last training date.

    A session's records may span many micro-batches, so ``counted_sessions`` tracks the sessions already counted.
    """

    source = RECORDS

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("id_registro", "rir_promedio", "observaciones")

    def process(self, batch_df: DataFrame) -> JournalEntry:
        batch_df = materialize(batch_df)
        db = self.grown_tables({})
        key_filter = KeyFilter(db, batch_df)
        db = db.with_rows(
            {
                table: key_filter.stored_rows(table)
                for table in (PRESCRIPTIONS, SESSIONS)
            }
        )
        counted_sessions = key_filter.narrow(
            self.journal.read(_COUNTED_SESSIONS), SESSIONS
        )

        hot_keys = hot_keys_in(
            batch_df, batch_df.count(), PRESCRIPTIONS.id, spread_by=SESSIONS.id
        )
        records = skew_join(
            batch_df,
            chains.get_prescription_targets(db),
            PRESCRIPTIONS.id,
            hot=hot_keys,
        )
        session_totals = chains.compute_session_totals(records, db).withColumnRenamed(
            "fecha", "last_date"
        )
        # Aggregation removes any session skew, so this join can reuse the aggregate's partitioning.
        session_totals = materialize(
            session_totals.join(
                counted_sessions.withColumn("counted", F.lit(True)), SESSIONS.id, "left"
            )
        )
        is_new = F.isnull("counted")

        previous_totals = KeyFilter(db, session_totals).narrow(self.result(), TRAINEES)
        previous_totals = previous_totals.join(
            session_totals.select("id_alumno").distinct(), "id_alumno", "left_semi"
        )
        totals = (
            previous_totals.unionByName(
                session_totals.withColumn("n_sessions", is_new.cast("bigint")).select(
                    previous_totals.columns
                )
            )
            .groupBy("id_alumno")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_records", "n_sessions", "volume_kg", "n_completed")
                ),
                F.max("last_date").alias("last_date"),
            )
        )
        return JournalEntry(
            {
                _TOTALS: totals,
                _COUNTED_SESSIONS: session_totals.filter(is_new).select("id_sesion"),
            }
        )

    def result(self) -> DataFrame:
        return self.journal.read(_TOTALS)


class InactivityGaps(StreamJob):
    """Maintains ``gaps``: each trainee's periods of more than 30 days without a session.

    Spark's state store holds each trainee's distinct training dates, so state is bounded by the number of calendar days.
    Whenever they change, the trainee's full gap list is rewritten, so a late session removes or splits the gap it falls
    in. The list ends with the open gap since the last session, which the result measures up to ``run_date``.
    """

    source = SESSIONS
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        run_date: date = RUN_DATE,
    ):
        super().__init__(spark, data_dir, output_dir)
        self.run_date = run_date

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("id_alumno").agg(
            F.sort_array(F.collect_set("fecha")).alias("days")
        )

    def process(self, batch_df: DataFrame) -> JournalEntry:
        def build_gap(day: Column, index: Column) -> Column:
            return F.struct(
                day.alias("last_date"), F.get("days", index + 1).alias("return_date")
            )

        def is_open_or_long(gap: Column) -> Column:
            return gap.return_date.isNull() | (
                F.datediff(gap.return_date, gap.last_date) > IDLE_DAYS
            )

        gaps = F.filter(F.transform("days", build_gap), is_open_or_long)
        # Evaluating the rows updates the state store, so materialize them even if an interrupted run already wrote them.
        return JournalEntry(
            {_GAPS: materialize(batch_df.select("id_alumno", gaps.alias("gaps")))}
        )

    def result(self) -> DataFrame:
        return (
            self.journal.read(_GAPS)
            .select("id_alumno", F.inline("gaps"))
            .withColumn(
                "gap_days",
                F.datediff(
                    F.coalesce("return_date", F.lit(self.run_date)), "last_date"
                ),
            )
            .filter(F.col("gap_days") > IDLE_DAYS)
        )
