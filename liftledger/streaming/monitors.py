"""Jobs that monitor the request stream without validating it.

First deliveries must arrive in log order, though order within a micro-batch does not matter. Redeliveries are
deduplicated no matter how late they arrive. A request first delivered out of order is written to ``out_of_order``.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.functions.metrics import total_kg, volume
from liftledger.model.operations import (
    INSERT_HISTORY,
    INSERT_RECORD,
    REQUEST_LOG,
    RESOLVE_SUGGESTION,
)
from liftledger.operators.ordered import as_of_join
from liftledger.plans.writes.requests import ENVELOPE_COLUMNS, LOG_NUMBER
from liftledger.sources.scratch import materialize
from liftledger.streaming.job import StreamJob
from liftledger.streaming.journal import JournalEntry, Journal, JournalTable

_HOURLY_TOTALS = JournalTable(
    "hours",
    "hour_start timestamp_ntz, n_requests long, n_late long, volume_kg decimal(38,2)",
    key="hour_start",
)
_LATE_REQUESTS = JournalTable("late", REQUEST_LOG.schema)
_SEEN_REQUESTS = JournalTable(
    "seen",
    "id_solicitud long, id_sugerencia long, recibida_en timestamp_ntz, is_filing boolean",
)
_SETTLED_RESOLUTIONS = JournalTable(
    "settled",
    "id_solicitud long, id_sugerencia long, recibida_en timestamp_ntz, filed_at timestamp_ntz, filing_id long",
)

_RECEIVED_IDS = JournalTable("received_ids", "id_solicitud long")

# Journal metadata keys: the highest log number seen so far, and a mapping from recent server times to the last
# micro-batch in which the server clock had not passed that time.
_SEEN_THROUGH, _CLOCKS = "seen_through", "clocks"


class HourlyLoad(StreamJob):
    """Maintains ``hours``: the count and volume of logged exercises per hour of device time.

    A request received more than ``tolerance`` after it was sent is counted separately and written to ``late``. Lateness
    is determined per request rather than by a watermark, so the result doesn't depend on micro-batch boundaries.
    """

    source = REQUEST_LOG
    tolerance = timedelta(hours=24)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("operacion") == INSERT_RECORD.name).select(
            *ENVELOPE_COLUMNS, *INSERT_RECORD.columns
        )

    def process(self, batch_df: DataFrame) -> JournalEntry:
        requests, dedup_state = _filter_new_requests(batch_df, self.journal)
        sent_at = F.coalesce("emitida_en", "recibida_en")
        is_late = F.col("recibida_en") > sent_at + F.lit(self.tolerance)
        # Avoid date_trunc: it converts through the session time zone and could shift an hour that falls in a DST gap.
        hour = F.make_timestamp_ntz(
            F.year(sent_at),
            F.month(sent_at),
            F.day(sent_at),
            F.hour(sent_at),
            F.lit(0),
            F.lit(0),
        )
        increments = requests.select(
            hour.alias("hour_start"),
            (~is_late).cast("bigint").alias("n_requests"),
            is_late.cast("bigint").alias("n_late"),
            F.when(~is_late, volume("series", "repeticiones", "peso")).alias(
                "volume_kg"
            ),
            F.lit(True).alias("touched"),
        )
        hourly_totals = (
            increments.unionByName(self.result(), allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                F.sum("n_requests").alias("n_requests"),
                F.sum("n_late").alias("n_late"),
                total_kg("volume_kg").alias("volume_kg"),
                F.max("touched").alias("touched"),
            )
            .filter("touched")
            .drop("touched")
        )
        return JournalEntry(
            {
                **dedup_state.rows,
                _HOURLY_TOTALS: hourly_totals,
                _LATE_REQUESTS: requests.filter(is_late),
            },
            dedup_state.notes,
        )

    def result(self) -> DataFrame:
        return self.journal.read(_HOURLY_TOTALS)


class ResolutionFilings(StreamJob):
    """Matches each resolution to its filing: the first history insert request received within ``deadline`` after it.

    A resolution is written to ``settled`` as soon as it is matched, or without a filing once any request shows that
    server time has passed its deadline. Each micro-batch reads only earlier batches within the last ``deadline`` window.
    If the server clock moves backwards and produces an earlier filing, the resolution is settled again.
    """

    source = REQUEST_LOG
    deadline = timedelta(hours=24)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(LOG_NUMBER, "operacion", "id_sugerencia", "recibida_en")

    def process(self, batch_df: DataFrame) -> JournalEntry:
        operation = F.col("operacion")
        last_commit = self.journal.last
        is_relevant = operation.isin(
            RESOLVE_SUGGESTION.name, INSERT_HISTORY.name
        ) & F.isnotnull("id_sugerencia")
        requests, dedup_state = _filter_new_requests(
            batch_df.filter(is_relevant), self.journal
        )
        requests = requests.withColumn(
            "is_filing", operation == INSERT_HISTORY.name
        ).drop("operacion")

        batch_by_time = {
            datetime.fromisoformat(time): batch
            for time, batch in last_commit.notes.get(_CLOCKS, {}).items()
        }
        latest = batch_df.agg(F.max("recibida_en")).first()[0]
        earliest = requests.agg(F.min("recibida_en")).first()[0]
        times = [
            time
            for time in (max(batch_by_time, default=None), earliest, latest)
            if time is not None
        ]
        if not times:
            return JournalEntry(
                {
                    **dedup_state.rows,
                    _SEEN_REQUESTS: requests,
                    _SETTLED_RESOLUTIONS: self.journal.read(_SETTLED_RESOLUTIONS),
                },
                dedup_state.notes,
            )
        lookback_start = min(times) - self.deadline
        start_batch = max(
            (
                batch + 1
                for time, batch in batch_by_time.items()
                if time < lookback_start
            ),
            default=0,
        )
        batch_by_time = {
            time: batch
            for time, batch in batch_by_time.items()
            if batch >= start_batch - 1
        } | {max(times): last_commit.batch + 1}

        is_recent = F.col("recibida_en") >= _timestamp_literal(lookback_start)
        is_overdue = F.col("recibida_en") < _timestamp_literal(
            max(times) - self.deadline
        )
        resolutions = self._paired(
            self.journal.read(_SEEN_REQUESTS, start_batch)
            .filter(is_recent)
            .unionByName(requests)
        )
        already_settled = self.journal.read(_SETTLED_RESOLUTIONS, start_batch).filter(
            is_recent
        )
        newly_settled = resolutions.filter(
            F.isnotnull("filing_id") | is_overdue
        ).subtract(already_settled)
        metadata = {
            **dedup_state.notes,
            _CLOCKS: {time.isoformat(): batch for time, batch in batch_by_time.items()},
        }
        return JournalEntry(
            {
                **dedup_state.rows,
                _SEEN_REQUESTS: requests,
                _SETTLED_RESOLUTIONS: newly_settled,
            },
            metadata,
        )

    def result(self) -> DataFrame:
        """Return every resolution with its filing and the delay in whole seconds. Both are null while unmatched."""
        first_filings = (
            self.journal.read(_SETTLED_RESOLUTIONS)
            .filter(F.isnotnull("filing_id"))
            .groupBy(LOG_NUMBER)
            .agg(F.min(F.struct("filed_at", "filing_id")).alias("first"))
        )
        delay = F.col("first.filed_at") - F.col("recibida_en")
        return (
            self.journal.read(_SEEN_REQUESTS)
            .filter(~F.col("is_filing"))
            .join(first_filings, LOG_NUMBER, "left")
            .select(
                LOG_NUMBER,
                "id_sugerencia",
                "first.filing_id",
                delay.cast("bigint").alias("delay_seconds"),
            )
        )

    def _paired(self, requests: DataFrame) -> DataFrame:
        resolutions = requests.filter(~F.col("is_filing")).drop("is_filing")
        filings = requests.filter("is_filing").select(
            "id_sugerencia",
            "recibida_en",
            F.col("recibida_en").alias("filed_at"),
            F.col(LOG_NUMBER).alias("filing_id"),
        )
        is_within_deadline = F.col("filed_at") <= F.col("recibida_en") + F.lit(
            self.deadline
        )
        joined_df = as_of_join(
            resolutions, filings, ["id_sugerencia"], "recibida_en", forward=True
        )
        return joined_df.withColumns(
            {
                name: F.when(is_within_deadline, F.col(name))
                for name in ("filed_at", "filing_id")
            }
        )


def _filter_new_requests(
    batch_df: DataFrame, journal: Journal
) -> tuple[DataFrame, JournalEntry]:
    """Return the new, in-order requests and a journal entry with the deduplication state and out-of-order requests."""
    requests = materialize(batch_df.distinct())
    log_number = F.col(LOG_NUMBER)
    min_id, max_id = requests.agg(F.min(log_number), F.max(log_number)).first()
    high_water_mark = journal.last.notes.get(_SEEN_THROUGH)
    out_of_order_df = requests.limit(0)
    if None not in (min_id, high_water_mark) and min_id <= high_water_mark:
        received_ids = journal.read(_RECEIVED_IDS).filter(log_number >= min_id)
        out_of_order_df = materialize(
            requests.filter(log_number <= high_water_mark).join(
                received_ids, LOG_NUMBER, "left_anti"
            )
        )
        requests = requests.filter(log_number > high_water_mark)
    outputs = {
        _RECEIVED_IDS: requests.unionByName(out_of_order_df).select(log_number),
        JournalTable("out_of_order", out_of_order_df.schema): out_of_order_df,
    }
    new_high_water_mark = max(
        (value for value in (max_id, high_water_mark) if value is not None),
        default=None,
    )
    return requests, JournalEntry(outputs, {_SEEN_THROUGH: new_high_water_mark})


def _timestamp_literal(time: datetime) -> Column:
    return F.lit(time.isoformat()).cast("timestamp_ntz")
