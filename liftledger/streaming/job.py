"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from liftledger.model.tables import Table
from liftledger.sources.database import Database
from liftledger.sources.scratch import output_location, scratch_scope
from liftledger.streaming.journal import JournalEntry, Journal


class StreamJob(ABC):
    """A streaming job that commits each micro-batch as an entry in the journal at ``output_dir``.

    Processing runs in ``foreachBatch`` so that it can share code with the batch jobs and use adaptive query execution,
    which handles skewed join keys. A job restarted with the same ``output_dir`` resumes where it stopped.
    The tables in ``data_dir`` are treated as static while the job runs.
    """

    source: ClassVar[Table]
    output_mode: ClassVar[str] = "append"

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.db = Database.open(spark, data_dir)
        self.journal = Journal(output_location(spark, output_dir))

    @abstractmethod
    def process(self, batch_df: DataFrame) -> JournalEntry:
        """Build the journal entry for a micro-batch, given the entries committed so far."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed micro-batch."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before the rows reach ``process``."""
        return stream

    def grown_tables(self, overrides: Mapping[Table, DataFrame]) -> Database:
        """Return the stored tables with ``overrides`` applied. Any table may have grown by up to the journal's size."""
        return self.db.with_rows(overrides, self.journal.last.n_bytes)

    def watch(self, input_path: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the Parquet files arriving at ``input_path`` as a stream, oldest first."""
        reader = self.spark.readStream.schema(self.source.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_path)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start processing any stream of ``source`` rows. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        self.journal.folder.reserve(job=type(self).__name__, tables=self.db.paths)
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.journal.folder}/_checkpoint")
            .foreachBatch(self._on_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id <= self.journal.last.batch:
            # Spark is replaying a committed batch. The rows must still be evaluated to update any streaming state.
            rows.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            self.journal.commit(batch_id, self.process(rows))
