"""An append-only Parquet table whose loads are deduplicated by key against earlier loads."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from liftledger.operators.joins import skew_join
from liftledger.sources.literals import create_literal_df
from liftledger.sources.location import Location


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table with one atomically written ``load=<id>`` directory per load, optionally partitioned by ``folder_per``."""

    location: Location
    key: tuple[str, ...]
    folder_per: str | None = None

    def read(self, schema: StructType) -> DataFrame:
        if not self.location.names():
            return create_literal_df(self.location.spark, [], schema)
        return self.location.read(schema).select(schema.names)

    def add_new(self, rows: DataFrame) -> None:
        """Append the rows whose key is not already in the table."""
        existing_keys_df = self.read(rows.schema).select(*self.key).distinct()
        self.add(
            skew_join(rows, existing_keys_df, self.key, "left_anti").select(
                rows.columns
            )
        )

    def add(self, rows: DataFrame) -> None:
        """Append rows without deduplicating. The caller must ensure that their keys are new."""
        (self.location / f"load={uuid4()}").write_once(
            rows, [self.folder_per] if self.folder_per else []
        )
