"""Prefilter a large table by the keys in a small batch."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from liftledger.functions.text import key_text
from liftledger.limits import FILTERED_TABLE_BYTES
from liftledger.model.tables import Table
from liftledger.operators.sieves import ApproximateKeyFilter
from liftledger.session import OnceCache
from liftledger.sources.database import Database

_HASH_BYTES = 8


def should_prefilter(db: Database, table: Table) -> bool:
    """Return whether the table is large enough that filtering at scan time is cheaper than a full shuffle."""
    return db.stored_bytes(table) + db.grown_bytes > FILTERED_TABLE_BYTES.value(
        db.spark
    )


class KeyFilter:
    """Filters large tables at scan time to avoid a full shuffle when they are joined with a small batch.

    A range predicate on the batch's ids lets Parquet skip whole files and row groups. The remaining rows are checked
    against a broadcast of the batch's key hashes, or a Bloom filter for larger batches. The check is skipped if the
    batch is too large even for that. The result may contain false positives, so callers must still join.
    """

    def __init__(self, db: Database, batch_df: DataFrame):
        self._db, self._batch = db, batch_df
        self._types = dict(batch_df.dtypes)
        self._filters = OnceCache()

    def applies_to(self, table: Table) -> bool:
        """Return whether the table is large enough to be worth filtering."""
        return should_prefilter(self._db, table)

    def stored_rows(self, table: Table, key_columns: Sequence[str] = ()) -> DataFrame:
        """Prefilter the table on ``key_columns``, by default its id. String keys are normalized with ``key_text``."""
        return self.narrow(self._db[table], table, key_columns)

    def narrow(
        self, rows: DataFrame, table: Table, key_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``stored_rows``, for any DataFrame whose size scales with the table."""
        if not self.applies_to(table):
            return rows
        key_columns = key_columns or [table.id]
        for name in key_columns:
            if self._types[name] == "bigint":
                rows = rows.filter(F.col(name).between(*self._extent[name]))
        if (
            self._extent["n_rows"] * _HASH_BYTES
            > self._db.stored_bytes(table) + self._db.grown_bytes
        ):
            # The batch's hashes are larger than the table, so collecting them would move more data than it saves.
            return rows
        key_hash = F.xxhash64(
            *(
                key_text(name) if self._types[name] == "string" else name
                for name in key_columns
            )
        )
        return self._filters(
            tuple(key_columns),
            lambda: ApproximateKeyFilter(self._batch, key_hash, self._extent["n_rows"]),
        ).passing(rows)

    @cached_property
    def _extent(self) -> Row:
        id_columns = (
            name for name, data_type in self._types.items() if data_type == "bigint"
        )
        id_ranges = (
            F.array(F.min(name), F.max(name)).alias(name) for name in id_columns
        )
        return self._batch.agg(F.count("*").alias("n_rows"), *id_ranges).first()
