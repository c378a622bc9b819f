"""Helpers for reading and writing directories of Parquet tables without Spark."""

import os
import zlib
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from liftledger.model.tables import TABLES
from liftledger.sources.database import INPUT_TABLES

ALL_TABLES = {table.name: table for table in (*TABLES, *INPUT_TABLES)}
_DEFAULT_VALUES_BY_TYPE = {
    "string": "x",
    "date": date(2026, 1, 1),
    "timestamp_ntz": datetime(2026, 7, 1, 12),
}


def write_tables(data_dir, **rows_by_table):
    """Write every table not already stored as a directory, empty by default, and return ``data_dir``.

    Omitted required columns are filled with a default value.
    """
    assert rows_by_table.keys() <= ALL_TABLES.keys()
    for name in ALL_TABLES:
        if not (path := Path(data_dir) / f"{name}.parquet").is_dir():
            write_rows(path, name, rows_by_table.get(name, []))
    return str(data_dir)


def write_rows(path, table_name, rows):
    table = ALL_TABLES[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    filled_rows = [
        {column.name: _get_column_value(row, column) for column in table.fields}
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(filled_rows, to_arrow_schema(table.schema)), path
    )


def write_inbox_file(inbox_dir, table, table_rows):
    """Add a Parquet file to the inbox with a later modification time than the previous files."""
    file_number = len(list(inbox_dir.glob("*"))) + 1
    write_rows(inbox_dir / f"{file_number}.parquet", table.name, table_rows)
    os.utime(inbox_dir / f"{file_number}.parquet", (file_number, file_number))


def read_tables(data_dir):
    return {
        name: pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
        for name in ALL_TABLES
    }


def write_split_table(data_dir, table_name, table_rows, n_files):
    """Write a table as files with equal row counts (0.parquet, 1.parquet, ...) and return their directory."""
    rows_per_file = len(table_rows) // n_files
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    for file_number in range(n_files):
        write_rows(
            table_dir / f"{file_number}.parquet",
            table_name,
            table_rows[file_number * rows_per_file :][:rows_per_file],
        )
    return table_dir


def compute_checksum(table_rows, columns):
    """Return the sum of per-row CRC-32 checksums, with each row's values formatted as text and joined by '|'."""

    def format_value(value):
        return (
            "<null>"
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )

    return sum(
        zlib.crc32("|".join(format_value(row[name]) for name in columns).encode())
        for row in table_rows
    )


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def rows(columns, *values):
    """Build row dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def request_log(*requests):
    """Build request log rows from (operation, arguments) pairs, with sequential IDs starting at 1."""
    return [
        {"id_solicitud": request_id, "operacion": operation, **arguments}
        for request_id, (operation, arguments) in enumerate(requests, start=1)
    ]


def _get_column_value(row, column):
    value = row.get(
        column.name,
        (
            _DEFAULT_VALUES_BY_TYPE.get(column.type.typeName(), 1)
            if column.required
            else None
        ),
    )
    return (
        Decimal(str(value))
        if isinstance(column.type, DecimalType) and value is not None
        else value
    )
