"""Test the column audit against a brute-force profile. Other audits are checked against reference SQL elsewhere."""

from liftledger.model.tables import TABLES
from liftledger.plans.audits.declared import audit_columns
from tests.support.compare import assert_same_rows
from tests.support.datasets import read_tables, write_tables
from tests.support.messy import generate_messy_tables


def test_column_audit_matches_brute_force_with_duplicate_ids_and_nulls(spark, tmp_path):
    tables = generate_messy_tables(seed=3, requests=0) | {"historial_progresion": []}
    tables["coach"] += [
        tables["coach"][0],
        tables["coach"][0],
        {"id_coach": None, "email": None},
    ]
    stored = read_tables(write_tables(tmp_path, **tables))

    def profile_column(table, column):
        values = [
            row[column.name]
            for row in stored[table.name]
            if row[column.name] is not None
        ]
        lengths = [len(value) for value in values] if column.max_length else []
        return {
            "table_name": table.name,
            "column_name": column.name,
            "required": column.required,
            "n_rows": len(stored[table.name]),
            "n_null": len(stored[table.name]) - len(values),
            "n_repeated": (
                len(values) - len(set(values)) if column.name == table.id else None
            ),
            "max_length": max(lengths, default=None),
            "n_too_long": (
                sum(length > column.max_length for length in lengths)
                if column.max_length
                else None
            ),
        }

    expected = [
        profile_column(table, column) for table in TABLES for column in table.fields
    ]
    assert_same_rows(audit_columns(spark, str(tmp_path)), expected)


def test_all_constraints_are_declared():
    assert sum(len(table.parents) + bool(table.codes) for table in TABLES) == 18
    assert sum(len(table.checks) for table in TABLES) == 16
    assert sum(bool(table.unique) for table in TABLES) == 10
    assert sum(bool(table.single_per) for table in TABLES) == 2
