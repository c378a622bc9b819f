"""Table constraints as column expressions. The predicates never evaluate to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftledger.functions.logic import any_of
from liftledger.functions.text import key_text
from liftledger.model.codes import ACTIVE
from liftledger.model.tables import TEXT, Table


def has_missing_value(table: Table) -> Column:
    """Return whether any required column is null."""
    return any_of(
        F.col(column.name).isNull() for column in table.fields if column.required
    )


def exceeds_max_length(table: Table) -> Column:
    """Return whether any string column exceeds its maximum length."""
    return any_of(
        F.char_length(column.name) > column.max_length
        for column in table.fields
        if column.max_length
    )


def fails_check(table: Table, *names: str) -> Column:
    """Return whether any of the named check constraints fails. Defaults to all of the table's checks."""
    return any_of(~F.expr(table.checks[name]) for name in names or table.checks)


def value_violations(table: Table) -> dict[str, Column]:
    """Return the three row-level violation predicates, keyed by the names that loaders report."""
    return {
        "required": has_missing_value(table),
        "length": exceeds_max_length(table),
        "check": fails_check(table),
    }


def has_invalid_code(table: Table) -> Column:
    """Return whether the state or action column holds a code that is not in its code list."""
    return any_of([~table.codes.is_listed()] if table.codes else [])


def normalized_unique_key(table: Table) -> dict[str, Column]:
    """Return the unique key columns normalized for comparison, with aliases that don't collide with stored columns."""
    text_columns = {column.name for column in table.fields if column.type == TEXT}
    return {
        f"key_{name}": key_text(name) if name in text_columns else F.col(name)
        for name in table.unique
    }


def is_open(table: Table) -> Column:
    """Return whether the row is in state 1 (active or pending). ``table.single_per`` allows one such row per parent."""
    return F.col(table.codes.column).eqNullSafe(ACTIVE)
