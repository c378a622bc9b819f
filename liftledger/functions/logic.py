"""Helpers for combining predicates and reporting which ones are true."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(predicates: Iterable[Column]) -> Column:
    """Return whether any predicate is true. Nulls and an empty list evaluate to false."""
    return reduce(or_, predicates, F.lit(False)).eqNullSafe(True)


def first_true_name(
    predicates: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true predicate, or ``otherwise`` if there is none."""
    return F.coalesce(
        *(F.when(predicate, name) for name, predicate in predicates.items()),
        F.lit(otherwise)
    )


def all_true_names(predicates: Mapping[str, Column]) -> Column:
    """Return the names of all true predicates as an array."""
    return F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in predicates.items()))
    )
