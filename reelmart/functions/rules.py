"""Validation rules and null checks. Validation rules return null for null input."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.text import full_match

# Accepted age ratings: TV ratings followed by film ratings.
RATINGS = (
    "TV-Y",
    "TV-Y7",
    "TV-G",
    "TV-PG",
    "TV-14",
    "TV-MA",
    "G",
    "PG",
    "PG-13",
    "R",
    "NC-17",
    "UR",
)
# Accepted duration format: a number with an optional unit.
DURATION_PATTERN = "[0-9]+( min| Seasons?)?"


def valid_rating() -> Column:
    """Check whether ``rating`` exactly matches an accepted rating."""
    return F.col("rating").isin(*RATINGS)


def valid_duration() -> Column:
    """Check whether the entire ``duration`` value is a number of minutes or seasons."""
    return full_match(F.col("duration"), DURATION_PATTERN)


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any of the conditions is true."""
    return reduce(or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.isnull(column) for column in columns)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
