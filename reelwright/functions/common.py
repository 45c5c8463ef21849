"""General-purpose column expressions shared across modules."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    create_map,
    explode_outer,
    expr,
    lit,
    transform,
    try_element_at,
    when,
)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    Spark inlines a plain expression into every filter that references it, which would re-parse a record
    for each field tested. It does not inline through a generator. Use at most one per ``select``.
    """
    return explode_outer(array(value))


def with_bound_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the names of the checks that evaluate to false or null, in alphabetical order."""
    failed_names = array(
        *[when(checks[name], None).otherwise(name) for name in sorted(checks)]
    )
    return array_compact(failed_names.cast("array<string>"))


def translate(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the value in a small literal mapping, returning null if the key is missing."""
    return try_element_at(
        create_map(*[lit(item) for pair in mapping.items() for item in pair]), value
    )


def half_up_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """Divide two non-negative integer SQL expressions, rounding half up without floating-point error."""
    scale = 10**digits
    scaled_quotient = f"(2 * {scale} * ({numerator}) + {denominator}) DIV nullif(2 * {denominator}, 0)"
    return expr(f"({scaled_quotient}) / {scale}D")


def page_number(position: str, page_size: int | str) -> Column:
    """Return the 1-based page number of a position. Applied to the last position, this gives the page count.

    ``page_size`` may be an integer or a column name.
    """
    return expr(f"({position} + {page_size} - 1) DIV {page_size}")
