"""Arithmetic and formatting helpers that treat missing and invalid values as null."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_LIMIT = float(2**63)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it in sums."""
    return F.when(~F.isnan(value), value)


def nan_to_null_columns(column_names: Iterable[str]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that applies ``nan_to_null`` to each named column."""
    return {name: nan_to_null(F.col(name)) for name in column_names}


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return whether all of the named columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))


def whole_volume(volume: Column) -> Column:
    """Truncate a volume to a long, returning null if it is NaN or overflows 64 bits."""
    in_range = (volume >= -_BIGINT_LIMIT) & (volume < _BIGINT_LIMIT)
    return F.when(in_range, volume.try_cast("long"))


def total_volume(volume: Column) -> Column:
    """Sum the volume, treating nulls as 0. Overflow returns null instead of failing the job."""
    return F.try_sum(F.coalesce(volume, F.lit(0)))


def sum_volume_as_decimal(volume: Column) -> Column:
    """Sum the volume as a decimal, so that partial sums can be re-aggregated without overflow."""
    return F.sum(F.coalesce(volume, F.lit(0)).cast("decimal(38, 0)"))


def relative_change(before: Column, after: Column) -> Column:
    """Return ``(after - before) / before``, or null if ``before`` is zero."""
    return F.try_divide(after - before, before)


def fraction_where(condition: Column, among: Column | None = None) -> Column:
    """Aggregate the fraction of rows matching ``condition``, optionally filtered by ``among``.

    A null condition is treated as false.
    """
    indicator = F.when(condition, 1.0).otherwise(0.0)
    return F.avg(indicator if among is None else F.when(among, indicator))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate the Pearson correlation over the rows where both values are non-null.

    Returns null if either column has zero variance. The built-in ``corr`` divides by zero in
    that case, which raises an error in ANSI mode.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    is_defined = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & coefficient.isNotNull()
    return F.when(is_defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient)))


def format_fixed_point(value: Column, places: int) -> Column:
    """Format a number to ``places`` decimals, rounding its exact binary value half to even.

    The output has no thousands separators, and a negative value keeps its sign when it rounds
    to zero. It is exact up to 15 significant digits.
    """
    # The JVM treats half of the last decimal place (e.g. 0.0005) as a tie, although no double
    # equals that value exactly.
    half_unit = float(f"5e-{places + 1}")
    adjusted = F.when(
        F.abs(value) == half_unit, F.signum(value) * round(half_unit, places)
    ).otherwise(value)
    return F.call_function("format_number", adjusted, F.lit("0." + "0" * places))
