"""Statistical expressions that Spark lacks, or whose built-in versions fail on constant input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    coalesce,
    covar_pop,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from pulselake.functions.columns import clamp

ZERO_TOLERANCE = 1e-6
SIGNIFICANCE_LEVEL = 0.05

# Rounding precision for threshold comparisons, so that summation order cannot change the result.
THRESHOLD_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values, usually floating-point error, with exactly zero."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def exceeds(value: Column, threshold: float) -> Column:
    """Return whether the absolute value exceeds ``threshold``, ignoring floating-point error."""
    return F.round(F.abs(value), THRESHOLD_DECIMALS) > threshold


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or zero if the ratio is undefined."""
    return coalesce(try_divide(100.0 * part, total), lit(0.0))


def has_multiple_values(value: Column) -> Column:
    """Aggregate: whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def correlation_of_moments(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Compute Pearson's r from centred sums of products and squares."""
    return clamp(try_divide(sxy, sqrt(sxx * syy)), -1.0, 1.0)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: Pearson's r of two non-null columns, or null if either is constant."""
    r = correlation_of_moments(covar_pop(x, y), var_pop(x), var_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), r)


def correlation_p_value(r: Column, sample_size: Column) -> Column:
    """Compute the two-sided Student's t p-value of a correlation ``r`` over three or more points.

    For integer degrees of freedom the distribution is a finite series in ``1 - r * r``; see
    Abramowitz and Stegun, Handbook of Mathematical Functions, 26.7.3 and 26.7.4. The series is
    evaluated with Horner's method.
    """
    dof = sample_size.cast("int") - 2
    parity = dof % 2
    sine, cosine_squared = F.abs(r), 1 - r * r
    term_count = floor(dof / 2).cast("int")
    polynomial = aggregate(
        sequence(term_count, lit(1)),
        lit(0.0),
        lambda acc, k: 1
        + acc * cosine_squared * (2 * k - 1 + parity) / (2 * k + parity),
    )
    series = sine * when(term_count > 0, polynomial).otherwise(0.0)
    central_probability = when(parity == 0, series).otherwise(
        (asin(sine) + sqrt(cosine_squared) * series) * (2 / math.pi)
    )
    return when(r.isNotNull() & (dof > 0), greatest(1 - central_probability, lit(0.0)))
