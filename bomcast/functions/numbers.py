"""Numeric expressions that stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    floor,
    greatest,
    lit,
    sha2,
    signum,
    substring,
    when,
)

# Amounts up to this size are treated as floating-point noise around zero.
EPSILON = 1e-9

# Multiplying by this splits a double into two halves whose products with 100 are exact.
_VELTKAMP_FACTOR = 2.0**27 + 1
# From here on doubles lie more than 0.01 apart, so rounding to two decimals changes nothing.
_ROUNDING_LIMIT = 2.0**46


def finite_or_null(value: Column) -> Column:
    """The value, or null for NaN and the infinities."""
    return when(F.abs(value) < float("inf"), value)


def zero_if_negligible(value: Column, noise: float) -> Column:
    """The value, or 0 where it is no further from that than the noise."""
    return when(F.abs(value) > noise, value).otherwise(0.0)


def positive_or_zero(value: Column) -> Column:
    """The value, or 0 where it is null, negative or not finite."""
    return greatest(finite_or_null(value), lit(0.0))


def round_hundredths(value: Column) -> Column:
    """Round a double's exact binary value to two decimals, halves away from zero.

    ``F.round`` works on the shortest decimal text and makes 1.01 of 1.005, though that double lies
    just below the half. Here the error of ``value * 100`` is recovered exactly (Dekker, 1971) and
    decides such cases. Values that are not finite give null.
    """
    size = F.abs(value)
    scaled = size * 100
    high = size * _VELTKAMP_FACTOR - (size * _VELTKAMP_FACTOR - size)
    error = (high * 100 - scaled) + (size - high) * 100
    below = floor(scaled)
    hundredths = below + ((scaled - below - 0.5) + error >= 0).cast("long")
    rounded = hundredths * signum(value).cast("long") / 100.0
    return when(size < _ROUNDING_LIMIT, rounded).otherwise(finite_or_null(value))


def sum_or_zero(value: Column | str) -> Column:
    """A sum of doubles that is 0 rather than null when there is nothing to add."""
    return coalesce(F.sum(value), lit(0.0))


def set_fingerprint(member: Column) -> Column:
    """Aggregate texts to a 120-bit digest that does not depend on their order.

    It is a sum of hashes, so a set of any size is reduced before the shuffle and never held whole.
    """
    digest = sha2(member, 256)
    halves = [conv(substring(digest, start, 15), 16, 10) for start in (1, 16)]
    return concat_ws("-", *[F.sum(half.cast("decimal(28,0)")) for half in halves])
