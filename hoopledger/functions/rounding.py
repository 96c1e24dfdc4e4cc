"""Quotients and means rounded from their exact decimal value, with ties rounded away from zero (HALF_UP).

An exact decimal tie can be off by one bit in either direction as a double, and floating-point sums depend on the
order of their terms. Decimal arithmetic avoids both problems but is many times slower, so it is used only for values
that need it. All functions build SQL strings so that catalog views can use them too.
"""

from __future__ import annotations

# Doubles are cast using their shortest round-trip representation, to 18 decimal places.
_DECIMAL_TYPE = "decimal(33, 18)"
# Values of this magnitude or greater are summed as doubles to avoid decimal overflow. A mean that includes such a
# value may be off in its last digit.
_LARGE_VALUE_THRESHOLD = "1e12D"
# Large values are scaled down by this power of two during summation to keep the sum finite.
_OVERFLOW_SCALE = f"{2.0**64!r}D"


def rounded_quotient_sql(
    whole: str, divisor: str, digits: int, divisor_type: str = _DECIMAL_TYPE
) -> str:
    """Build SQL to divide the integer ``whole`` by ``divisor``, to ``digits`` places; null unless ``divisor > 0``."""
    scale = 10**digits
    approx = f"(({whole}) * {scale}D / ({divisor}))"
    is_near_tie = f"abs({approx}) < 1e18D AND abs({approx} - rint({approx})) > 0.5D - abs({approx}) * 1e-15D"
    exact = _round_from_halves_sql(
        f"CAST({whole} AS decimal(19)) * {2 * scale} DIV CAST({divisor} AS {divisor_type})"
    )
    return f"if({divisor} > 0, if({is_near_tie}, {exact}, rint({approx})) / {scale}D + 0D, NULL)"


def sum_parts_sql(column: str, whole: bool = False) -> dict[str, str]:
    """Build the per-row SQL expressions whose sums are the inputs to :func:`mean_of_sums_sql`.

    Nearly all statistics are integers or have at most three decimal places, and are summed as integers.
    """
    count_part = {"values": f"int({column} IS NOT NULL)"}
    if whole:
        return count_part | {"units": f"bigint({column})"}
    is_fixed_point = f"abs({column}) < 1e3D AND rint({column} * 1e3D) / 1e3D = {column}"
    as_decimal = f"CAST(CAST({column} AS {_DECIMAL_TYPE}) * 1000 AS decimal(31, 16))"
    return count_part | {
        "thousandths": f"if({is_fixed_point}, bigint(rint({column} * 1e3D)), 0)",
        "fine_thousandths": f"if({is_fixed_point} OR abs({column}) >= {_LARGE_VALUE_THRESHOLD}, NULL, {as_decimal})",
        "huge": f"if(abs({column}) >= {_LARGE_VALUE_THRESHOLD}, {column} / {_OVERFLOW_SCALE}, 0)",
    }


def mean_of_sums_sql(sums: dict[str, str], digits: int) -> str:
    """Build SQL for the rounded mean from the summed :func:`sum_parts_sql` expressions; null if the count is zero."""
    scale, count = 10**digits, sums["values"]
    if "units" in sums:
        # Spark rounds a double's shortest decimal representation. For sums of up to 14 digits, that representation
        # is a tie only if the exact mean is.
        return f"round(try_divide({sums['units']}, {count}), {digits})"
    thousandths = f"{sums['thousandths']} + coalesce({sums['fine_thousandths']}, 0)"
    exact = _round_from_halves_sql(f"({thousandths}) DIV ({count} * {500 / scale:g})")
    return f"if({count} > 0, {exact} / {scale}D + round({sums['huge']} / {count} * {_OVERFLOW_SCALE}, {digits}), NULL)"


def rounded_mean_sql(column: str, digits: int, whole: bool = False) -> str:
    """Build SQL for the rounded mean of non-null doubles (integers if ``whole`` is set); null if there are none."""
    return mean_of_sums_sql(
        {name: f"sum({part})" for name, part in sum_parts_sql(column, whole).items()},
        digits,
    )


def stable_mean_sql(column: str) -> str:
    """Build SQL for an order-independent mean of the non-null values, each rounded to nine decimal places."""
    return f"try_divide(sum(rint({column} * 1e9D)), count({column}) * 1e9D)"


def _round_from_halves_sql(doubled_quotient: str) -> str:
    """Build SQL to round a quotient ``q`` given ``trunc(2 * q)``. Spark's ``DIV`` is exact, whereas ``/`` rounds."""
    return f"round({doubled_quotient} * 0.5D)"
