"""Basketball and salary metrics. Undefined results are null, never NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_MINUTES = 36
GAME_MINUTES = 48
# A free-throw attempt counts as 44% of a field-goal attempt in true shooting.
FREE_THROW_PERCENT = 44


def safe_divide(numerator: Column, divisor: Column) -> Column:
    """Return ``numerator / divisor`` if the divisor is positive, otherwise null."""
    return F.when(divisor > 0, numerator / divisor)


def per36(stat: Column, minutes: Column) -> Column:
    """Scale a statistic to 36 minutes of play."""
    return safe_divide(stat.cast("double") * STANDARD_MINUTES, minutes)


def true_shooting(points: Column, fg_attempted: Column, ft_attempted: Column) -> Column:
    """Compute true shooting percentage, ``PTS / (2 * (FGA + 0.44 * FTA))``, which may exceed 1.

    Uses integer arithmetic until the final division to avoid intermediate rounding error.
    """
    scaled_attempts = (
        fg_attempted.cast("bigint") * 100
        + ft_attempted.cast("bigint") * FREE_THROW_PERCENT
    )
    return safe_divide(points.cast("bigint") * 100, 2 * scaled_attempts)


def is_home(matchup: Column) -> Column:
    """Return true for home matchups (``A vs. B``). Anything else, including null, is treated as away."""
    return F.coalesce(matchup.contains("vs."), F.lit(False))


def estimate_plays(
    fg_attempted: Column, ft_attempted: Column, turnovers: Column
) -> Column:
    """Estimate the number of plays ending in a field-goal attempt, free throws or a turnover."""
    return fg_attempted + ft_attempted * (FREE_THROW_PERCENT / 100) + turnovers


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round an integer down to a multiple of ``width``."""
    return F.try_subtract(value, F.pmod(value, F.lit(width)))


def decade(season: Column) -> Column:
    """Return the first season of the decade."""
    return floor_to_multiple(season, 10)


def overpay_amount(actual: Column, predicted: Column) -> Column:
    """Return actual minus predicted salary, rounded to whole dollars."""
    return F.round(actual - predicted, 0)


def overpay_pct(actual: Column, predicted: Column) -> Column:
    """Return the percentage paid above the prediction, to one decimal place. A negative prediction flips the sign."""
    return F.round((actual - predicted) / F.nullif(predicted, F.lit(0.0)) * 100, 1)
