"""Map rainfall and flood probabilities to risk levels, alert levels and display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.domain import (
    ALERT_SCORE_LIMITS,
    CRITICAL,
    FLOOD_STATUS,
    RISK_LEVELS,
    RISK_RAIN_LIMITS,
)


def risk_level(rain: Column) -> Column:
    """Map rainfall to a risk level. Missing rainfall is critical, as it cannot be assumed safe."""
    return F.coalesce(_bucketize(rain, RISK_RAIN_LIMITS), F.lit(CRITICAL))


def risk_ordinal(level: Column) -> Column:
    """Encode a risk level as an ordinal, starting at 0 for the lowest."""
    return (F.array_position(F.lit(list(RISK_LEVELS)), level) - 1).cast("int")


def alert_level(score: Column) -> Column:
    """Map a flood probability to an alert level, or null if it is exactly 0 or out of range."""
    return F.when(score > 0, _bucketize(score, ALERT_SCORE_LIMITS))


def flood_status(is_flooded: Column) -> Column:
    """Map a boolean flood label to the display text used in charts."""
    return F.when(is_flooded, FLOOD_STATUS[True]).otherwise(FLOOD_STATUS[False])


def _bucketize(value: Column, upper_bounds: dict[str, float]) -> Column:
    return F.coalesce(
        *[F.when(value <= bound, name) for name, bound in upper_bounds.items()]
    )
