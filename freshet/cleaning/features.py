"""Model features: recent rainfall per sub-district, season, land cover and a risk index."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from freshet.cleaning.environment import SUBDISTRICT
from freshet.cleaning.landcover import get_indicator_names, add_indicator_columns
from freshet.functions.columns import nulls_last
from freshet.functions.dates import season_code
from freshet.functions.numbers import round_half_even
from freshet.operators.ordered import OrderedGroups
from freshet.sources.snapshots import Snapshots

# Lag offset or window size, in rows, for each rainfall feature.
LAGS = {"hujan_lag1": 1, "hujan_lag3": 3, "hujan_lag7": 7}
ROLLING_MEANS = {"rolling_avg_3": 3, "rolling_avg_7": 7, "rolling_avg_14": 14}
RAIN_FEATURES = (*LAGS, *ROLLING_MEANS)
MAX_LOOKBACK_ROWS = max(*LAGS.values(), *(size - 1 for size in ROLLING_MEANS.values()))

# Weight of each measure's absolute value in the risk index. Higher elevation lowers the risk.
RISK_INDEX_WEIGHTS = {
    "avg_rainfall": 0.4,
    "soil_moisture": 0.2,
    "slope": 0.15,
    "elevation": -0.1,
    "ndvi": 0.15,
}
DECIMALS = 3


def group_by_subdistrict(records: DataFrame) -> OrderedGroups:
    """Group by sub-district, ordering by year and month (nulls last), then ``record_no``."""
    order_by = [*nulls_last("tahun"), *nulls_last("bulan"), "record_no"]
    return OrderedGroups(records, SUBDISTRICT, order_by)


def rain_features(series: WindowSpec) -> dict[str, Column]:
    """Build rainfall lags and rolling means over rows (not months), filling nulls with 0."""
    lags = {
        name: F.lag("avg_rainfall", offset).over(series)
        for name, offset in LAGS.items()
    }
    rolling_means = {
        name: F.avg("avg_rainfall").over(series.rowsBetween(1 - size, 0))
        for name, size in ROLLING_MEANS.items()
    }
    return {
        name: F.coalesce(round_half_even(expr, DECIMALS), F.lit(0.0))
        for name, expr in (lags | rolling_means).items()
    }


def add_numeric_features(environment: DataFrame) -> DataFrame:
    """Add all features to the cleaned records except land cover, which needs a separate pass."""
    risk_index = sum(
        F.abs(name) * weight for name, weight in RISK_INDEX_WEIGHTS.items()
    )
    groups = group_by_subdistrict(environment)
    return groups.with_neighbours(
        environment, rain_features, back=MAX_LOOKBACK_ROWS
    ).withColumns(
        {
            "risiko_index": round_half_even(risk_index, DECIMALS),
            "musim_encoded": season_code(F.col("musim")),
        }
    )


def build_features(environment: DataFrame) -> DataFrame:
    """Add numeric features, ``lc_column`` and land-cover indicators to the cleaned records."""
    return add_indicator_columns(
        add_numeric_features(environment), get_indicator_names(environment)
    )


def drop_indicator_columns(features: DataFrame) -> DataFrame:
    """Drop the data-dependent columns after ``lc_column``, leaving a fixed schema."""
    return features.select(*features.columns[: features.columns.index("lc_column") + 1])


def publish_features(
    environment: DataFrame, snapshots: Snapshots, timestamp: str
) -> DataFrame:
    """Build features from the cleaned records and publish them as a snapshot."""
    return snapshots.publish("features", build_features(environment), timestamp)
