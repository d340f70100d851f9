"""Create streaming jobs by name, configured from the batch run's output folder."""

from pyspark.sql.types import StructType

from freshet.plans.stages import Outputs
from freshet.sources.schemas import SCHEMAS
from freshet.streaming.alert_board import AlertBoardStream
from freshet.streaming.anomaly_scores import AnomalyScoreStream
from freshet.streaming.impacts import MonthlyImpactStream
from freshet.streaming.job import StreamJob
from freshet.streaming.rain_features import RainFeatureStream
from freshet.streaming.rain_warnings import RainWarningStream
from freshet.streaming.weather import DailyWeatherStream

# Jobs that don't depend on batch outputs, each with the table that defines its input schema.
_STANDALONE_STREAMS = {
    "weather": (DailyWeatherStream, "weather_readings"),
    "rain-warnings": (RainWarningStream, "weather_readings"),
    "impacts": (MonthlyImpactStream, "incident_reports"),
    "rain-features": (RainFeatureStream, "environment_monthly"),
}
STREAM_NAMES = (*_STANDALONE_STREAMS, "alert-board", "anomaly-scores")


def create_stream_job(
    outputs: Outputs, name: str
) -> tuple[StreamJob, StructType | str]:
    """Return the streaming job called ``name`` and its input schema."""
    spark = outputs.spark
    folder = f"{outputs.streams}/{name}"
    if name == "alert-board":
        timestamp = outputs.snapshots.newest_stamp("environment")
        records = outputs.snapshots.read("environment", timestamp)
        return (
            AlertBoardStream(spark, folder, records, timestamp),
            SCHEMAS["score_deliveries"],
        )
    if name == "anomaly-scores":
        schema = outputs.snapshots.read("features").schema
        return AnomalyScoreStream(spark, folder, outputs.models), schema
    job_type, table = _STANDALONE_STREAMS[name]
    return job_type(spark, folder), SCHEMAS[table]
