"""Default symbols and timestamps for the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tapewick.sources.scratch import new_folder

LEAD_SYMBOL = "BTC-USD"
SECOND_SYMBOL = "ETH-USD"
VENUE = "demo_venue"

# The dashboard's as-of time, in local time and UTC. Fixed so that results are reproducible.
CLOCK = datetime(2024, 3, 1, 7, 20)
CLOCK_INSTANT = datetime(2024, 3, 1, 0, 20, tzinfo=UTC)
# Local time at the end of the captured feed.
FEED_CLOCK = datetime(2024, 3, 2, 18, 0)
# Models are trained on trades before this local time and score trades at or after it.
TRAINING_END = datetime(2024, 3, 1)
FORECAST_END = datetime(2024, 3, 1, 7, 0)
# Time range of consumer processing to replay during a repair.
REPAIR_START = datetime(2024, 2, 29, 21, 0, tzinfo=UTC)
REPAIR_END = datetime(2024, 3, 1, 0, 0, tzinfo=UTC)

NARROW_TABLE = "market.trades"
WIDE_TABLE = "market.batch_trades"


def work_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the directory for a query's tables and checkpoints."""
    return str(output_dir).rstrip("/") if output_dir else new_folder(spark, "output")
