"""Column expressions for validating and ordering trades."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when

BUY = "buy"
SELL = "sell"

# Composite key, since trade ids are not unique across symbols. Spark sorts fastest with the id first.
TRADE_IDENTITY = ["trade_id", "symbol"]
# Columns used to display a single trade in reports.
TRADE_DISPLAY_COLUMNS = ["symbol", "trade_id", "exchange_time_ts", "price"]


def is_finite_positive(col_name: str) -> Column:
    """Check whether a value is finite and positive. NaN fails because Spark orders it above infinity."""
    return (col(col_name) > 0) & (col(col_name) < float("inf"))


def is_valid_trade() -> Column:
    """Check whether a row has a symbol, a timestamp, and a finite, positive price and size."""
    return (
        col("symbol").isNotNull()
        & col("exchange_time_ts").isNotNull()
        & is_finite_positive("price")
        & is_finite_positive("size")
    )


def tick_struct(*tie_breakers: str) -> Column:
    """Build a struct that sorts trades in execution order, so `min` is the open and `max` the close.

    Fills of one order share a timestamp, and a corrected trade also shares its id. Breaking ties on
    price makes the result independent of arrival order and partitioning.
    """
    return struct("exchange_time_ts", "trade_id", "price", *tie_breakers)


def turnover() -> Column:
    """Return a trade's notional value in the quote currency."""
    return col("price") * col("size")


def side_volume(side: str) -> Column:
    """Sum the sizes of trades that match `side` exactly, or return null if there are none."""
    return F.sum(when(col("side") == side, col("size")))


def clamp(mean: Column | str, low: Column | str, high: Column | str) -> Column:
    """Clamp a mean price to [low, high], since floating-point error can push it slightly out of range."""
    return greatest(low, least(mean, high))
