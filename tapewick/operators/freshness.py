"""Data freshness metrics for trades: latency, out-of-order records and outages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    unix_micros,
    when,
    zeroifnull,
)

from tapewick.functions.text import pushdown_barrier
from tapewick.functions.times import (
    SECONDS_PER_DAY,
    HOUR,
    LOCAL_ZONE,
    MICROS_PER_SECOND,
    bucket_start,
    micros_between,
    parse_instant,
    slot_number,
    to_local,
)
from tapewick.operators import offsets, ordered
from tapewick.operators.candles import with_time_bucket
from tapewick.operators.quantiles import exact_percentiles
from tapewick.operators.records import (
    LOG_ADDRESS,
    LOG_PARTITION,
    parse_payloads,
    parse_trades,
    with_local_time,
)
from tapewick.sources.scratch import materialize

HOPS = ("venue", "publish", "store")


def with_delay(trades: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add `delay_micros`, the venue-to-publisher latency, dropping trades missing either timestamp."""
    timestamped = with_local_time(trades, "ingest_time", zone).dropna(
        subset=["exchange_time_ts", "ingest_time_ts"]
    )
    return timestamped.withColumn(
        "delay_micros", micros_between(col("exchange_time_ts"), col("ingest_time_ts"))
    )


def delay_report(
    trades: DataFrame, slo_seconds: float = 15, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Report exact latency percentiles and counts of SLO breaches and negative delays per exchange hour."""
    delay = col("delay_micros")
    percentiles = {"p50_micros": 50, "p95_micros": 95, "p99_micros": 99}
    # Materializing two values per trade is cheaper than reparsing timestamps on each pass.
    delays = materialize(
        with_time_bucket(with_delay(trades, zone), HOUR, "hour_start").select(
            "hour_start", delay
        )
    )
    totals = delays.groupBy("hour_start").agg(
        count("*").alias("trades"),
        F.max(delay).alias("max_micros"),
        count_if(delay > int(slo_seconds * MICROS_PER_SECOND)).alias("over_goal"),
        count_if(delay < 0).alias("negative"),
    )
    return totals.join(
        exact_percentiles(delays, ["hour_start"], "delay_micros", percentiles),
        "hour_start",
    ).select(
        "hour_start", "trades", *percentiles, "max_micros", "over_goal", "negative"
    )


def hop_delays(
    records: DataFrame, slo_seconds: float = 15, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Report feed and publish latency per topic and UTC hour of the log timestamp.

    The feed hop is venue to publisher, and the publish hop is publisher to log. When a trade's
    combined latency exceeds the SLO, the breach is attributed to the slower hop. Records missing
    either payload timestamp are excluded.
    """
    delays = with_delay(parse_trades(records, "ingest_time", zone=zone), zone)
    log_time = to_local(col("log_timestamp"), zone)
    feed_delay = col("delay_micros")
    publish_delay = col("publish_micros")
    exceeds_slo = feed_delay + publish_delay > int(slo_seconds * MICROS_PER_SECOND)
    return (
        delays.withColumn(
            "publish_micros", micros_between(col("ingest_time_ts"), log_time)
        )
        .withColumn("hour_start", bucket_start("log_timestamp", HOUR))
        .groupBy("topic", "hour_start")
        .agg(
            count("*").alias("trades"),
            avg(feed_delay).alias("feed_mean_micros"),
            F.max(feed_delay).alias("feed_max_micros"),
            avg(publish_delay).alias("publish_mean_micros"),
            F.max(publish_delay).alias("publish_max_micros"),
            count_if(exceeds_slo & (feed_delay >= publish_delay)).alias("late_by_feed"),
            count_if(exceeds_slo & (feed_delay < publish_delay)).alias(
                "late_by_publish"
            ),
        )
    )


def end_to_end_delays(
    records: DataFrame,
    saved_offsets: DataFrame,
    slo_seconds: float = 15,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Report exact latency percentiles for each hop, per topic and local hour of the log timestamp.

    The hops are venue to publisher, publisher to log, and log to the micro-batch that reads the record.
    Records not yet in a batch are pending and have only the first two. SLO breaches are attributed to the
    slowest hop, or the earliest on a tie. Records missing either payload timestamp are excluded.
    """
    keys = ["topic", "hour_start"]
    percentiles = {"p50": 50, "p95": 95}
    delays = materialize(_compute_hop_durations(records, saved_offsets, zone))
    exceeds_slo = col("venue") + col("publish") + zeroifnull("store") > int(
        slo_seconds * MICROS_PER_SECOND
    )
    slowest_hop = coalesce(*[when(col(hop) == greatest(*HOPS), hop) for hop in HOPS])
    totals = delays.groupBy(*keys).agg(
        count("*").alias("trades"),
        count_if(col("store").isNull()).alias("pending"),
        count_if(exceeds_slo).alias("over_goal"),
        *[
            count_if(exceeds_slo & (slowest_hop == hop)).alias(f"slow_{hop}")
            for hop in HOPS
        ],
    )
    unpivoted = delays.unpivot(keys, list(HOPS), "hop", "micros").filter(
        col("micros").isNotNull()
    )
    pivot_exprs = {
        f"{hop}_{name}_micros": F.max(when(col("hop") == hop, col(name)))
        for hop in HOPS
        for name in percentiles
    }
    hop_percentiles = (
        exact_percentiles(unpivoted, [*keys, "hop"], "micros", percentiles)
        .groupBy(*keys)
        .agg(*[expr.alias(name) for name, expr in pivot_exprs.items()])
    )
    breach_columns = [f"slow_{hop}" for hop in HOPS]
    return totals.join(hop_percentiles, keys).select(
        *keys, "trades", "pending", *pivot_exprs, "over_goal", *breach_columns
    )


def _compute_hop_durations(
    records: DataFrame, saved_offsets: DataFrame, zone: str
) -> DataFrame:
    """Return each record's `topic`, `hour_start` and elapsed microseconds for each hop in `HOPS`."""
    timestamped = (
        parse_payloads(records, ["exchange_time", "ingest_time"])
        .withColumn(
            "traded", pushdown_barrier(unix_micros(parse_instant(col("exchange_time"))))
        )
        .withColumn(
            "received", pushdown_barrier(unix_micros(parse_instant(col("ingest_time"))))
        )
        .dropna(subset=["traded", "received"])
        .select(*LOG_ADDRESS, "log_timestamp", "traded", "received")
    )
    log_micros = unix_micros("log_timestamp")
    return offsets.with_batch(materialize(timestamped), saved_offsets).select(
        "topic",
        bucket_start(to_local(col("log_timestamp"), zone), HOUR).alias("hour_start"),
        (col("received") - col("traded")).alias("venue"),
        (log_micros - col("received")).alias("publish"),
        (unix_micros("batch.planned_at") - log_micros).alias("store"),
    )


def find_late_arrivals(
    records: DataFrame, tolerance_seconds: float = 30, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return records whose exchange time lags an earlier record in their partition by more than the tolerance."""
    event_time = col("exchange_time_ts")
    timestamped = parse_trades(records, "symbol", "trade_id", zone=zone).filter(
        event_time.isNotNull()
    )
    # The running aggregate reads its input twice; materializing these few columns is cheaper than reparsing.
    parsed = materialize(
        timestamped.select(*LOG_ADDRESS, "symbol", "trade_id", event_time)
    )
    with_max_time = ordered.with_running_aggregates(
        parsed,
        LOG_PARTITION,
        ["log_offset"],
        ordered.number_chunks(col("log_offset")),
        {"newest_before": ordered.running_max(event_time)},
        inclusive=False,
    )
    with_lateness = with_max_time.withColumn(
        "behind_micros", micros_between(event_time, col("newest_before"))
    )
    return with_lateness.filter(
        col("behind_micros") > int(tolerance_seconds * MICROS_PER_SECOND)
    )


def find_trading_gaps(trades: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Return intervals longer than the threshold in which no symbol traded.

    Such a gap cannot fit inside a bucket as wide as the threshold, so it is enough to compare
    each bucket's first timestamp with the previous bucket's last timestamp.
    """
    buckets = (
        with_time_bucket(trades, threshold_seconds)
        .groupBy("bucket_start")
        .agg(
            F.min("exchange_time_ts").alias("silent_until"),
            F.max("exchange_time_ts").alias("silent_from"),
        )
        .drop("bucket_start")
    )
    day = slot_number(col("silent_until"), SECONDS_PER_DAY)
    return (
        ordered.with_previous(buckets, [], "silent_until", [day], ["silent_from"])
        .select("previous.silent_from", "silent_until")
        .withColumn(
            "silent_micros", micros_between(col("silent_from"), col("silent_until"))
        )
        .filter(col("silent_micros") > threshold_seconds * MICROS_PER_SECOND)
    )
