"""DuckDB reference queries for `plans.log`."""

from tapewick.plans.common_sql import COMMITTED, PARSED_FEED, PARSED_LOG, SAME_RECORD

_ADDRESS = "topic, log_partition, log_offset"

DECODE_LOG_RECORDS = "SELECT * REPLACE (decode(log_key) AS log_key, decode(log_value) AS log_value) FROM trade_log"

LATEST_INGESTED_TRADES = f"""
    SELECT {_ADDRESS}, symbol, trade_id, side, price, size, exchange_time_ts, ingest_time_ts
    FROM {PARSED_LOG} ORDER BY ingest_time_ts DESC NULLS LAST, {_ADDRESS} LIMIT 5
"""

REPLAY_OFFSET_RANGE = f"""
    SELECT {_ADDRESS}, symbol, trade_id, side, price, size, exchange_time_ts
    FROM {PARSED_LOG} r JOIN (
        SELECT topic, log_partition,
            max(end_offset) FILTER (planned_at <= TIMESTAMPTZ '2024-02-29 21:00:00+00') AS since,
            max(end_offset) FILTER (planned_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00') AS until
        FROM saved_offsets GROUP BY ALL
    ) p USING (topic, log_partition)
    WHERE log_offset < until AND (since IS NULL OR log_offset >= since)
"""

MICRO_BATCH_METRICS = f"""
    SELECT b.topic, batch_id, min(planned_at) AS planned_at, bool_and(is_committed) AS is_committed,
        count(log_offset) AS records, count(*) FILTER (NOT is_blank) AS row_count,
        count(DISTINCT r.log_partition) AS partitions_read, max(log_timestamp) AS newest_record_at
    FROM (
        SELECT *, lag(end_offset) OVER (PARTITION BY topic, log_partition ORDER BY batch_id) AS start_offset
        FROM saved_offsets
    ) b LEFT JOIN {PARSED_LOG} r ON r.topic = b.topic AND r.log_partition = b.log_partition
        AND log_offset < end_offset AND log_offset >= coalesce(start_offset, -9223372036854775807)
    GROUP BY b.topic, batch_id
"""

LOG_PARTITION_HEALTH = f"""
    SELECT topic, log_partition, count(*) AS records, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
        last_offset - first_offset + 1 - count(DISTINCT log_offset) AS skipped_offsets,
        count(*) - count(log_key) AS null_keys,
        count(log_key) FILTER (log_partition <> coalesce(list_position, 0)) AS misrouted, committed_offset,
        count(*) FILTER (committed_offset IS NULL OR log_offset >= committed_offset) AS backlog
    FROM trade_log LEFT JOIN {COMMITTED} c USING (topic, log_partition)
    LEFT JOIN products ON product_id = decode(log_key)
    GROUP BY topic, log_partition, committed_offset
"""

LATE_ARRIVALS = f"""
    SELECT {_ADDRESS}, symbol, trade_id, exchange_time_ts,
        max(exchange_time_ts) OVER (
            PARTITION BY topic, log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before,
        epoch_us(newest_before) - epoch_us(exchange_time_ts) AS behind_micros
    FROM {PARSED_LOG} QUALIFY behind_micros > 30000000
"""

FEED_MESSAGE_CENSUS = f"""
    SELECT to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS hour_start, message_type,
        count(*) AS messages, sum(strlen(message))::BIGINT AS total_bytes,
        count(*) FILTER (
            message_type = 'match' AND (
                symbol IS NULL OR (body ->> '$.trade_id') IS NULL OR side IS NULL
                OR price IS NULL OR size IS NULL OR exchange_time IS NULL
            )
        ) AS incomplete_trades
    FROM {PARSED_FEED} GROUP BY ALL
"""

RECONCILE_FEED_WITH_LOG = f"""
    SELECT symbol, trade_id, min(received_at) AS first_received_at, count(*) AS messages
    FROM {PARSED_FEED} m ANTI JOIN {PARSED_LOG} r USING (symbol, trade_id)
    WHERE message_type = 'match' AND symbol IS NOT NULL AND trade_id IS NOT NULL
        AND received_at >= (SELECT min(log_timestamp) FROM trade_log)
        AND received_at <= (SELECT max(log_timestamp) FROM trade_log)
    GROUP BY ALL
"""

RECONCILE_LOG_WITH_TABLE = f"""
    WITH records AS MATERIALIZED (
        SELECT * FROM {PARSED_LOG} p LEFT JOIN {COMMITTED} c USING (topic, log_partition) WHERE NOT is_blank
    ), findings AS (
        SELECT log_key, CASE
            WHEN EXISTS (SELECT 1 FROM trades t WHERE {SAME_RECORD}) THEN 'stored'
            WHEN log_offset < committed_offset THEN 'lost' ELSE 'pending'
        END AS finding, false AS is_extra
        FROM records r
        UNION ALL
        SELECT log_key, if(EXISTS (SELECT 1 FROM records r WHERE {SAME_RECORD}), 'matched', 'table_only'),
            row_number() OVER (PARTITION BY log_key, log_offset, trade_id) > 1
        FROM trades t
    )
    SELECT log_key, count(*) FILTER (finding = 'stored') AS stored, count(*) FILTER (finding = 'lost') AS lost,
        count(*) FILTER (finding = 'pending') AS pending, count(*) FILTER (finding = 'table_only') AS table_only,
        count(*) FILTER (is_extra) AS extra_rows
    FROM findings GROUP BY log_key
"""

HOP_DELAY_REPORT = f"""
    SELECT topic, date_trunc('hour', log_timestamp) AS hour_start, count(*) AS trades,
        avg(feed) AS feed_mean_micros, max(feed) AS feed_max_micros,
        avg(publish) AS publish_mean_micros, max(publish) AS publish_max_micros,
        count(*) FILTER (feed + publish > 15000000 AND feed >= publish) AS late_by_feed,
        count(*) FILTER (feed + publish > 15000000 AND feed < publish) AS late_by_publish
    FROM (
        SELECT topic, log_timestamp, epoch_us(ingest_time_ts) - epoch_us(exchange_time_ts) AS feed,
            epoch_us(log_timestamp) - epoch_us(ingest_time_ts - INTERVAL 7 HOUR) AS publish
        FROM {PARSED_LOG}
    )
    WHERE feed IS NOT NULL GROUP BY ALL
"""

_HOP_PERCENTILES = ", ".join(
    f"list_sort(list({hop}) FILTER ({hop} IS NOT NULL))[(count({hop}) * {percentile} + 99) // 100]"
    f" AS {hop}_p{percentile}_micros"
    for hop in ("venue", "publish", "store")
    for percentile in (50, 95)
)

END_TO_END_DELAY_REPORT = f"""
    WITH hops AS (
        SELECT topic, date_trunc('hour', make_timestamp(epoch_us(log_timestamp)) + INTERVAL 7 HOUR) AS hour_start,
            epoch_us(ingest_time_ts) - epoch_us(exchange_time_ts) AS venue,
            epoch_us(log_timestamp) - epoch_us(ingest_time_ts - INTERVAL 7 HOUR) AS publish,
            (
                SELECT epoch_us(arg_min(planned_at, batch_id)) FROM saved_offsets s
                WHERE s.topic = r.topic AND s.log_partition = r.log_partition AND s.end_offset > r.log_offset
            ) - epoch_us(log_timestamp) AS store
        FROM {PARSED_LOG} r
    ), blamed AS (
        SELECT *, CASE WHEN venue + publish + coalesce(store, 0) > 15000000
            THEN list_position([venue, publish, store], greatest(venue, publish, store)) END AS slowest
        FROM hops WHERE venue IS NOT NULL
    )
    SELECT topic, hour_start, count(*) AS trades, count(*) - count(store) AS pending, {_HOP_PERCENTILES},
        count(slowest) AS over_goal, count(*) FILTER (slowest = 1) AS slow_venue,
        count(*) FILTER (slowest = 2) AS slow_publish, count(*) FILTER (slowest = 3) AS slow_store
    FROM blamed GROUP BY topic, hour_start
"""

SUBSCRIBED_FEED_TRADES = f"""
    SELECT message_id, received_at, 'demo_venue' AS exchange, symbol, trade_id, side, price, size, exchange_time,
        strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingest_time
    FROM {PARSED_FEED} WHERE message_type = 'match' AND symbol IN (SELECT product_id FROM products)
"""
