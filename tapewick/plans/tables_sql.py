"""DuckDB SQL equivalents of the plans in `plans.tables`."""

from tapewick.plans.common_sql import (
    LATEST_FIRST,
    NARROW_COLUMNS,
    PARSED_LOG,
    UNSTORED,
    WIDE_LOG,
    hour_id,
)

_OTHER_TYPES = {
    "log_offset": "bigint",
    "trade_id": "bigint",
    "price": "double",
    "size": "double",
    "exchange_time_ts": "timestamp_ntz",
}
_TRADES_BY_EXCHANGE_HOUR = f"(SELECT * REPLACE ({hour_id('exchange_time_ts')} AS hour_id), hour_id AS old_hour_id FROM batch_trades)"

CREATE_TRADE_TABLE = " UNION ALL ".join(f"""
    SELECT {ordinal} AS ordinal, '{name}' AS col_name, '{_OTHER_TYPES.get(name, "string")}' AS data_type,
        {name == "hour_id"} AS is_partition, count({name}) AS filled_rows FROM trades
    """ for ordinal, name in enumerate(NARROW_COLUMNS.split(", "), start=1))

REPLAY_REPLACE_WIDE = f"SELECT * FROM {WIDE_LOG}"

REPLAY_APPEND_WIDE = f"""
    SELECT hour_id, commit_note, count(*) AS row_count, sum(size) AS volume,
        max(exchange_time_ts) AS last_exchange_time
    FROM (SELECT * FROM batch_trades UNION ALL BY NAME SELECT *, 'log replay' AS commit_note FROM {WIDE_LOG})
    GROUP BY ALL
"""

CATCH_UP_APPEND = (
    f"SELECT {NARROW_COLUMNS} FROM trades UNION ALL SELECT * FROM {UNSTORED}"
)

UPSERT_BACKFILL_TRADES = f"""
    WITH incoming AS (
        SELECT {NARROW_COLUMNS} FROM {_TRADES_BY_EXCHANGE_HOUR} WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_id {LATEST_FIRST}) = 1
    )
    SELECT {NARROW_COLUMNS}, 'kept' AS action FROM trades ANTI JOIN incoming USING (symbol, trade_id)
    UNION ALL SELECT {NARROW_COLUMNS}, 'updated' FROM incoming SEMI JOIN trades USING (symbol, trade_id)
    UNION ALL SELECT {NARROW_COLUMNS}, 'inserted' FROM incoming ANTI JOIN trades USING (symbol, trade_id)
"""

MIGRATE_WIDE_TO_NARROW = f"""
    SELECT {NARROW_COLUMNS}, old_hour_id, hour_id IS DISTINCT FROM old_hour_id AS moved FROM {_TRADES_BY_EXCHANGE_HOUR}
"""

VALIDATE_AND_QUARANTINE = f"""
    SELECT topic, log_partition, log_offset, symbol, trade_id, CASE
        WHEN is_blank THEN 'blank'
        WHEN coalesce(exchange, symbol, side, exchange_time, ingest_time) IS NULL
            AND coalesce(trade_id, price, size) IS NULL THEN 'malformed'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN trade_id IS NULL THEN 'no_trade_id'
        WHEN price IS NULL THEN 'no_price'
        WHEN size IS NULL THEN 'no_size'
        WHEN exchange_time_ts IS NULL THEN 'bad_time'
        ELSE 'accepted'
    END AS verdict
    FROM {PARSED_LOG}
"""
