"""Test null-safe joins, ID range prefiltering and bitmap counts against plain Python results."""

import random

from pyspark.sql.functions import col

from tapewick.functions import id_sets
from tapewick.operators import ticks
from tapewick.operators.matching import anti_join, prefilter_by_key_range, semi_join
from tests.builders import make_dataframe, make_trade
from tests.comparing import assert_same_rows, to_tuples

JOIN_KEYS = ["symbol", "trade_id"]
EDGE_CASE_IDS = [
    None,
    -(2**63),
    -65,
    -64,
    -1,
    0,
    31,
    32,
    63,
    64,
    65_535,
    65_536,
    2**63 - 1,
]


def create_keys_df(spark, keys):
    return make_dataframe(
        spark, [make_trade(trade_id, symbol=symbol) for symbol, trade_id in keys]
    ).select(*JOIN_KEYS)


def generate_random_keys(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice(["a", "A", "", None]), rng.choice(EDGE_CASE_IDS))
        for _ in range(count)
    ]


def test_semi_and_anti_joins_are_null_safe_and_do_not_fan_out(spark):
    left_keys = [*generate_random_keys(1, 150), (None, None)]
    right_keys = [*generate_random_keys(2, 30), (None, None)] * 2
    left_df = create_keys_df(spark, left_keys)
    right_df = create_keys_df(spark, right_keys)
    assert_same_rows(
        semi_join(left_df, right_df, JOIN_KEYS),
        [key for key in left_keys if key in right_keys],
    )
    assert_same_rows(
        anti_join(left_df, right_df, JOIN_KEYS),
        [key for key in left_keys if key not in right_keys],
    )


def test_prefilter_keeps_candidate_matches_and_drops_out_of_range_rows(spark):
    in_range = [("a", 0), ("a", 65_535), ("a", 65_535), (None, None)]
    out_of_range = [("a", -1), ("a", 65_536), ("b", 7), ("a", None), (None, 7)]
    assert_same_rows(
        prefilter_by_key_range(
            create_keys_df(spark, in_range + out_of_range),
            create_keys_df(spark, [("a", 7), (None, None)]),
            *JOIN_KEYS,
        ),
        in_range,
    )


def test_bitmaps_count_distinct_ids(spark):
    keys = [
        *generate_random_keys(3, 200),
        *[("dense", trade_id) for trade_id in range(-70, 200)],
        ("nameless", None),
    ]
    bitmaps_df = (
        create_keys_df(spark, keys)
        .groupBy("symbol", id_sets.word("trade_id"))
        .agg(id_sets.bitmap_agg("trade_id").alias("ids"))
    )
    expected = {
        symbol: len({i for s, i in keys if s == symbol and i is not None})
        for symbol, _ in keys
    }
    assert (
        dict(to_tuples(bitmaps_df.groupBy("symbol").agg(id_sets.sum_bit_counts("ids"))))
        == expected
    )


def test_duplicates_and_corrections_do_not_displace_other_largest_trades(spark):
    corrected_trades = [
        make_trade(1, price=price, size=900.0) for price in (1.0, 2.0)
    ] * 50
    other_trades = [
        make_trade(trade_id, size=float(trade_id // 2)) for trade_id in range(2, 400)
    ]
    result_df = ticks.largest_trades(
        make_dataframe(spark, corrected_trades + other_trades), count=5
    ).orderBy(col("place"))
    assert to_tuples(result_df.select("trade_id")) == [
        (1,),
        (1,),
        (398,),
        (399,),
        (396,),
    ]
