import heapq
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tapewick.llm.sharding import assign_shards, schedule_groups, write_shards
from tests.llm.corpora import records, table, with_conflicting_columns

INPUT_SCHEMA = "name bigint, team string, weight bigint"


def compute_greedy_shard_loads(sizes, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return Counter({shard: load for load, shard in heap})


def run_assign_shards(df, num_shards):
    return assign_shards(df, num_shards, col("team"), col("weight"), col("name"))


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 5000), st.integers(1, 300), max_size=8),
    st.integers(1, 9),
)
def test_histogram_scheduling_matches_per_group_greedy_scheduling(
    histogram, num_shards
):
    loads = Counter()
    for size, groups_per_shard in schedule_groups(histogram.items(), num_shards):
        assert groups_per_shard.total() == histogram[size]
        loads.update({shard: size * count for shard, count in groups_per_shard.items()})
    assert loads == compute_greedy_shard_loads(
        Counter(histogram).elements(), num_shards
    )


def test_schedules_billions_of_equal_size_groups_in_one_step():
    (_, large_allocation), (_, small_allocation) = schedule_groups(
        [(10**13, 1), (100, 3 * 10**10)], 4
    )
    assert (large_allocation, small_allocation) == (
        {0: 1},
        dict.fromkeys((1, 2, 3), 10**10),
    )


def test_groups_are_colocated_in_balanced_shards(spark):
    rows = [(name, f"team {name % 400}", name % 400 % 3 + 1) for name in range(1000)]
    rows += [(7, "hot", 1)] * 300 + [
        (None, None, 5),
        (None, None, 5),
        (1, "weightless", None),
    ]
    input_df = with_conflicting_columns(table(spark, rows, INPUT_SCHEMA))
    actual = records(run_assign_shards(input_df, 5))
    assert Counter(
        (row["name"], row["team"], row["weight"]) for row in actual
    ) == Counter(rows)
    assert {(row["size"], row["group"], row["row"]) for row in actual} == {
        ("mine",) * 3
    }

    weights = Counter()
    shards_by_team = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in actual:
        weights[row["team"]] += row["weight"] or 1
        shards_by_team[row["team"]].add(row["shard"])
        slots_by_shard[row["shard"]].append(row["slot"])
    for team, (shard,) in shards_by_team.items():
        loads[shard] += weights[team]
    assert loads == compute_greedy_shard_loads(weights.values(), 5)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sorted(
        map(str, records(run_assign_shards(input_df.repartition(3, "weight"), 5)))
    ) == sorted(map(str, actual))


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        run_assign_shards(
            table(spark, [(n, str(n), 1) for n in range(60)], INPUT_SCHEMA), 2
        ),
        str(tmp_path / "shards"),
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))
