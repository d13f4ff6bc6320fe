import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from orderloom.llm.queries import shard_assignments
from orderloom.llm.sharding import assign_shards
from tests.comparison import collect_sorted_rows
from tests.llm.builders import create_df, stored_rows, with_clashing_columns


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = list(accumulate(sizes, initial=0))
    capacities = prefix_sums
    for _ in range(num_shards - 1):
        capacities = [
            min(max(capacities[i], total - prefix_sums[i]) for i in range(j + 1))
            for j, total in enumerate(prefix_sums)
        ]
    return capacities[-1]


def test_assigns_every_document_and_colocates_duplicates(spark, corpus):
    assignments = collect_sorted_rows(shard_assignments(spark, corpus))
    input_rows = stored_rows(corpus, "documents", "doc_id", "text")
    texts = [(n, (text or "").encode()) for n, text in input_rows]
    expected = Counter(
        (n, len(text) + 16, zlib.crc32(text), "bytes") for n, text in texts
    )
    assert Counter(row[:4] for row in assignments) == expected

    slots_by_shard = defaultdict(list)
    shards_by_content = defaultdict(set)
    for _, size, crc, _, shard, slot, _ in assignments:
        slots_by_shard[shard].append(slot)
        shards_by_content[size, crc].add(shard)
    assert (
        sorted(slots_by_shard) == list(range(len(slots_by_shard)))
        and len(slots_by_shard) <= 40
    )
    assert len(slots_by_shard) == 40 or len(shards_by_content) < 40
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_content.values())


@pytest.mark.parametrize(("shards", "giant"), [(1, 0), (7, 0), (12, 150)])
def test_minimises_max_shard_size_over_contiguous_splits(spark, shards, giant):
    rng = random.Random(shards)
    rows = [(n, rng.randrange(90), int(rng.paretovariate(2) * 20)) for n in range(300)]
    rows += [(0, 45, 40)] * giant + [(None, None, None)]
    docs_df = with_clashing_columns(
        create_df(spark, "n long, key long, bytes long", rows)
    )
    sharded_df = assign_shards(
        docs_df, shards, size="bytes", group="key", order="n", page_groups=3
    )

    group_sizes = Counter()
    shard_sizes = Counter()
    keys = []
    for shard, _, key, size, passthrough_value in collect_sorted_rows(
        sharded_df, "shard", "slot", "key", "bytes", "size"
    ):
        keys.append(-1 if key is None else key)
        group_sizes[keys[-1]] += size or 1
        shard_sizes[shard] += size or 1
        assert passthrough_value == "theirs"
    assert (
        len(keys) == len(rows) and keys == sorted(keys) and len(shard_sizes) == shards
    )
    assert max(shard_sizes.values()) == min_shard_capacity(
        list(group_sizes.values()), shards
    )


def test_oversized_group_does_not_skew_other_shards(spark):
    docs_df = spark.range(1000).selectExpr("id", "if(id = 420, 500, 1) AS bytes")
    sharded_df = assign_shards(docs_df, 11, size="bytes", group="id", order="id")
    *other_sizes, max_size = collect_sorted_rows(
        sharded_df.groupBy("shard").sum("bytes").drop("shard")
    )
    assert max_size == (500,) and (95,) < min(other_sizes) and max(other_sizes) < (106,)
