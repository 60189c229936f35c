"""Laws of sharding: only moves to a new shard, gapless slots, fair shares."""

from collections import Counter, defaultdict

from wellspring.llm.sharding import shard_records

from .conftest import odd_rows


def test_growth_moves_records_only_into_the_new_shard(spark):
    records = spark.range(20_000).withColumnRenamed("id", "doc_id")
    rows = shard_records(records, [1.0] * 16, [1.0] * 17, block_rows=500).collect()
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {16}
    assert abs(len(moved) - 20_000 / 17) < 150
    assert max(Counter(r.shard for r in rows).values()) < 1.15 * 1250
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shares_follow_weights(spark):
    records = spark.range(20_000).withColumnRenamed("id", "doc_id")
    share = Counter(r.shard for r in shard_records(records, [1.0, 3.0]).collect())
    assert abs(share[1] / 20_000 - 0.75) < 0.02


def test_odd_rows(table):
    rows = shard_records(table(odd_rows()), [1.0] * 3, block_rows=2).collect()
    assert len(rows) == len(odd_rows())
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    slots = Counter((r.shard, r.slot) for r in rows)
    assert max(slots.values()) == 1
    assert shard_records(table([]), [1.0]).count() == 0
