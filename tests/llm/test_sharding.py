from collections import Counter, defaultdict

from ledgerline.llm.sharding import assign_shards, plan_ring, ring_nodes


def _placed(spark, ids, shards):
    docs = spark.createDataFrame([(i, "t", 7) for i in ids], "doc_id long, text string, slot int")
    return assign_shards(docs, shards).collect()


def test_counts_are_equal_and_slots_gapless(spark):
    rows = _placed(spark, range(1003), 40)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == 1003 and len({r["doc_id"] for r in rows}) == 1003
    assert set(map(len, slots.values())) == {25, 26}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_documents_move_when_a_shard_is_added(spark):
    before = {r["doc_id"]: r["shard"] for r in _placed(spark, range(20_000), 10)}
    after = {r["doc_id"]: r["shard"] for r in _placed(spark, range(20_000), 11)}
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.3 * len(before)  # 1/11 must move; dealing anew would move 10/11


def test_documents_stay_on_the_ring_owner_while_it_has_room():
    owner = dict(ring_nodes(4, 8))
    counts = {p: 1 for p in owner}
    kept = sum(owner[p] == shard for p, _, _, shard, _ in plan_ring(counts, 4, 8))
    assert kept == sum(min(n, len(owner) // 4 + (s < len(owner) % 4)) for s, n in Counter(owner.values()).items())


def test_repeated_null_and_no_ids(spark):
    assert Counter(r["shard"] for r in _placed(spark, [None, None, 5, 5, 5, 5], 3)) == {0: 2, 1: 2, 2: 2}
    assert _placed(spark, [], 40) == []
