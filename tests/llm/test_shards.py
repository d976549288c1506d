"""Sizes, places and stability of the shard layout."""

import zlib

from strata.llm import shards


def test_layout_is_gapless_and_even(spark, sf001):
    rows = shards.shard_layout(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    places, sizes = {}, {}
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 8, zlib.crc32(body))
        places.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert set(places) == set(range(24))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) <= 1.02 * min(sizes.values())


def test_layout_edits_an_earlier_map(spark, sf001, tmp_path):
    folder = str(tmp_path / "map")
    before = {r.doc_id: r.shard for r in shards.shard_layout(spark, sf001, folder).collect()}
    after = {r.doc_id: r.shard for r in shards.shard_layout(spark, sf001, folder).collect()}
    assert shards.latest_version(spark, folder) == 2 and before == after


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, None, 3), (None, "é", 4), (2, "", 5), (1, "b", 5)], "doc_id long, text string, size int")
    records = shards.with_slots(docs)
    loads = shards.slot_loads(records)
    assert sum(n for _, n in loads.values()) == 5 and sum(b for b, _ in loads.values()) == 5 * 8 + 3
    assert shards.slot_loads(shards.with_slots(docs.limit(0))) == {} and shards.balance({}, 3) == {}


def test_growing_moves_few_slots(spark, tmp_path):
    loads = {slot: (1000 + slot % 7, 10) for slot in range(800)}
    before = shards.balance(loads, 8)
    after = shards.rebalance(before, loads, 9)
    moved = {s for s in loads if before[s] != after[s]}
    assert len(moved) < 800 / 9 * 1.1 and {after[s] for s in moved} == {8}
    totals = [sum(loads[s][0] for s in loads if after[s] == k) for k in range(9)]
    assert max(totals) < 1.03 * min(totals)
    for version, owner in enumerate((before, after), 1):
        shards.write_map(spark, str(tmp_path), version, owner, loads)
    assert {r.virtual_slot: r.shard for r in shards.read_map(spark, str(tmp_path), 1).collect()} == before
    assert {r.virtual_slot: r.shard for r in shards.read_map(spark, str(tmp_path), 2).collect()} == after


def test_updates_edit_the_latest_map(spark, tmp_path):
    loads = {slot: (1000 + slot % 7, 10) for slot in range(400)}
    folder = str(tmp_path / "map")
    maps = [{r.virtual_slot: r.shard for r in shards.update_map(spark, folder, loads, n).collect()} for n in (8, 9, 7)]
    assert shards.latest_version(spark, folder) == 3 and maps[0] == shards.balance(loads, 8)
    assert 0 < sum(maps[0][s] != maps[1][s] for s in loads) < 400 / 9 * 1.1
    assert maps[1] == shards.rebalance(maps[0], loads, 9) and set(maps[2].values()) == set(range(7))
