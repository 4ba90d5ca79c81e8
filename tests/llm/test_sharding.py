"""Test that shards are balanced, slot maps are versioned, and rebalancing minimizes data movement."""

from collections import Counter
from zlib import crc32

import pytest
import xxhash

from formleaf.llm import queries, sharding
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
    read_document_texts,
)


def many(spark, text_expr="concat(id, repeat('x', int(id % 200)))"):
    return spark.range(0, 20_000, 1, 2).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


def placed(docs, slot_map):
    return sorted(sharding.assign_shards(docs, slot_map).drop("text").collect())


def assert_balanced(rows, num_shards):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row["size"]
    assert set(sizes) == set(range(num_shards)) and max(sizes.values()) <= 1.02 * min(
        sizes.values()
    )


def assert_contiguous_positions(shard_positions):
    counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


def test_resizing_moves_rows_only_to_added_or_from_removed_shards(spark, tmp_path):
    docs, map_dir = many(spark), str(tmp_path)
    slot_maps = [
        sharding.rebalance(docs, map_dir, num_shards) for num_shards in (8, 8, 9, 7)
    ]
    initial, rerun, scaled_up, scaled_down = (
        placed(docs, slot_map) for slot_map in slot_maps
    )
    assert initial == rerun
    for rows, num_shards in ((initial, 8), (scaled_up, 9), (scaled_down, 7)):
        assert_balanced(rows, num_shards)
    assert {new.shard for old, new in zip(initial, scaled_up) if old != new} == {8}
    assert {old.shard for old, new in zip(scaled_up, scaled_down) if old != new} == {
        7,
        8,
    }
    assert [
        sharding.read_slot_map(spark, map_dir, version) for version in (1, None, 5)
    ] == [slot_maps[0], slot_maps[3], None]


def test_skips_truncated_slot_map(spark, tmp_path):
    initial_map = sharding.rebalance(make_corpus(spark, []), str(tmp_path), 4, slots=8)
    assert Counter(initial_map.shard_of) == dict.fromkeys(range(4), 2)
    (tmp_path / "slot-map-000002.json").write_text('{"version": 2, "sha')
    assert sharding.read_slot_map(spark, str(tmp_path)) == initial_map
    assert (
        sharding.add_shard_positions(
            sharding.assign_shards(make_corpus(spark, []), initial_map)
        ).collect()
        == []
    )


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark, tmp_path):
    docs = many(spark, "if(id % 3 = 0, 'a hot text', concat('copy of ', id % 3000))")
    rows = placed(docs, sharding.rebalance(docs, str(tmp_path), 8))
    assert_balanced(rows, 8)
    assert (
        len({(row.doc_id % 3000, row.shard) for row in rows if row.doc_id % 3}) == 2000
    )


@pytest.mark.parametrize(("texts", "split"), [(7, 7), (8, 0), (9, 1), (20, 4)])
def test_splits_and_flags_minimum_number_of_large_groups(spark, tmp_path, texts, split):
    docs = many(spark, f"concat('copy of ', 100 + id % {texts})")
    rows = placed(docs, sharding.rebalance(docs, str(tmp_path), 8))
    assert_balanced(rows, 8)
    unsplit_groups = {
        (row.doc_id % texts, row.shard) for row in rows if not row.split_group
    }
    assert len(unsplit_groups) == len(dict(unsplit_groups)) == texts - split


def test_version_increments_when_old_versions_are_missing(spark, tmp_path):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    map_dir = str(tmp_path)
    *_, third_map = (
        sharding.rebalance(docs, map_dir, num_shards) for num_shards in (1, 2, 3)
    )
    (tmp_path / "slot-map-000001.json").unlink()
    assert sharding.read_slot_map(spark, map_dir) == third_map
    assert sharding.rebalance(docs, map_dir, 4).version == 4
    assert sharding.read_slot_map(spark, map_dir, 3) == third_map


def test_slots_sizes_and_shards_match_reference(spark, given_dir, tmp_path):
    texts = {
        doc_id: text.encode() for doc_id, text in read_document_texts(given_dir).items()
    }
    docs = make_corpus(spark, read_document_texts(given_dir).items())
    slot_by_doc = {
        doc_id: xxhash.xxh64_intdigest(text, 42) % 64 for doc_id, text in texts.items()
    }
    slot_bytes = [0] * 64
    shard_bytes = [0] * 3
    shard_by_slot = {}
    for doc_id, text in texts.items():
        slot_bytes[slot_by_doc[doc_id]] += len(text) + 1
    for slot in sorted(range(64), key=lambda i: -slot_bytes[i]):
        shard_by_slot[slot] = shard_bytes.index(min(shard_bytes))
        shard_bytes[shard_by_slot[slot]] += slot_bytes[slot]
    slot_map = sharding.rebalance(docs, str(tmp_path), 3, slots=64, tolerance=0.1)
    assert slot_map.slot_bytes == slot_bytes
    actual = [
        (row.doc_id, row.virtual_slot, row.shard) for row in placed(docs, slot_map)
    ]
    assert actual == [
        (doc_id, slot, shard_by_slot[slot])
        for doc_id, slot in sorted(slot_by_doc.items())
    ]


def test_writes_edge_case_rows_with_contiguous_positions(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (20, "é" * 1_000_000)]
    docs = add_conflicting_columns(
        make_corpus(spark, rows), "size", "shard", "position", "group_size"
    )
    assigned_df = sharding.assign_shards(
        docs, sharding.rebalance(docs, f"{tmp_path}/map", 3)
    )
    sharding.write_shards(
        sharding.add_shard_positions(assigned_df), f"{tmp_path}/shards"
    )
    written_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter(row[:2] for row in written_rows) == Counter(rows)
    assert all(
        row["size"] == len((row.text or "").encode()) + 1 for row in written_rows
    )
    assert {row.group_size for row in written_rows} == {"extra"}
    assert_contiguous_positions([(row.shard, row.position) for row in written_rows])


def test_rejects_more_shards_than_slots(spark, tmp_path):
    with pytest.raises(ValueError, match="1 to 4 shards"):
        sharding.rebalance(make_corpus(spark, []), str(tmp_path), 5, slots=4)


def test_query_assigns_every_document_to_a_shard(spark, given_dir):
    texts = {
        doc_id: text.encode() for doc_id, text in read_document_texts(given_dir).items()
    }
    rows = sorted(queries.document_shards(spark, given_dir).collect())
    expected = [(doc_id, len(text) + 1, crc32(text)) for doc_id, text in texts.items()]
    assert [row[:3] for row in rows] == expected
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_balanced(rows, 8)
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
