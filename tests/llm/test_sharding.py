import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from foldcensus.llm import queries
from foldcensus.llm.sharding import Tree, assign_shards, shard_for_key, write_shards
from tests.llm.corpus import collect_by_id, make_documents_df, with_conflicting_columns
from tests.support import read_table_rows

N_KEYS = 40_000


def collect_shard_assignments(spark, *trees):
    return (
        spark.range(N_KEYS)
        .select(*(shard_for_key(col("id"), tree) for tree in trees))
        .collect()
    )


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = Tree.of(
        [(("a", "x"), 1), (("a", "x"), 2), (("a", "y"), 3), (("b",), 4), (("b",), 0)]
    )
    counts = Counter(shard for shard, in collect_shard_assignments(spark, tree))
    fractions = [counts[shard] / N_KEYS for shard in range(5)]
    assert fractions == pytest.approx([0.1, 0.2, 0.3, 0.4, 0], abs=0.01)


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    trees = [Tree.regular(2, 4, 5)]
    for path in [
        ("new", "rack"),
        ("new", "rack"),
        ("region-0", "new"),
        ("region-1", "rack-2"),
    ]:
        trees.append(trees[-1].with_shard(path, 39 + len(trees)))
    rows = collect_shard_assignments(spark, *trees)
    for step in range(1, len(trees)):
        assert {row[step] for row in rows if row[step] != row[step - 1]} == {39 + step}
    assert sum(row[1] == 40 for row in rows) == pytest.approx(N_KEYS / 41, rel=0.15)


def test_reweighting_moves_rows_only_within_parent_node(spark):
    tree = Tree.regular(2, 4, 5)
    rack = ("region-0", "rack-1")
    rows = collect_shard_assignments(
        spark, tree, tree.with_weight(rack, 10), tree.with_weight(rack, 0)
    )
    inbound_moves = {
        (old // 5, upweighted // 5) for old, upweighted, _ in rows if old != upweighted
    }
    outbound_moves = {
        (old // 5, drained // 5) for old, _, drained in rows if old != drained
    }
    assert inbound_moves == {(0, 1), (2, 1), (3, 1)}
    assert outbound_moves == {(1, 0), (1, 2), (1, 3)}


def test_rejects_tree_with_zero_total_weight(spark):
    with pytest.raises(ValueError, match="positive weight"):
        shard_for_key(lit(1), Tree.of([(("a",), 0)]))


def test_sample_shard_placement_is_valid(spark, sample_dir):
    placement_df = queries.shard_placement(spark, sample_dir)
    rows = collect_by_id(placement_df)
    assert_contiguous_slots(rows.values())
    for doc in read_table_rows(sample_dir, "documents"):
        row = rows[doc["doc_id"]]
        text = doc["text"].encode()
        assert (row.size, row.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert row.shard in range(40) and row.grown_shard in (row.shard, 40)


def test_slots_are_independent_of_partitioning_with_hot_key(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS source"
    )
    tree = Tree.regular(2, 2, 2)
    single_partition_df, multi_partition_df = (
        assign_shards(skewed_df.repartition(n), tree, "source") for n in (1, 7)
    )
    assert collect_by_id(single_partition_df) == collect_by_id(multi_partition_df)
    assert_contiguous_slots(multi_partition_df.collect())


def test_each_shard_is_written_in_slot_order(spark, as_if_large, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, ["text"] * 100), Tree.regular(1, 1, 2)
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    for shard, size in sharded_df.groupBy("shard").count().collect():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert pq.read_table(files)["slot"].to_pylist() == list(range(size))


def test_handles_edge_cases_and_empty_input(spark):
    tree = Tree.regular(1, 1, 2)
    edge_case_rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (2, "long " * 200_000),
    ]
    rows = assign_shards(
        with_conflicting_columns(make_documents_df(spark, edge_case_rows)), tree
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_rows)
    assert {row.lane for row in rows} == {"extra"}
    assert_contiguous_slots(rows)
    assert assign_shards(make_documents_df(spark, []), tree).collect() == []
