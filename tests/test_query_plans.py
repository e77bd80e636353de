"""Tests for physical plan properties that determine whether jobs scale to large data."""

import re

import pytest
from pyspark.sql.functions import col

from foldcensus.operators import hit_files, library_search, reconciliation, reports
from foldcensus.plans.increments import split_by_load_month
from foldcensus.plans.stores import hit_store
from foldcensus.queries.summaries import family_totals
from foldcensus.skew import (
    join_aggregates,
    partition_by_range,
    running_min,
    running_sum,
)
from foldcensus.sources.folders import read_folders
from foldcensus.sources.tables import read_table, read_tables


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_hit_files_are_parsed_once_in_jvm_without_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(
        hit_files.summarize_accepted_files(read_table(spark, awkward_dir, "hit_files"))
    )
    assert plan.count("from_json") == 1
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "StringEndsWith(file_name,_search.tsv)" in plan


def test_reports_are_collated_in_jvm_without_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(reports.collate(read_table(spark, awkward_dir, "report_files")))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_find_incomplete_ids_prunes_content_column(spark, awkward_dir, plan_of):
    tables = read_tables(
        spark, awkward_dir, "structure_files", "hit_files", "report_files"
    )
    assert "content" not in plan_of(reconciliation.find_incomplete_ids(*tables))


def test_files_read_from_folders_are_not_broadcast(spark, tmp_path, plan_of):
    files_df = read_folders(spark, {"human": str(tmp_path)})
    assert "Broadcast" not in plan_of(
        reconciliation.plan_restart_actions(files_df, files_df, files_df)
    )


def test_family_totals_scans_store_once_with_column_pruning(
    spark, awkward_dir, plan_of
):
    plan = plan_of(family_totals(spark, awkward_dir))
    read_schemas = re.findall(r"stored_hits.*ReadSchema: (\S+)", plan)
    assert read_schemas == [
        "struct<structure_id:string,organism:string,cath_id:string>"
    ]


def test_load_month_filter_is_pushed_down(spark, awkward_dir, plan_of):
    _, load_df = split_by_load_month(read_table(spark, awkward_dir, "stored_hits"))[0]
    pushdown_pattern = (
        r"PushedFilters: .*GreaterThanOrEqual\(loaded_at.*LessThan\(loaded_at"
    )
    assert re.search(pushdown_pattern, plan_of(load_df))


def test_organism_filter_prunes_store_partitions(spark, awkward_dir, tmp_path, plan_of):
    store = hit_store(spark, str(tmp_path))
    store.commit(read_table(spark, awkward_dir, "stored_hits"), "load")
    filtered_df = store.current().filter(col("organism").isin("ecoli", ""))
    assert re.search(r"PartitionFilters: \[[^]]*ecoli", plan_of(filtered_df))


def test_small_library_search_avoids_shuffle(spark, awkward_dir, plan_of):
    tables = read_tables(spark, awkward_dir, "query_domains", "library_domains")
    assert not re.search(
        "Exchange|Join", plan_of(library_search.find_nearest_domains(*tables, k=5))
    )


def test_join_aggregates_uses_skew_join_for_hot_key(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined_df = join_aggregates(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_running_aggregates_for_hot_key_span_range_partitions(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "if(id < 800, 'hot', 'cold') AS key", "id", "-id AS value"
    )
    partitioned_df = partition_by_range(df, ["key"], col("id"))
    assert partitioned_df.filter("key = 'hot'").select("slice").distinct().count() == 3
    running_sum_df = running_sum(partitioned_df, ["key"], col("id"), "value", "total")
    result_df = running_min(running_sum_df, ["key"], col("id"), "id", "first")
    first_ids = {row_id: 0 if row_id < 800 else 800 for row_id in range(900)}
    assert sorted(result_df.select("id", "total", "first").collect()) == [
        (row_id, -sum(range(first_id, row_id + 1)), first_id)
        for row_id, first_id in first_ids.items()
    ]
