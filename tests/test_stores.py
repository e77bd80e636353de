"""Tests for store crash recovery and idempotency, and for job side outputs."""

from contextlib import contextmanager
from datetime import timedelta

import pytest

from foldcensus.filesystem import Folder
from foldcensus.operators import relabelling
from foldcensus.plans import annotate, increments, models, stores
from foldcensus.schemas import STORED_HITS_SCHEMA, TABLE_SCHEMAS
from foldcensus.sinks.tables import VersionedTable
from foldcensus.sources.tables import read_table, read_tables
from tests.support import NOON, make_files_df, read_folder_contents, make_hit_file

LATER = NOON + timedelta(microseconds=1)


def make_hits_df(spark, *hits):
    rows = [
        (structure_id, organism, position, 50.0, family, *[None] * 6, NOON, NOON)
        for organism, structure_id, position, family in hits
    ]
    return spark.createDataFrame(rows, STORED_HITS_SCHEMA)


def make_organisms_df(spark, *names):
    return spark.createDataFrame([(name,) for name in names], "organism STRING")


def labels(hits_df):
    return sorted(hits_df.select("organism", "structure_id", "cath_id").collect())


def has_same_rows(left_df, right_df):
    return (
        left_df.exceptAll(right_df).isEmpty() and right_df.exceptAll(left_df).isEmpty()
    )


@contextmanager
def stop_before_commit():
    """Interrupt a job after it writes all its data but before it writes the commit marker."""

    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write", interrupt)
        yield


def test_versioned_table_read_modes(spark, tmp_path):
    schema = "organism STRING, key INT, value STRING"
    table = VersionedTable(spark, str(tmp_path), schema, by_organism=True, key=["key"])
    assert table.latest().collect() == []
    first_batch = [("007", 1, "a"), ("007", 2, "b"), ("", 3, "c")]
    second_batch = [("007", 1, "d")]
    table.commit(spark.createDataFrame(first_batch, schema), "first")
    with stop_before_commit():
        table.commit(spark.createDataFrame([("", 3, "lost")], schema), "lost")
    table.commit(spark.createDataFrame(second_batch, schema), "load-2025/02")
    assert table.labels() == ["first", "load-2025/02"]
    assert table.latest().collect() == second_batch
    assert sorted(table.appended().collect()) == sorted(first_batch + second_batch)
    assert sorted(row.value for row in table.current().collect()) == ["b", "c", "d"]
    assert sorted(table.labelled("first").collect()) == sorted(first_batch)
    table.replace_all(spark.createDataFrame(second_batch, schema), "anew")
    assert table.appended().collect() == table.current().collect() == second_batch


def test_merge_recent_compacts_small_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("foldcensus.sinks.tables._MERGE_WIDTH", 2)
    table = VersionedTable(spark, str(tmp_path), "key LONG, value LONG", key=["key"])
    for value in range(12):
        table.commit(
            spark.range(1).selectExpr(f"{value % 7} AS key", f"{value} AS value"), "one"
        )
        table.merge_recent()
    assert sorted(row.value for row in table.current().collect()) == list(range(5, 12))
    assert len({path.rpartition("/")[0] for path in table.current().inputFiles()}) == 4


def test_merge_writes_only_changed_structure(spark, tmp_path):
    store = stores.hit_store(spark, str(tmp_path))
    store.commit(
        make_hits_df(spark, *(("human", f"P{i}", 1, "old") for i in range(500))), "load"
    )
    updates_df = make_files_df(
        spark, {"P7_search.tsv": make_hit_file((70, "new"))}, modified_at=LATER
    )
    stores.merge_hits(store, updates_df)
    assert labels(spark.read.parquet(f"{tmp_path}/version=2")) == [
        ("human", "P7", "new")
    ]
    assert dict(store.current().groupBy("cath_id").count().collect()) == {
        "old": 499,
        "new": 1,
    }


def test_merge_is_idempotent_and_replaces_whole_structures_only_if_newer(
    spark, tmp_path
):
    store = stores.hit_store(spark, str(tmp_path))
    existing_hits = [
        ("human", name, 1, "old") for name in ("newer", "same time", "rejected")
    ]
    existing_hits += [("human", "newer", 2, "old"), ("ecoli", "newer", 1, "old")]
    store.commit(make_hits_df(spark, *existing_hits), "load")
    original_labels = labels(store.current())
    valid = make_hit_file((70, "new"))
    malformed = make_hit_file((70, "new"), ("n/a", "new"))
    updates = {
        "newer_search.tsv": valid,
        "fresh_search.tsv": valid,
        "rejected_search.tsv": malformed,
    }
    files_df = make_files_df(spark, updates, modified_at=LATER).union(
        make_files_df(spark, {"same time_search.tsv": valid})
    )

    with stop_before_commit():
        stores.merge_hits(store, files_df)
    assert labels(store.current()) == original_labels

    changes_df = stores.merge_hits(store, files_df)
    assert dict(changes_df.drop("organism").collect()) == {
        "newer": "replaced",
        "fresh": "inserted",
    }
    merged_df = store.current()
    assert labels(merged_df) == [
        ("ecoli", "newer", "old"),
        ("human", "fresh", "new"),
        ("human", "newer", "new"),
        ("human", "rejected", "old"),
        ("human", "same time", "old"),
    ]
    assert len(list(tmp_path.glob("*/organism=ecoli"))) == 1
    assert stores.merge_hits(store, files_df).isEmpty()
    assert has_same_rows(store.current(), merged_df)


def test_upsert_preserves_existing_reports_for_failed_searches(spark, tmp_path):
    store = stores.report_store(spark, str(tmp_path))
    existing_reports = {
        "good.parsed": "old",
        "failed.parsed": "old\r\n",
        "unreadable.parsed": None,
    }
    store.commit(make_files_df(spark, existing_reports), "load")
    files_df = make_files_df(
        spark, {"good_search.tsv": make_hit_file((70, "a")), "failed_search.tsv": ""}
    )

    def collect_reports():
        return sorted(store.current().select("file_name", "content").collect())

    with stop_before_commit():
        stores.upsert_reports(store, files_df)
    assert collect_reports() == sorted(existing_reports.items())
    updated_reports = {
        "good.parsed": "#good Results. mean plddt: 70.0\ncath_id,count\na,1\n"
    }
    for _ in range(2):
        stores.upsert_reports(store, files_df)
        assert collect_reports() == sorted((existing_reports | updated_reports).items())


def test_compaction_removes_duplicates_and_preserves_values(
    spark, awkward_dir, tmp_path
):
    hits_df = read_table(spark, awkward_dir, "stored_hits")
    store = stores.hit_store(spark, str(tmp_path))
    store.commit(hits_df, "load")
    with stop_before_commit():
        stores.compact_hits(store)
    assert has_same_rows(store.current(), hits_df)
    for _ in range(2):
        assert has_same_rows(stores.compact_hits(store), hits_df.distinct())


def test_hit_file_import_is_incremental_and_idempotent(spark, tmp_path):
    first_batch_df = make_files_df(
        spark, {"a_search.tsv": make_hit_file((1, "x"), (1, "x"))}
    )
    second_batch_df = make_files_df(
        spark, {"b_search.tsv": make_hit_file((1, "y")), "c_search.tsv": "h\n\n"}
    )
    for files_df in (first_batch_df, first_batch_df, second_batch_df):
        hits_df = stores.import_hit_files(files_df, str(tmp_path))
    assert labels(hits_df) == [
        ("human", "a", "x"),
        ("human", "a", "x"),
        ("human", "b", "y"),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_files.parquet")
    assert rejected_df.collect() == [
        ("human", "c_search.tsv", "malformed", "line 2: blank")
    ]


def test_report_import_preserves_order_of_counts(spark, tmp_path):
    files_df = make_files_df(
        spark, {"a.parsed": "#x: 1\nh\nb,+02\na,1\nb,3\n", "b.parsed": "#b: 1\n"}
    )
    (report,) = stores.import_reports(files_df, str(tmp_path)).collect()
    assert report.counts == [("b", 2), ("a", 1), ("b", 3)]
    assert (tmp_path / "typed_reports.parquet/organism=human").is_dir()
    assert (
        spark.read.parquet(f"{tmp_path}/damaged_reports.parquet").first().file_name
        == "b.parsed"
    )


def test_each_load_is_merged_into_totals_exactly_once(spark, tmp_path):
    organisms_df = make_organisms_df(spark, "human")
    load_df = make_hits_df(spark, ("human", "P1", 1, "a"), ("unlisted", "P1", 1, "a"))
    totals_table = increments.open_totals_table(organisms_df, str(tmp_path))
    assert increments.merge_load(totals_table, load_df, organisms_df, "2025-01")
    with stop_before_commit():
        increments.merge_load(totals_table, load_df, organisms_df, "2025-02")
    totals_table = increments.open_totals_table(organisms_df, str(tmp_path))
    assert not increments.merge_load(totals_table, load_df, organisms_df, "2025-01")
    assert increments.merge_load(totals_table, load_df, organisms_df, "2025-02")
    assert sorted(totals_table.latest().collect()) == [
        ("human", "UNASSIGNED", 0, None, None),
        ("human", "a", 2, "2025-01", "2025-02"),
    ]


def test_append_statistics_preserves_existing_rows(spark, tmp_path):
    initial_df = make_hits_df(spark, ("human", "P1", 1, "a"))
    updated_df = initial_df.union(
        make_hits_df(spark, ("human", "P2", 1, "a"), ("yeast", "P1", 1, "a"))
    )
    increments.initialize_statistics(
        updated_df, make_organisms_df(spark, "older run"), str(tmp_path)
    )
    increments.initialize_statistics(
        initial_df, make_organisms_df(spark, "human"), str(tmp_path)
    )
    organisms_df = make_organisms_df(spark, "human", "yeast")
    statistics_df = increments.append_statistics(
        updated_df, organisms_df, str(tmp_path), run=2
    )
    assert sorted(statistics_df.collect()) == [
        ("human", 1, 1, 50.0, 0.0),
        ("yeast", 2, 1, 50.0, 0.0),
    ]
    assert read_folder_contents(tmp_path) == {
        "plDDT_means.csv": "organism,mean plddt,plddt std\r\nhuman,50.0,0.0\r\nyeast,50.0,0.0\r\n"
    }


def test_relabel_preserves_all_rows_and_null_labels(spark):
    changes_df = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("gone", None), ("loop", "loop")],
        "old_cath_id STRING, new_cath_id STRING",
    )
    original_labels = ["a", "a", "gone", "loop", "other", None]
    hits_df = make_hits_df(
        spark, *(("human", "P1", *hit) for hit in enumerate(original_labels))
    )
    relabelled_df = relabelling.relabel(
        hits_df, relabelling.resolve_changes(changes_df)
    ).orderBy("hit_pos")
    final_labels = [hit.cath_id for hit in relabelled_df.collect()]
    assert final_labels == ["c", "c", "UNASSIGNED", "loop", "other", None]
    assert has_same_rows(relabelled_df.drop("cath_id"), hits_df.drop("cath_id"))


def test_annotate_by_embedding_writes_hits_reports_and_unusable_vectors(
    spark, tmp_path
):
    def make_vector(*values):
        return [float(value) for value in values] + [0.0] * (64 - len(values))

    library_df = spark.createDataFrame(
        [
            (1, "far", make_vector(0, 1)),
            (2, None, make_vector(1, 1)),
            (3, "near", make_vector(5)),
            (4, "x", []),
        ],
        TABLE_SCHEMAS["library_domains"],
    )
    domains_df = spark.createDataFrame(
        [
            (7, "human", "P1", 60.0, make_vector(2), NOON),
            (8, "human", "P2", 90.0, make_vector(0), NOON),
        ],
        TABLE_SCHEMAS["query_domains"],
    )
    annotate.annotate_by_embedding(
        domains_df, library_df, str(tmp_path), k=3, min_score=0.707107
    )
    assert read_folder_contents(tmp_path / "reports/human") == {
        "P1.parsed": "#P1 Results. mean plddt: 60.0\ncath_id,count\nnear,1\nNone,1\n"
    }
    assert spark.read.parquet(f"{tmp_path}/hits.parquet/organism=human").count() == 2
    unusable_df = spark.read.parquet(f"{tmp_path}/unusable_vectors.parquet")
    assert sorted(unusable_df.collect()) == [("library", 4), ("query", 8)]


def test_small_library_is_subset_of_full_library(spark, awkward_dir, tmp_path):
    (library_df,) = read_tables(spark, awkward_dir, "library_domains")
    selected_df = models.build_small_library(library_df, str(tmp_path))
    small_library_df = spark.read.parquet(f"{tmp_path}/small_library.parquet")
    assert has_same_rows(
        small_library_df, library_df.join(selected_df, "target_id", "left_semi")
    )
