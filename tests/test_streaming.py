"""Tests that streaming jobs match batch results regardless of arrival order or interruptions."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foldcensus.filesystem import Folder
from foldcensus.queries import get_all_queries, get_sql_statement, streams
from foldcensus.schemas import STORED_HITS_SCHEMA
from foldcensus.sources.feeds import read_feed, replay
from foldcensus.streaming.hits import HitIngest
from foldcensus.streaming.monitoring import OverdueStructuresJob, get_overdue_table
from foldcensus.streaming.reports import FamilySummaryJob, ReportWriterJob
from foldcensus.streaming.statistics import PlddtStatisticsJob
from tests.support import NOON, assert_same_rows, make_files_df, run_sql

STREAMING_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if name.startswith("stream_")
}


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, as_if_large, awkward_dir, tmp_path, monkeypatch, name
):
    def replay_in_random_order(spark, data_dir, table, **_):
        feed_dir = tmp_path / table
        if not feed_dir.exists():
            feed_dir.mkdir()
            arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
            permutation = np.random.default_rng(len(table)).permutation(
                len(arrow_table)
            )
            for i, row_indices in enumerate(np.array_split(permutation, 4)):
                pq.write_table(arrow_table.take(row_indices), feed_dir / f"{i}.parquet")
        return read_feed(spark, str(feed_dir), table, files_per_batch=1)

    failure_points = ["before batch-1", "after batch-2"]
    write_marker = Folder.write

    def maybe_inject_failure(phase, marker):
        if failure_points and f"{phase} {marker.partition('-')[2]}".startswith(
            failure_points[0]
        ):
            raise InterruptedError(failure_points.pop(0))

    def write_marker_with_failures(folder, marker):
        maybe_inject_failure("before", marker)
        write_marker(folder, marker)
        maybe_inject_failure("after", marker)

    monkeypatch.setattr(streams, "replay", replay_in_random_order)
    monkeypatch.setattr(streams, "work_folder", lambda *_: f"{tmp_path}/job")
    monkeypatch.setattr(Folder, "write", write_marker_with_failures)
    query = STREAMING_QUERIES[name]
    for failure_point in list(failure_points):
        with pytest.raises(StreamingQueryException, match=failure_point):
            query(spark, awkward_dir)
    expected = run_sql(awkward_dir, get_sql_statement(query))
    assert_same_rows(query(spark, awkward_dir).toArrow(), expected)


def test_replay_runs_in_batches_and_invalid_files_are_quarantined(
    spark, awkward_dir, tmp_path
):
    feed = replay(spark, awkward_dir, "hit_files", n_batches=3)
    job = ReportWriterJob(feed, str(tmp_path), report_folders=f"{tmp_path}/files")
    job.catch_up()
    assert (
        len(list(tmp_path.glob("files/*/*.parsed"))) == job.reports.appended().count()
    )
    assert job.reports.labels() == ["batch-0", "batch-1", "batch-2"]
    assert {row.status for row in job.reports.appended().collect()} == {"ok"}
    assert {row.status for row in job.quarantine.appended().collect()} == {
        "empty",
        "malformed",
    }


def test_late_hit_file_clears_overdue_status(spark, tmp_path):
    def append_to_feed(table, *file_names):
        files_df = make_files_df(spark, dict.fromkeys(file_names))
        files_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}")
        return read_feed(spark, f"{tmp_path}/{table}", table, files_per_batch=10)

    def run_and_get_overdue_ids(hours):
        job.catch_up()
        return {
            row.structure_id
            for row in job.overdue_at(NOON + timedelta(hours=hours)).collect()
        }

    structure_feed = append_to_feed("structure_files", "a.pdb", "b.pdb", "c.pdb")
    feeds = structure_feed, append_to_feed("hit_files", "a_search.tsv")
    job = OverdueStructuresJob(*feeds, timedelta(hours=24), f"{tmp_path}/job")
    assert run_and_get_overdue_ids(24) == set()
    assert run_and_get_overdue_ids(25) == {"b", "c"}
    append_to_feed("hit_files", "b_search.tsv")
    assert run_and_get_overdue_ids(25) == {"c"}
    overdue_df = get_overdue_table(spark, f"{tmp_path}/job").latest()
    assert [row.file_name for row in overdue_df.collect()] == ["c.pdb"]


def make_feed(batches, table, folder):
    for batch_df in batches:
        batch_df.coalesce(1).write.mode("append").parquet(str(folder))
    return read_feed(batch_df.sparkSession, str(folder), table, files_per_batch=1)


def make_hits_df(spark, *hits, loaded_at=NOON):
    rows = [
        (structure_id, "human", 1, plddt, *[None] * 7, NOON, loaded_at)
        for structure_id, plddt in hits
    ]
    return spark.createDataFrame(rows, STORED_HITS_SCHEMA)


def test_extreme_intermediate_mean_does_not_affect_final_statistics(spark, tmp_path):
    first_batch_df = make_hits_df(spark, ("A", 1e9), ("B", 70.0), ("C", 71.0))
    second_batch_df = make_hits_df(spark, ("A", -1e9), ("A", 216.0))
    job = PlddtStatisticsJob(
        make_feed([first_batch_df, second_batch_df], "stored_hits", tmp_path / "in"),
        f"{tmp_path}/job",
    )
    assert job.catch_up().collect() == [("human", 3, 71.0, 1.0)]


def test_intermediate_overflow_does_not_affect_final_total(spark, tmp_path):
    batches = (
        make_files_df(spark, {f"{i}.parsed": f"#a: 1\nheader\n{body}"})
        for i, body in enumerate([f"x,{2**63 - 1}\nx,1", "x,-3"])
    )
    organisms_df = spark.createDataFrame([("human",)], "organism STRING")
    feed = make_feed(batches, "report_files", tmp_path / "in")
    totals_df = (
        FamilySummaryJob(feed, organisms_df, f"{tmp_path}/job")
        .catch_up()
        .drop("organism")
    )
    assert dict(totals_df.collect()) == {"UNASSIGNED": 0, "x": 2**63 - 3}


def test_late_duplicate_lookup_prunes_folders_by_hour(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("foldcensus.sinks.tables._MERGE_WIDTH", 2)
    batches = [
        make_hits_df(spark, (f"P{hour}", 50.0), loaded_at=NOON + timedelta(hours=hour))
        for hour in range(8)
    ]
    feed = make_feed(
        [*batches, batches[0].union(batches[7])], "stored_hits", tmp_path / "in"
    )
    job = HitIngest(feed, f"{tmp_path}/job")
    assert job.catch_up().count() == 8
    noon_epoch_hour = int(NOON.timestamp()) // 3600
    keys_df = job.keys.during([noon_epoch_hour, noon_epoch_hour + 7])
    assert sorted(row.structure_id for row in keys_df.collect()) == ["P0", "P7"]
    assert len({path.rpartition("/")[0] for path in keys_df.inputFiles()}) == 2
