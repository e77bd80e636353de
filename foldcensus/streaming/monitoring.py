"""Streaming jobs that monitor a running search for hourly progress and overdue structures."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from foldcensus import filesystem
from foldcensus.operators import attempts, hit_files, structures
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.sinks.tables import VersionedTable
from foldcensus.streaming.job import StreamingJob, commit_once
from foldcensus.streaming.log import HourlyLog, epoch_hour, get_distinct_hours

_OVERDUE_SCHEMA = (
    "organism STRING, file_name STRING, structure_id STRING, modified_at TIMESTAMP, "
    "due_at TIMESTAMP"
)


class SearchProgressJob(StreamingJob):
    """Upserts the hourly aggregates changed by each batch of the search log into ``progress``."""

    output_mode = "update"

    def __init__(self, search_attempts: DataFrame, output_dir: str):
        super().__init__(
            attempts.summarize_hourly_progress(search_attempts), output_dir
        )
        self.progress = self._table(
            "progress", self._stream.schema, key=["organism", "hour_start"]
        )

    def store(self, batch: DataFrame, label: str) -> None:
        commit_once(self.progress, batch, label)
        self.progress.merge_recent()

    def result(self) -> DataFrame:
        return self.progress.current()


def get_overdue_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the :class:`OverdueStructuresJob` table; its latest version has all unmatched files."""
    return VersionedTable(
        spark, filesystem.join(output_dir, "overdue"), _OVERDUE_SCHEMA
    )


class OverdueStructuresJob(StreamingJob):
    """Maintains the ``overdue`` table: structure files with no hit file within ``timeout``.

    Either file may arrive first, so hit file keys and timestamps are stored in ``answers``. A
    structure file with no match there is added to ``overdue``, and removed if a match arrives
    later. Each batch reads only the stored hours within ``timeout`` of its own.
    """

    def __init__(
        self,
        structure_files: DataFrame,
        search_output: DataFrame,
        timeout: timedelta,
        output_dir: str,
    ):
        due_at = timestamp_micros(
            unix_micros("modified_at") + timeout // timedelta.resolution
        )
        requests = structures.filter_structure_files(structure_files).select(
            "organism",
            "file_name",
            "structure_id",
            "modified_at",
            due_at.alias("due_at"),
        )
        responses = hit_files.filter_hit_files(search_output).select(
            *STRUCTURE_KEY,
            col("modified_at").alias("answered_at"),
            epoch_hour("modified_at"),
        )
        super().__init__(
            requests.unionByName(responses, allowMissingColumns=True), output_dir
        )
        self._answers = HourlyLog(
            self._table("answers", responses.schema, sorted_by="hour")
        )
        self.overdue = get_overdue_table(responses.sparkSession, output_dir)
        self._delays = range(math.ceil(timeout / timedelta(hours=1)) + 1)

    def store(self, batch: DataFrame, label: str) -> None:
        is_response = col("answered_at").isNotNull()
        responses = batch.filter(is_response)
        response_hours = get_distinct_hours(batch, "answered_at")
        requests = batch.filter(~is_response)
        request_hours = get_distinct_hours(batch, "modified_at")

        self._answers.append(responses, response_hours, label)
        stored_responses = self._answers.during(
            {h + d for h in request_hours for d in self._delays}
        )
        pending = _find_unmatched_structures(self.overdue.latest(), responses)
        new_pending = _find_unmatched_structures(requests, stored_responses).select(
            pending.columns
        )
        commit_once(self.overdue, pending.union(new_pending).hint("rebalance"), label)

    def result(self) -> DataFrame:
        """Return all unmatched structure files, whether or not their deadline has passed."""
        return self.overdue.latest().drop("modified_at")

    def overdue_at(self, as_of: datetime) -> DataFrame:
        """Return the unmatched structure files whose deadline is before ``as_of``."""
        return self.result().filter(col("due_at") < as_of)


def _find_unmatched_structures(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the structure files in ``requests`` that have no on-time hit file in ``responses``."""
    same_structure = [
        col(f"question.{name}") == col(f"answer.{name}") for name in STRUCTURE_KEY
    ]
    is_on_time = col("answer.answered_at").between(
        col("question.modified_at"), col("question.due_at")
    )
    join_condition = [*same_structure, is_on_time]
    return requests.alias("question").join(
        responses.alias("answer"), join_condition, "left_anti"
    )
