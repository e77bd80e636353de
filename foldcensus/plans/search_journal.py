"""A durable journal of completed searches.

A search can take minutes, so persisting its result must not depend on the whole Spark job
committing. Each task writes its results incrementally as small Parquet files in its own directory.
After a run finishes or is interrupted, those files are compacted into a table of a few large files.
"""

import socket
import time
import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from foldcensus import filesystem
from foldcensus.filesystem import Folder
from foldcensus.plans.search_command import SearchResult
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.sinks.tables import VersionedTable

# Identifies a search input: the structure key plus a hash of the command and the file's state.
SEARCH_INPUT_KEY = [*STRUCTURE_KEY, "input_digest"]

_ENTRY_SCHEMA = pa.schema(
    {
        "organism": pa.string(),
        "structure_id": pa.string(),
        "input_digest": pa.int64(),
        "worker": pa.string(),
        "started_at": pa.timestamp("us", "UTC"),
        "finished_at": pa.timestamp("us", "UTC"),
        "exit_code": pa.int32(),
        "stdout": pa.string(),
        "stderr": pa.string(),
        "files": pa.list_(pa.struct({"suffix": pa.string(), "content": pa.binary()})),
    }
)


class Journal:
    """The search journal for ``output_dir``. Only one job may write to it at a time."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._schema = from_arrow_schema(_ENTRY_SCHEMA)
        self._runs = filesystem.join(output_dir, "journal", "runs")
        finished_dir = filesystem.join(output_dir, "journal", "finished")
        self._finished = VersionedTable(spark, finished_dir, self._schema)

    def new_run(self) -> str:
        """Return a unique run path under which each task writes its :class:`TaskJournal`."""
        return filesystem.join(self._runs, uuid.uuid4().hex)

    def close_runs(self) -> None:
        for run_id in self._open_runs():
            self._finished.commit(self._read_runs([run_id]).hint("rebalance"), run_id)
            self._finished.merge_recent()

    def entries(self) -> DataFrame:
        """Return one row per recorded search. A structure searched repeatedly has several rows."""
        committed = self._finished.appended()
        open_run_ids = self._open_runs()
        return (
            committed.union(self._read_runs(open_run_ids))
            if open_run_ids
            else committed
        )

    def _open_runs(self) -> list[str]:
        return sorted(
            set(Folder(self._runs).subfolders()) - set(self._finished.labels())
        )

    def _read_runs(self, run_ids: list[str]) -> DataFrame:
        run_dirs = (filesystem.join(self._runs, run_id) for run_id in run_ids)
        return self._spark.read.schema(self._schema).parquet(
            *run_dirs, recursiveFileLookup=True
        )


def read_attempt_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the journal in ``output_dir`` with the ``search_attempts`` schema plus ``stdout``."""
    entries = Journal(spark, output_dir).entries()
    return entries.select(
        xxhash64(*SEARCH_INPUT_KEY, "worker", "started_at").alias("attempt_id"),
        *STRUCTURE_KEY,
        "worker",
        "started_at",
        "finished_at",
        "exit_code",
        "stderr",
        col("finished_at").alias("logged_at"),
        "stdout",
    )


class TaskJournal:
    """A buffered journal writer for one task. A retried task resumes from the same directory."""

    def __init__(self, location: str, flush_seconds: float):
        self._folder = Folder(location)
        self._flush_seconds = flush_seconds
        self._entries = []
        self._flushed_at = time.monotonic()
        self._inherited = set()
        for file_name in self._folder.files():
            if file_name.endswith(".parquet"):
                finished_keys = pq.ParquetFile(
                    pa.BufferReader(self._folder.read(file_name))
                ).read(SEARCH_INPUT_KEY)
                self._inherited.update(zip(*finished_keys.to_pydict().values()))

    def record(self, input_key: tuple, search_fn: Callable[[], SearchResult]) -> None:
        """Run ``search_fn`` and record its result, unless a previous task attempt already did."""
        if input_key in self._inherited:
            return
        started_at = time.time_ns() // 1000
        result = search_fn()
        entry = (
            *input_key,
            socket.gethostname(),
            started_at,
            time.time_ns() // 1000,
            *result,
        )
        self._entries.append(dict(zip(_ENTRY_SCHEMA.names, entry)))
        if time.monotonic() - self._flushed_at >= self._flush_seconds:
            self.flush()

    def flush(self) -> None:
        if self._entries:
            with self._folder.replacing(f"{uuid.uuid4().hex}.parquet") as stream:
                pq.write_table(
                    pa.Table.from_pylist(self._entries, _ENTRY_SCHEMA), stream
                )
        self._entries, self._flushed_at = [], time.monotonic()
