"""Run a search command on every structure across the cluster and generate reports from its output.

Results are first written to a journal, from which hit files, reports and the status table are all
derived. Retried tasks and restarted jobs skip searches that are already in the journal. Stale files
that a structure's latest search did not overwrite are marked as superseded, and readers skip them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
)

from foldcensus import filesystem
from foldcensus.checkpoints import checkpoint, checkpoint_with_metrics
from foldcensus.filesystem import Folder, OrganismFolders
from foldcensus.functions import names
from foldcensus.operators import annotation, attempts, hit_files, structures
from foldcensus.plans.annotate import REPORTS_FOLDER, publish_outcomes
from foldcensus.plans.search_command import SearchCommand
from foldcensus.plans.search_journal import SEARCH_INPUT_KEY, Journal, TaskJournal
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.sinks.named_files import write_files
from foldcensus.sources.folders import list_folders, stat_files
from foldcensus.tasks import for_each_partition, require_shared_storage, task_count

HIT_FILES_FOLDER = "hit_files"


@dataclass(frozen=True)
class SearchOptions:
    """Options that control which structures are searched and how the searches run.

    A failed search is retried if ``retry_failed`` is set or its structure is in ``work_list``.
    ``scratch_dir`` is a mounted directory for file-based commands and defaults to a subdirectory of
    the output directory. A small ``structures_per_task`` limits the impact of stragglers. If a task
    is interrupted, searches that finished within ``flush_seconds`` of its last flush are lost.
    """

    work_list: DataFrame | None = None
    retry_failed: bool = False
    scratch_dir: str | None = None
    structures_per_task: int = 16
    flush_seconds: float = 30


def search_and_annotate(
    structure_files: DataFrame,
    command: SearchCommand,
    output_dir: str,
    file_folders: OrganismFolders | None = None,
    **options,
) -> DataFrame:
    """Search the structures in ``structure_files`` and return the status of each.

    Search output is written to ``hit_files/<organism>/`` and reports to ``reports/<organism>/``, or
    both to ``file_folders`` if given. Previous results are reused when the command and content are
    unchanged. Null content is treated as an empty file. See :class:`SearchOptions` for ``options``.
    """
    content = coalesce(col("content").cast("binary"), lit(b""))
    files = structure_files.withColumns(
        {"stamp": xxhash64("content"), "source": content}
    )
    return _run_search(
        files,
        lambda source: source,
        command,
        output_dir,
        file_folders,
        SearchOptions(**options),
    )


def search_folder(
    spark: SparkSession,
    organism: str,
    input_dir: str,
    output_dir: str,
    command: SearchCommand,
    manifest: DataFrame | None = None,
    **options,
) -> DataFrame:
    """Search one organism's directory and write the search output and reports to ``output_dir``.

    File names are shuffled instead of contents, and the command reads each file in place. Previous
    results are reused when the command, file size and modification time are unchanged, so a restart
    does not open completed structures. If given, ``manifest`` replaces the directory listing.
    """
    folders = filesystem.to_absolute_paths({organism: input_dir})
    listing = list_folders(spark, folders, names.STRUCTURE_SUFFIX, manifest)
    files = stat_files(listing, folders).withColumn("source", col("file_name"))

    def fetch(file_name: str) -> Path | bytes | None:
        folder = Folder(folders[organism])
        return (
            Path(folder.path_of(file_name))
            if folder.is_mounted
            else folder.read_if_possible(file_name)
        )

    return _run_search(
        files,
        fetch,
        command,
        output_dir,
        {organism: output_dir},
        SearchOptions(**options),
    )


def _run_search(
    files: DataFrame,
    fetch: Callable,
    command: SearchCommand,
    output_dir: str,
    file_folders: OrganismFolders | None,
    options: SearchOptions,
) -> DataFrame:
    """Run the pending searches, write their output and reports, and return each structure's status.

    The ``stamp`` column is used to detect file changes. ``fetch`` resolves a ``source`` value to
    the file's path or content.
    """
    scratch_folder = Folder(
        options.scratch_dir or filesystem.join(output_dir, "_scratch")
    )
    if command.needs_files() and not scratch_folder.is_mounted:
        raise ValueError("A command that works on files needs a mounted scratch_dir.")
    require_shared_storage(files.sparkSession, output_dir)
    journal = Journal(files.sparkSession, output_dir)
    journal.close_runs()

    files = structures.filter_structure_files(
        structures.on_work_list(files, options.work_list)
    )
    ids, n_pending = _plan_searches(files, command, journal.entries(), options)
    if n_pending:
        run_dir = journal.new_run()
        partition_fn = partial(
            _search_partition,
            command,
            scratch_folder.path,
            fetch,
            run_dir,
            options.flush_seconds,
        )
        for_each_partition(
            _repartition_pending(files, ids.filter("pending"), n_pending, options),
            partition_fn,
        )
        journal.close_runs()

    results = checkpoint(_get_latest_results(ids, journal.entries()))
    output_location = file_folders or filesystem.join(output_dir, HIT_FILES_FOLDER)
    report_location = file_folders or filesystem.join(output_dir, REPORTS_FOLDER)
    write_files(_explode_output_files(results), output_location)
    outcomes = annotation.join_outcomes(ids, _validate_results(results))
    return publish_outcomes(
        outcomes, output_dir, report_location, options.work_list, supersede=True
    )


def _plan_searches(
    files: DataFrame,
    command: SearchCommand,
    finished: DataFrame,
    options: SearchOptions,
) -> tuple[DataFrame, int]:
    """Return each structure with its ``n_files`` and ``pending`` flag, plus the pending count."""
    if options.retry_failed or options.work_list is not None:
        finished = finished.filter(~attempts.failed())
    finished = finished.groupBy(*SEARCH_INPUT_KEY).agg(count("*").alias("n_searches"))
    # Include the file count so a duplicate id does not match a previous search of one of its files.
    digest = xxhash64(lit(command.fingerprint()), F.max("stamp"), count("*"))
    ids = files.groupBy(*STRUCTURE_KEY).agg(
        count("*").alias("n_files"), digest.alias("input_digest")
    )
    is_pending = (col("n_files") == 1) & isnull("n_searches")
    ids = ids.join(finished, SEARCH_INPUT_KEY, "left").withColumn("pending", is_pending)
    return checkpoint_with_metrics(ids.drop("n_searches"), count_if("pending"))


def _repartition_pending(
    files: DataFrame, pending_ids: DataFrame, n_pending: int, options: SearchOptions
) -> DataFrame:
    """Return the pending files in partitions sized for the workload. The join reuses that shuffle."""
    n_tasks = math.ceil(n_pending / options.structures_per_task)
    n_tasks = max(n_tasks, task_count(files.sparkSession))
    join_inputs = (
        df.repartition(n_tasks, *STRUCTURE_KEY) for df in (files, pending_ids)
    )
    return DataFrame.join(*join_inputs, STRUCTURE_KEY).select(
        *SEARCH_INPUT_KEY, "source"
    )


def _search_partition(
    command: SearchCommand,
    scratch_dir: str,
    fetch: Callable,
    run: str,
    flush_seconds: float,
    batches: Iterator[pa.RecordBatch],
) -> None:
    journal = TaskJournal(
        filesystem.join(run, str(TaskContext.get().partitionId())), flush_seconds
    )
    run_command = partial(command.located().run, scratch_dir=scratch_dir)
    for batch in batches:
        for organism, structure_id, digest, source in zip(*batch.to_pydict().values()):
            search_fn = partial(run_command, structure_id, fetch(source))
            journal.record((organism, structure_id, digest), search_fn)
    journal.flush()


def _get_latest_results(ids: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the latest search result for each structure's current input digest.

    The ``ever`` column lists the hit file suffix and every suffix written for the structure so far.
    """
    is_current = col("input_digest") == col("current_digest")
    result = struct("exit_code", "stdout", "stderr", "files")
    all_suffixes = array_union(
        flatten(collect_set("files.suffix")), lit([names.HIT_FILE_SUFFIX])
    )
    return (
        ids.select(*STRUCTURE_KEY, col("input_digest").alias("current_digest"))
        .repartition(task_count(ids.sparkSession), *STRUCTURE_KEY)
        .join(entries, STRUCTURE_KEY, "left")
        .groupBy(*STRUCTURE_KEY)
        .agg(
            max_by(result, when(is_current, col("finished_at"))).alias("last"),
            all_suffixes,
        )
        .toDF(*STRUCTURE_KEY, "last", "ever")
        .select(*STRUCTURE_KEY, "last.*", "ever")
    )


def _output_content(suffix: Column) -> Column:
    """Return the content of the output file with ``suffix``, or null for a failed search's hit file."""
    content = get(F.filter("files", lambda file: file["suffix"] == suffix), 0)[
        "content"
    ]
    is_failed_hit_file = attempts.failed() & (suffix == names.HIT_FILE_SUFFIX)
    return when(
        ~is_failed_hit_file
        & names.is_valid_name_length(concat("structure_id", suffix)),
        content,
    )


def _explode_output_files(results: DataFrame) -> DataFrame:
    suffix = col("suffix")
    return results.withColumn("suffix", explode("ever")).select(
        "organism",
        concat("structure_id", suffix).alias("file_name"),
        _output_content(suffix).alias("content"),
    )


def _validate_results(results: DataFrame) -> DataFrame:
    hit_content = _output_content(lit(names.HIT_FILE_SUFFIX))
    is_failed = attempts.failed()
    is_missing = hit_content.isNull()
    status = when(is_failed, "search_failed").when(is_missing, "missing")
    error = (
        when(is_failed, coalesce(nullif("stderr", lit("")), "stdout"))
        .when(
            ~names.is_valid_name_length(names.file_name(names.HIT_FILE_SUFFIX)),
            "the id is too long",
        )
        .when(is_missing, "no hit file")
    )
    decoded = results.withColumn(
        "content", try_validate_utf8(hit_content.cast("string"))
    )
    return (
        hit_files.summarize(hit_files.parse_content(decoded))
        .withColumn("status", status.otherwise(col("status")))
        .withColumn("error", error.otherwise(col("error")))
        .select(*STRUCTURE_KEY, *hit_files.SUMMARY_COLUMNS, "exit_code")
    )
