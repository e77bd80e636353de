"""Executor-side writers for text files whose names come from the data.

Each file is written under a temporary name and then renamed. A failed or retried task therefore
never leaves a partial file, and reruns are idempotent.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit

from foldcensus import filesystem
from foldcensus.filesystem import Folder, OrganismFolders
from foldcensus.functions import hit_lines, names
from foldcensus.functions.report_text import format_report
from foldcensus.functions.values import is_finite
from foldcensus.tasks import for_each_partition, require_shared_storage, task_count

_FILE_KEY = ["organism", "file_name"]


def write_files(files: DataFrame, folders: OrganismFolders) -> None:
    """Write each row's ``content``, text or bytes, to ``file_name`` in its ``organism``'s folder.

    Null content writes nothing, but marks any existing file of that name as superseded.
    """
    should_process = isnotnull("content") | names.is_valid_name_length(col("file_name"))
    _write_grouped_rows(
        _repartition_by_file(files.filter(should_process)), folders, header=""
    )


def write_lines(
    lines: DataFrame, folders: OrganismFolders, header: str, order: str
) -> None:
    """Write files like :func:`write_files`, but from one row per line, sorted by ``order``."""
    _write_grouped_rows(
        _repartition_by_file(lines).sortWithinPartitions(*_FILE_KEY, order),
        folders,
        header,
    )


def _repartition_by_file(df: DataFrame) -> DataFrame:
    """Distribute files evenly across tasks, since write time depends on file count, not size."""
    return df.repartition(task_count(df.sparkSession), *_FILE_KEY)


def _write_grouped_rows(
    files: DataFrame, folders: OrganismFolders, header: str
) -> None:
    """Stream consecutive rows with the same file key to one file without buffering all of it."""
    folders = filesystem.to_absolute_paths(folders)
    for location in filesystem.list_locations(folders):
        Folder(location).create()
        require_shared_storage(files.sparkSession, location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        get_folder = lru_cache(
            lambda name: Folder(filesystem.get_organism_folder(folders, name))
        )
        for (organism, file_name), chunks in groupby(
            _pieces(batches), key=itemgetter(0)
        ):
            _, first_chunk = next(chunks)
            if first_chunk is None:
                get_folder(organism).supersede(file_name)
                continue
            with get_folder(organism).replacing(file_name) as stream:
                stream.write(header.encode() + first_chunk)
                for _, chunk in chunks:
                    stream.write(chunk)

    for_each_partition(
        files.select(*_FILE_KEY, col("content").cast("binary")), write_partition
    )


def _pieces(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, str], bytes | None]]:
    """Yield the file key and concatenated content of consecutive same-key rows in each batch."""
    for batch in filter(len, batches):
        key_changed = pc.or_(
            *(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in _FILE_KEY)
        )
        offsets = np.append(0, np.flatnonzero(key_changed) + 1)
        content = batch["content"]
        groups = pa.LargeListArray.from_arrays(np.append(offsets, len(batch)), content)
        keys = zip(*(batch[key].take(offsets).to_pylist() for key in _FILE_KEY))
        yield from zip(
            keys, pc.binary_join(groups, pa.scalar(b"", content.type)).to_pylist()
        )


def report_files(reports: DataFrame) -> DataFrame:
    """Build the ``<id>.parsed`` file name and content from each structure's mean and counts."""
    text = format_report(col("structure_id"), col("mean_plddt"), col("counts"))
    return reports.select(
        "organism",
        names.file_name(names.REPORT_SUFFIX).alias("file_name"),
        text.alias("content"),
    )


def write_reports(reports: DataFrame, folders: OrganismFolders) -> None:
    """Write one UTF-8 ``<id>.parsed`` per row, overwriting any existing file."""
    write_files(report_files(reports), folders)


def write_hit_files(hits: DataFrame, folders: OrganismFolders) -> None:
    """Write stored hits as one ``<id>_search.tsv`` per structure, in ``hit_pos`` order.

    Hits without a finite pLDDT are dropped, because the parser would reject the whole file.
    """
    line = hit_lines.format_hit_line(
        col("cath_id"),
        domain=col("domain_no"),
        range=concat(col("res_start"), lit("-"), col("res_end")),
        plddt=col("plddt"),
        rank=col("hit_pos"),
        target=col("target_id"),
        score=col("score"),
        tm_score=col("tm_score"),
    )
    lines = hits.filter(is_finite("plddt")).select(
        "organism",
        names.file_name(names.HIT_FILE_SUFFIX).alias("file_name"),
        "hit_pos",
        line.alias("content"),
    )
    write_lines(lines, folders, hit_lines.HEADER, order="hit_pos")
