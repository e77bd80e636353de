"""Read folders of structure files, hit files or reports as a DataFrame with one row per file."""

from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldcensus import filesystem
from foldcensus.filesystem import Folder, OrganismFolders
from foldcensus.functions.names import has_suffix
from foldcensus.schemas import FILES_SCHEMA
from foldcensus.tasks import task_count

_LISTING_SCHEMA = "organism STRING, file_name STRING"
_NAMES_PER_BATCH = 10_000
_CHARACTERS_PER_BATCH = 16 << 20


def list_organisms(spark: SparkSession, folders: OrganismFolders) -> DataFrame:
    """Return one row for each ``organism`` that has a folder, even an empty one.

    A missing folder raises ``FileNotFoundError``, so a mistyped path is not treated as empty input.
    """
    for location in filesystem.list_locations(folders):
        if not Folder(location).exists():
            raise FileNotFoundError(f"No such folder: {location}")
    names = sorted(
        folders if isinstance(folders, Mapping) else Folder(folders).subfolders()
    )
    # A DataFrame built from a list has no size estimate. With one, Spark would assume the file data
    # derived from these few rows is also small, and broadcast it in joins.
    return spark.createDataFrame([(name,) for name in names], "organism STRING")


def list_folders(
    spark: SparkSession,
    folders: OrganismFolders,
    suffix: str = "",
    manifest: DataFrame | None = None,
) -> DataFrame:
    """List the ``organism`` and ``file_name`` of files ending in ``suffix``, without opening them.

    Listing runs on the executors and is not recursive. Empty files and names that start with ``_``
    or ``.`` are included. Each folder is listed by a single task, so for very large folders pass a
    stored ``manifest`` with these two columns, such as an object store inventory.
    """
    folders = filesystem.to_absolute_paths(folders)
    organisms = list_organisms(spark, folders)
    if manifest is not None:
        matching_files = manifest.filter(has_suffix(suffix)).select(
            "organism", "file_name"
        )
        return matching_files.join(organisms, "organism", "left_semi")

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for organism in batch["organism"].to_pylist():
                folder = Folder(filesystem.get_organism_folder(folders, organism))
                matching_names = (
                    name for name in folder.files() if name.endswith(suffix)
                )
                while names := list(islice(matching_names, _NAMES_PER_BATCH)):
                    yield pa.record_batch(
                        {"organism": [organism] * len(names), "file_name": names}
                    )

    return organisms.mapInArrow(list_files, _LISTING_SCHEMA)


def read_folders(
    spark: SparkSession,
    folders: OrganismFolders,
    suffix: str = "",
    with_content: bool = True,
) -> DataFrame:
    """Read all files ending in ``suffix`` with :func:`read_listed_files`."""
    return read_listed_files(
        list_folders(spark, folders, suffix), folders, with_content
    )


def stat_files(listing: DataFrame, folders: OrganismFolders) -> DataFrame:
    """Add a ``stamp`` of size and modification time to each listed file, without opening it."""
    folders = filesystem.to_absolute_paths(folders)

    def add_stamps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_folder = lru_cache(
            lambda name: Folder(filesystem.get_organism_folder(folders, name))
        )
        for batch in batches:
            files = zip(*batch.to_pydict().values())
            stamps = [get_folder(organism).stamp(name) for organism, name in files]
            yield batch.append_column("stamp", pa.array(stamps, pa.string()))

    return _repartition_listing(listing).mapInArrow(
        add_stamps, f"{_LISTING_SCHEMA}, stamp STRING"
    )


def _repartition_listing(listing: DataFrame) -> DataFrame:
    file_keys = listing.select("organism", "file_name")
    return file_keys.repartition(task_count(listing.sparkSession), *file_keys.columns)


def read_listed_files(
    listing: DataFrame, folders: OrganismFolders, with_content: bool = True
) -> DataFrame:
    """Read each listed file's modification time and full text; unreadable files have null content.

    Only file names are shuffled, which spreads the reads of one large folder across the cluster.
    If only modification times are needed, pass ``with_content=False`` to leave ``content`` null.
    Files superseded by a later search are skipped.
    """
    folders = filesystem.to_absolute_paths(folders)
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "organism": pa.string(),
            "modified_at": pa.timestamp("us", "UTC"),
            "content": pa.string(),
        }
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_folder = lru_cache(
            lambda name: Folder(filesystem.get_organism_folder(folders, name))
        )
        for batch in batches:
            files, buffered_chars = [], 0
            for file in batch.to_pylist():
                folder = get_folder(file["organism"])
                if folder.is_superseded(file["file_name"]):
                    continue
                file["modified_at"] = folder.modified_micros(file["file_name"]) or 0
                file["content"] = (
                    folder.read_text(file["file_name"]) if with_content else None
                )
                files.append(file)
                buffered_chars += len(file["content"] or "")
                if buffered_chars >= _CHARACTERS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(files, schema)
                    files, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(files, schema)

    return _repartition_listing(listing).mapInArrow(read_files, FILES_SCHEMA)
