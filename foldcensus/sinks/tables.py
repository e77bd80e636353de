"""Parquet sinks: plain tables for recomputable output and crash-safe versioned tables."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from foldcensus import filesystem
from foldcensus.filesystem import Folder
from foldcensus.session import default_settings
from foldcensus.skew import join_aggregates

# Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
_TIMESTAMP_MICROS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Per-file overhead dominates partitioned writes, so even small inputs benefit from several tasks.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

_COMMIT_MARKER_PATTERN = re.compile(r"(\d+)(?:\.(\d+)\.(\d+))?-(.*)", re.DOTALL)
_MERGE_WIDTH = 8


def write_rows(df: DataFrame, location: str, by_organism: bool, **options) -> None:
    """Write ``df`` as Parquet unless ``options`` specify another format.

    When partitioning by organism, rebalancing writes a small partition as a single file and splits
    a large one across tasks according to its size.
    """
    writer = df.write
    settings = _TIMESTAMP_MICROS_SETTINGS
    if by_organism:
        writer = df.hint("rebalance", "organism").write.partitionBy("organism")
        settings = settings | _SMALL_PARTITION_SETTINGS
    with default_settings(df.sparkSession, settings):
        writer.format("parquet").save(location, **options)


def _restore_schema(df: DataFrame, schema: StructType, *extra_cols: str) -> DataFrame:
    """Restore the column order and empty ``organism`` values, which partitioning turns to null."""
    organism = coalesce("organism", lit("")).alias("organism")
    columns = (organism if name == "organism" else name for name in schema.names)
    return df.select(*columns, *extra_cols)


def table_location(output_dir: str, name: str) -> str:
    return filesystem.join(output_dir, f"{name}.parquet")


def save_table(
    df: DataFrame, output_dir: str, name: str, by_organism: bool = False
) -> DataFrame:
    """Overwrite ``<output_dir>/<name>.parquet`` and return the table read back from storage."""
    location = table_location(output_dir, name)
    write_rows(df, location, by_organism, mode="overwrite")
    stored_df = df.sparkSession.read.schema(df.schema).parquet(location)
    return _restore_schema(stored_df, df.schema) if by_organism else stored_df


class _Commit(NamedTuple):
    """A commit covering versions ``first`` to ``version``, compacted ``tier`` times."""

    version: int
    first: int
    tier: int
    label: str


class VersionedTable:
    """A Parquet table that stores each commit in a new, immutable version folder.

    A version becomes visible once its marker exists in ``_commits``. The marker is written last, so
    an interrupted write leaves the table unchanged. Each marker has a label, such as the name of a
    load or micro-batch, so a restarted job can tell what has already been committed.

    With a ``key``, each version is an upsert containing all rows for the changed keys only.

    Concurrent writers are not supported. This class never deletes old versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        by_organism: bool = False,
        key: Sequence[str] = (),
        sorted_by: str | None = None,
    ):
        self._spark = spark
        self._location = filesystem.join(location)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._by_organism = by_organism
        self._key = list(key)
        self._sorted_by = sorted_by
        self._markers = Folder(filesystem.join(location, "_commits"))

    def labels(self) -> list[str]:
        """Return the labels of all committed versions, oldest first."""
        return [commit.label for commit in self._commits()]

    def commit(self, df: DataFrame, label: str) -> None:
        """Write ``df`` as the next version."""
        self._commit(df, label, first=None, tier=0)

    def replace_all(self, df: DataFrame, label: str) -> None:
        """Write ``df`` as a full snapshot that supersedes all earlier versions."""
        self._commit(df, label, first=1, tier=0)

    def merge_recent(
        self, make_label: Callable[[list[str]], str] = lambda labels: "merged"
    ) -> None:
        """Run tiered compaction, merging the latest eight versions while they share a tier.

        This keeps the number of folders to read logarithmic in the number of commits. The oldest
        active version, usually the initial full load, is never compacted here.
        """
        while True:
            recent_commits = self._live()[1:][-_MERGE_WIDTH:]
            if (
                len(recent_commits) < _MERGE_WIDTH
                or recent_commits[0].tier > recent_commits[-1].tier
            ):
                return
            df = self._resolved(recent_commits)
            if self._sorted_by:
                df = df.repartitionByRange(self._sorted_by, xxhash64(*df.columns))
            elif not self._by_organism:
                df = df.hint("rebalance")
            label = make_label([commit.label for commit in recent_commits])
            self._commit(
                df, label, recent_commits[0].first, recent_commits[-1].tier + 1
            )

    def latest(self) -> DataFrame:
        """Read the latest version, for tables where each version is a full snapshot."""
        return self._read(self._live()[-1:]).drop("version")

    def labelled(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        commits = [commit for commit in self._commits() if commit.label == label]
        return self._read(commits).drop("version")

    def appended(
        self, label_filter: Callable[[str], bool] = lambda label: True
    ) -> DataFrame:
        """Read all active versions matching ``label_filter``, for append-only tables."""
        return self._read([c for c in self._live() if label_filter(c.label)]).drop(
            "version"
        )

    def current(self) -> DataFrame:
        """Read each key's rows from the latest version that contains the key."""
        return self._resolved(self._live())

    def _resolved(self, commits: list[_Commit]) -> DataFrame:
        df = self._read(commits)
        if self._key and len(commits) > 1:
            max_versions = (
                self._read(commits[1:])
                .groupBy(self._key)
                .agg(F.max("version").alias("last"))
            )
            df = join_aggregates(df, max_versions, self._key, "left")
            df = df.filter(col("version") >= zeroifnull("last"))
        return df.select(self._schema.names)

    def _commit(self, df: DataFrame, label: str, first: int | None, tier: int) -> None:
        version = max((commit.version for commit in self._commits()), default=0) + 1
        # An interrupted job may have left an uncommitted version folder.
        while Folder(self._folder(version)).exists():
            version += 1
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        if self._sorted_by:
            typed_df = typed_df.sortWithinPartitions(self._sorted_by)
        write_rows(typed_df, self._folder(version), self._by_organism)
        self._markers.write(
            f"{version}.{first}.{tier}-{label}" if first else f"{version}-{label}"
        )

    def _commits(self) -> list[_Commit]:
        markers = filter(
            None, map(_COMMIT_MARKER_PATTERN.fullmatch, self._markers.files())
        )
        return sorted(
            _Commit(int(version), int(first or version), int(tier or 0), label)
            for version, first, tier, label in map(re.Match.groups, markers)
        )

    def _live(self) -> list[_Commit]:
        """Return the active commits (those not superseded by a later one), oldest first."""
        active_commits = []
        for commit in reversed(self._commits()):
            if not active_commits or commit.version < active_commits[-1].first:
                active_commits.append(commit)
        return active_commits[::-1]

    def _folder(self, version: int) -> str:
        return filesystem.join(self._location, f"version={version}")

    def _read(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType(list(self._schema)).add("version", "integer")
        if not commits:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._location)
        df = reader.parquet(*(self._folder(commit.version) for commit in commits))
        return _restore_schema(df, self._schema, "version") if self._by_organism else df
