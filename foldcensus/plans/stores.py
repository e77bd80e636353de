"""Jobs that load and maintain the hit and report stores.

A store is a versioned table partitioned by organism. Each commit is atomic and writes only the
affected structures, so an interrupted job never leaves a structure partially updated. Reads return
each structure from the latest version that contains it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, size, when

from foldcensus import filesystem
from foldcensus.checkpoints import checkpoint_to_parquet
from foldcensus.operators import hit_files, reports
from foldcensus.operators.hit_store import deduplicate_hits
from foldcensus.schemas import FILES_SCHEMA, STORED_HITS_SCHEMA, STRUCTURE_KEY
from foldcensus.sinks.named_files import report_files
from foldcensus.sinks.tables import VersionedTable, save_table

_TYPED_HITS_SCHEMA = (
    "organism STRING, structure_id STRING, hit_pos BIGINT, plddt DOUBLE, cath_id STRING"
)


def hit_store(spark: SparkSession, location: str) -> VersionedTable:
    return VersionedTable(
        spark, location, STORED_HITS_SCHEMA, by_organism=True, key=STRUCTURE_KEY
    )


def report_store(spark: SparkSession, location: str) -> VersionedTable:
    return VersionedTable(
        spark, location, FILES_SCHEMA, by_organism=True, key=["organism", "file_name"]
    )


def _upsert(store: VersionedTable, updates: DataFrame, label: str) -> None:
    """Upsert ``updates``, replacing all stored rows with matching keys. Missing columns are null."""
    store.commit(
        store.latest().limit(0).unionByName(updates, allowMissingColumns=True), label
    )
    store.merge_recent()


def import_hit_files(search_output: DataFrame, output_dir: str) -> DataFrame:
    """Load accepted hit files into the ``hits`` store and return its current rows.

    Rejected files are listed in ``rejected_files``. The load is idempotent: each file replaces any
    rows previously loaded for its structure.
    """
    parsed = checkpoint_to_parquet(hit_files.parse(search_output).drop("header"))
    rejected = parsed.filter(~hit_files.is_ok()).select(
        "organism", "file_name", "status", "error"
    )
    save_table(rejected, output_dir, "rejected_files")
    spark = parsed.sparkSession
    location = filesystem.join(output_dir, "hits")
    store = VersionedTable(
        spark, location, _TYPED_HITS_SCHEMA, by_organism=True, key=STRUCTURE_KEY
    )
    _upsert(store, hit_files.explode_hits(parsed), "import")
    return store.current()


def import_reports(files: DataFrame, output_dir: str) -> DataFrame:
    """Load intact reports into ``typed_reports`` and list damaged ones in ``damaged_reports``."""
    parsed = checkpoint_to_parquet(reports.parse_reports(files))
    save_table(reports.damaged(parsed), output_dir, "damaged_reports")
    return save_table(
        reports.filter_intact(parsed), output_dir, "typed_reports", by_organism=True
    )


def merge_hits(store: VersionedTable, search_output: DataFrame) -> DataFrame:
    """Upsert hits from accepted hit files that are new or more recent than the stored search.

    Returns the affected structures with their ``action``, 'inserted' or 'replaced'.
    """
    stored_at = F.max("searched_at").alias("stored_at")
    stored_timestamps = store.appended().groupBy(*STRUCTURE_KEY).agg(stored_at)
    is_new = col("stored_at").isNull()
    updates = checkpoint_to_parquet(
        hit_files.parse(search_output)
        .filter(hit_files.is_ok())
        .join(stored_timestamps, STRUCTURE_KEY, "left")
        .filter(is_new | (col("modified_at") > col("stored_at")))
        .select(
            *STRUCTURE_KEY,
            "status",
            "hits",
            col("modified_at").alias("searched_at"),
            current_timestamp().alias("loaded_at"),
            when(is_new, "inserted").otherwise("replaced").alias("action"),
        )
    )
    hits = hit_files.explode_hits(updates, "searched_at", "loaded_at")
    _upsert(store, hits, "merge")
    return updates.select(*STRUCTURE_KEY, "action")


def upsert_reports(store: VersionedTable, search_output: DataFrame) -> DataFrame:
    """Upsert a report for each accepted hit file, leaving other stored reports unchanged.

    Returns the affected structures with their ``n_families`` and their ``action``,
    'inserted' or 'replaced'.
    """
    existing = reports.filter_report_files(store.current())
    accepted = hit_files.summarize_accepted_files(search_output).select(
        *STRUCTURE_KEY, "mean_plddt", "counts"
    )
    accepted = checkpoint_to_parquet(accepted)
    files = report_files(accepted).withColumn("modified_at", current_timestamp())
    _upsert(store, files, "rerun")
    return accepted.join(existing, STRUCTURE_KEY, "left").select(
        *STRUCTURE_KEY,
        size("counts").alias("n_families"),
        when(col("file_name").isNull(), "inserted")
        .otherwise("replaced")
        .alias("action"),
    )


def compact_hits(store: VersionedTable, hits: DataFrame | None = None) -> DataFrame:
    """Overwrite the store with deduplicated ``hits`` (default: its current rows) and return them."""
    hits = store.current() if hits is None else hits
    store.replace_all(deduplicate_hits(hits), "compaction")
    return store.current()
