"""Jobs that generate one report per structure from search output or domain embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, isnotnull, lit, max_by, struct, xxhash64

from foldcensus import filesystem
from foldcensus.checkpoints import checkpoint, checkpoint_to_parquet
from foldcensus.filesystem import Folder, OrganismFolders
from foldcensus.functions import names
from foldcensus.operators import annotation, hit_files, library_search, structures
from foldcensus.operators.hit_files import SUMMARY_COLUMNS
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.sinks.named_files import report_files, write_files, write_reports
from foldcensus.sinks.tables import save_table, table_location
from foldcensus.sources.folders import list_folders, read_listed_files
from foldcensus.vectors.embeddings import filter_valid_embeddings
from foldcensus.vectors.index import VectorIndex

DEPTHS_FOLDER = "depths"
REPORTS_FOLDER = "reports"
STATUS_TABLE = "status"


def publish_outcomes(
    outcomes: DataFrame,
    output_dir: str,
    report_folders: OrganismFolders | None = None,
    work_list: DataFrame | None = None,
    supersede: bool = False,
) -> DataFrame:
    """Save and return the ``status`` table, and write a report file for each 'ok' outcome.

    Reports go to ``reports/<organism>/`` unless overridden by ``report_folders``. If the outcomes
    cover only a ``work_list``, all other structures keep their existing status. With ``supersede``,
    the stale report of an outcome that is not 'ok' is tombstoned so that readers skip it.
    """
    location = table_location(output_dir, STATUS_TABLE)
    if work_list is not None and Folder(location).exists():
        unchanged = outcomes.sparkSession.read.parquet(location).join(
            work_list, STRUCTURE_KEY, "anti"
        )
        outcomes = checkpoint(outcomes.unionByName(unchanged, allowMissingColumns=True))
    status_table = save_table(outcomes, output_dir, STATUS_TABLE)
    updated = (
        status_table
        if work_list is None
        else status_table.join(work_list, STRUCTURE_KEY, "left_semi")
    )
    folders = report_folders or filesystem.join(output_dir, REPORTS_FOLDER)
    files = report_files(updated.filter(hit_files.is_ok()))
    if supersede:
        stale = report_files(updated.filter(~hit_files.is_ok()))
        files = files.union(stale.withColumn("content", lit(None)))
    write_files(files, folders)
    return status_table


def annotate(
    structure_files: DataFrame,
    search_output: DataFrame,
    output_dir: str,
    report_folders: OrganismFolders | None = None,
    work_list: DataFrame | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Validate and parse the hit file of every structure, or of those in ``work_list``.

    With ``keep_empty``, a header-only hit file produces an all-zero report.
    """
    ids = structures.get_structure_ids(
        structures.on_work_list(structure_files, work_list)
    )
    results = hit_files.verdicts(
        hit_files.filter_by_work_list(search_output, work_list), keep_empty
    )
    return publish_outcomes(
        annotation.join_outcomes(ids, results), output_dir, report_folders, work_list
    )


def annotate_folder(
    spark: SparkSession,
    organism: str,
    input_dir: str,
    output_dir: str,
    work_list: DataFrame | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Annotate one organism, reading hit files from and writing reports to ``output_dir``."""
    structure_files = list_folders(
        spark, {organism: input_dir}, names.STRUCTURE_SUFFIX, manifest
    )
    Folder(output_dir).create()
    folders = {organism: output_dir}
    files_to_read = hit_files.filter_by_work_list(
        list_folders(spark, folders, names.HIT_FILE_SUFFIX), work_list
    )
    return annotate(
        structure_files,
        read_listed_files(files_to_read, folders),
        output_dir,
        folders,
        work_list,
    )


def parse(
    search_output: DataFrame,
    output_dir: str,
    report_folders: OrganismFolders | None = None,
    legacy_ids: bool = False,
) -> DataFrame:
    """Generate reports from all hit files, including those without a matching structure.

    Header-only files produce all-zero reports. Rejected files are listed in the ``status`` table
    with their error. ``legacy_ids`` names reports as legacy runs did; on a name collision, the
    latest file that parses successfully is used.
    """
    results = hit_files.accept_header_only(
        hit_files.summarize(hit_files.parse(search_output))
    )
    if legacy_ids:
        priority = struct(hit_files.is_ok(), "modified_at", "file_name")
        results = (
            results.groupBy("organism", names.legacy_id().alias("structure_id"))
            .agg(max_by(struct(*SUMMARY_COLUMNS), priority).alias("winner"))
            .select(*STRUCTURE_KEY, "winner.*")
        )
    return publish_outcomes(
        results.select(*STRUCTURE_KEY, *SUMMARY_COLUMNS), output_dir, report_folders
    )


def search_library(
    domains: DataFrame,
    library: DataFrame,
    output_dir: str,
    k: int = 1,
    min_score: float | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Save each domain's nearest library neighbours as ``hits``, and list ``unusable_vectors``.

    Both come from one pass over the domain vectors. If ``recall`` is set, the search is approximate
    and finds about that fraction of the exact hits. The search depth is calibrated on the first run
    against a library, and cached in ``depths/`` for later runs on similar domains.
    """
    index = library_search.build_library_index(library)
    probes = domains.select("domain_id", *STRUCTURE_KEY, "plddt", "embedding")
    depth = None
    if recall is not None:
        depth = _get_or_calibrate_depth(
            index, library, probes, output_dir, (recall, k, min_score)
        )
    results = checkpoint_to_parquet(
        library_search.search_all(probes, index, k, min_score, depth)
    )
    save_table(
        library_search.unusable_vectors(results, library),
        output_dir,
        "unusable_vectors",
    )
    return save_table(
        results.filter(isnotnull("score")), output_dir, "hits", by_organism=True
    )


def _get_or_calibrate_depth(
    index: VectorIndex,
    library: DataFrame,
    probes: DataFrame,
    output_dir: str,
    search_params: tuple,
) -> int:
    fingerprint = library.select(bit_xor(xxhash64("target_id", "embedding"))).first()[0]
    depth_cache = Folder(filesystem.join(output_dir, DEPTHS_FOLDER))
    cache_key = "_".join(map(str, (*search_params, fingerprint)))
    if cached_depth := depth_cache.read_text(cache_key):
        return int(cached_depth)
    depth, is_reusable = index.calibrate(
        filter_valid_embeddings(probes), *search_params
    )
    if is_reusable:
        depth_cache.write(cache_key, str(depth).encode())
    return depth


def annotate_by_embedding(
    domains: DataFrame,
    library: DataFrame,
    output_dir: str,
    k: int = 1,
    min_score: float | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Run a vector search, write a report per structure with hits, and return the collated rows."""
    hits = search_library(domains, library, output_dir, k, min_score, recall)
    hits = hits.withColumn("hit_pos", struct("domain_id", "rank"))
    reports = checkpoint(annotation.nest_reports(annotation.collate_hits(hits)))
    write_reports(reports, filesystem.join(output_dir, REPORTS_FOLDER))
    return annotation.explode_reports(reports)
