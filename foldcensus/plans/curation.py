"""Input curation jobs: deduplicate structures, repair truncated ids and extract domain models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from foldcensus import filesystem
from foldcensus.checkpoints import checkpoint_to_parquet
from foldcensus.operators import atoms, hit_files, report_repair, structures
from foldcensus.operators.atoms import SOURCE_FILE_KEY
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.sinks.named_files import write_files
from foldcensus.sinks.tables import save_table

REPAIRED_FOLDER = "repaired"


def find_duplicates(sources: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Save and return the ``duplicates`` among named sets of structure files.

    The ``to_search`` work list contains each duplicate group's canonical file and all unique files.
    """
    files = checkpoint_to_parquet(atoms.compute_fingerprints(sources))
    duplicates = save_table(atoms.duplicates(files), output_dir, "duplicates")
    canonical_key = struct(
        *(col(f"lead_{name}").alias(name) for name in SOURCE_FILE_KEY)
    )
    to_search = files.join(
        duplicates.filter(struct(*SOURCE_FILE_KEY) != canonical_key),
        SOURCE_FILE_KEY,
        "anti",
    )
    save_table(
        to_search.select(*SOURCE_FILE_KEY, "structure_id"), output_dir, "to_search"
    )
    return duplicates


def repair_reports(
    report_files: DataFrame,
    structure_files: DataFrame,
    search_output: DataFrame,
    hits: DataFrame | None,
    output_dir: str,
) -> DataFrame:
    """Write valid reports under their full ids to ``repaired/<organism>/``; return ``actions``.

    Rejected reports are saved with their content to the ``quarantine`` table. The source files are
    not modified. Only file names and ids are read from the other inputs.
    """
    repaired_dir = filesystem.join(output_dir, REPAIRED_FOLDER)
    if filesystem.Folder(repaired_dir).exists():
        raise FileExistsError(
            f"{repaired_dir} exists, and its reports would mix with the new ones."
        )
    known_ids = structures.filter_structure_files(structure_files).select(STRUCTURE_KEY)
    known_ids = known_ids.union(
        hit_files.filter_hit_files(search_output).select(STRUCTURE_KEY)
    )
    known_ids = (
        known_ids if hits is None else known_ids.union(hits.select(STRUCTURE_KEY))
    )
    actions = save_table(
        report_repair.actions(report_files, known_ids), output_dir, "actions"
    )
    files_with_actions = checkpoint_to_parquet(
        report_files.join(actions, ["organism", "file_name"])
    )
    save_table(
        files_with_actions.filter(isnull("new_name")).drop("new_name"),
        output_dir,
        "quarantine",
    )
    write_files(report_repair.repaired(files_with_actions), repaired_dir)
    return actions


def extract_domains(
    structure_files: DataFrame, hits: DataFrame, output_dir: str
) -> DataFrame:
    """Save and return ``domain_models``; save domains with no atoms to ``empty_domains``."""
    models = checkpoint_to_parquet(atoms.domain_models(structure_files, hits))
    has_atoms = col("n_atoms") > 0
    empty_domains = models.filter(~has_atoms).drop("n_atoms", "mean_plddt", "content")
    save_table(empty_domains, output_dir, "empty_domains")
    return save_table(
        models.filter(has_atoms), output_dir, "domain_models", by_organism=True
    )
