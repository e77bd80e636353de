"""Atom-level analysis of structure files: duplicate detection, domain extraction and confidence."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    min_by,
    sha2,
    size,
    stddev_samp,
    struct,
    transform,
    unhex,
    when,
)

from foldcensus.functions import atom_lines, text
from foldcensus.functions.arrays import array_mean, evaluate_once
from foldcensus.functions.values import is_finite
from foldcensus.operators import hit_files, structures
from foldcensus.operators.summaries import fill_missing_organisms, filter_by_organisms
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.skew import join_aggregates

SOURCE_FILE_KEY = ["source", "organism", "file_name"]


def _with_lines(files: DataFrame) -> DataFrame:
    return structures.filter_structure_files(files).withColumn(
        "lines", evaluate_once(text.lines("content"))
    )


def compute_fingerprints(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``n_atoms`` and a SHA-256 atom ``digest`` for each structure file in ``sources``.

    The digest ignores remarks, serial numbers and line endings. It is null for files that are
    truncated or have no atoms, so they never match another file.
    """
    source_dfs = (
        files.withColumn("source", lit(name)) for name, files in sources.items()
    )
    atoms = transform(atom_lines.atoms("lines"), atom_lines.description)
    files = _with_lines(reduce(DataFrame.unionByName, source_dfs)).withColumn(
        "atoms", atoms
    )
    is_comparable = atom_lines.is_complete("lines") & (size("atoms") > 0)
    return files.select(
        *SOURCE_FILE_KEY,
        "structure_id",
        "modified_at",
        size("atoms").cast("long").alias("n_atoms"),
        when(is_comparable, unhex(sha2(array_join("atoms", "\n"), 256))).alias(
            "digest"
        ),
    )


def duplicates(fingerprints: DataFrame) -> DataFrame:
    """Find files whose digest is shared by multiple structures, with each group's earliest file."""
    fingerprints = fingerprints.filter(col("digest").isNotNull())
    groups = (
        fingerprints.groupBy("digest", *STRUCTURE_KEY)
        .agg(
            count("*").alias("n"),
            F.min(struct("modified_at", *SOURCE_FILE_KEY)).alias("lead"),
        )
        .groupBy("digest")
        .agg(F.sum("n"), count("*"), F.min("lead"))
        .toDF("digest", "n_files", "n_structures", "lead")
    )
    return join_aggregates(
        fingerprints, groups.filter(col("n_structures") > 1), "digest"
    ).select(
        *SOURCE_FILE_KEY,
        "structure_id",
        "n_atoms",
        "n_files",
        "n_structures",
        *(col("lead")[name].alias(f"lead_{name}") for name in SOURCE_FILE_KEY),
    )


def domain_models(structure_files: DataFrame, hits: DataFrame) -> DataFrame:
    """Extract the atoms in the residue range of each domain's best hit as structure file text.

    Structures whose id is shared by several files are excluded. A domain may contain no atoms.
    """

    def parse_atom(line: Column) -> Column:
        return struct(
            line.alias("line"), atom_lines.residue_number(line).alias("residue")
        )

    def is_in_domain(atom: Column) -> Column:
        return atom["residue"].between(col("res_start"), col("res_end"))

    single_file_ids = structures.get_structure_ids(structure_files).filter(
        col("n_files") == 1
    )
    domains = _domain_ranges(hits).join(single_file_ids, STRUCTURE_KEY, "left_semi")
    atoms = transform(
        F.filter(atom_lines.atoms("lines"), atom_lines.has_all_fields), parse_atom
    )
    return (
        structures.filter_structure_files(structure_files)
        .join(domains, STRUCTURE_KEY)
        .withColumn("lines", text.lines("content"))
        .select(*STRUCTURE_KEY, "domains", evaluate_once(atoms).alias("atoms"))
        .select(*STRUCTURE_KEY, "atoms", inline("domains"))
        .withColumn("lines", evaluate_once(F.filter("atoms", is_in_domain)["line"]))
        .withColumn("plddts", array_compact(transform("lines", atom_lines.plddt)))
        .select(
            *STRUCTURE_KEY,
            "domain_no",
            "cath_id",
            "res_start",
            "res_end",
            size("lines").cast("long").alias("n_atoms"),
            array_mean("plddts").alias("mean_plddt"),
            concat_ws("\n", "lines", lit(atom_lines.END + "\n")).alias("content"),
        )
    )


def _domain_ranges(hits: DataFrame) -> DataFrame:
    has_range = isnotnull("domain_no") & (col("res_start") <= col("res_end"))
    domain = struct("domain_no", "cath_id", "res_start", "res_end")
    return (
        hits.filter(has_range & is_finite("score"))
        .groupBy(*STRUCTURE_KEY, "domain_no")
        .agg(min_by(domain, struct(-col("score"), "hit_pos")).alias("domain"))
        .groupBy(*STRUCTURE_KEY)
        .agg(collect_list("domain").alias("domains"))
    )


def compare_whole_model_confidence(
    structure_files: DataFrame, search_output: DataFrame, organisms: DataFrame
) -> DataFrame:
    """Compare each organism's mean hit pLDDT with that of annotated and unannotated whole models.

    A model is skipped if it is truncated, has no atoms, has an atom without a numeric pLDDT, or
    has a duplicate id.
    """
    plddts = transform(atom_lines.atoms("lines"), atom_lines.plddt)
    file_mean = when(atom_lines.is_complete("lines"), array_mean("plddts"))
    models = (
        _with_lines(filter_by_organisms(structure_files, organisms))
        .withColumn("plddts", plddts)
        .groupBy(*STRUCTURE_KEY)
        .agg(when(count("*") == 1, F.max(file_mean)).alias("model_mean"))
    )
    search_results = hit_files.verdicts(filter_by_organisms(search_output, organisms))
    model_mean = col("model_mean")
    is_annotated = isnotnull("mean_plddt")
    annotated = when(is_annotated, model_mean)
    unannotated = when(~is_annotated, model_mean)
    organism_stats = (
        models.join(search_results, STRUCTURE_KEY, "left")
        .groupBy("organism")
        .agg(
            count(annotated).alias("n_annotated"),
            count(unannotated).alias("n_unannotated"),
            count_if(model_mean.isNull()).alias("n_skipped"),
            avg(when(model_mean.isNotNull(), col("mean_plddt"))).alias("hit_plddt"),
            avg(annotated).alias("annotated_plddt"),
            avg(unannotated).alias("unannotated_plddt"),
            avg(model_mean).alias("model_plddt"),
            stddev_samp(model_mean).alias("model_std"),
        )
    )
    return fill_missing_organisms(organism_stats, organisms)
