"""Queries on the family composition of organisms, based on stored hits."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.checkpoints import work_folder
from foldcensus.operators import families
from foldcensus.operators.organism_similarity import compute_similarity_matrix
from foldcensus.queries import sql_terms as sql
from foldcensus.queries.summaries import STANDARD_ORGANISMS
from foldcensus.sinks.tables import save_table
from foldcensus.sources.tables import read_table, read_tables


def top_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organism's ten most frequent families and their share of its classified hits."""
    return families.top_families(read_table(spark, data_dir, "stored_hits"), limit=10)


TOP_FAMILIES_SQL = f"""
WITH {sql.CLASSIFIED_CTE}
SELECT organism, row_number() OVER ranking AS rank, cath_id, n_hits,
       n_hits / sum(n_hits) OVER (PARTITION BY organism) AS share,
       sum(n_hits) OVER ranking / sum(n_hits) OVER (PARTITION BY organism) AS cumulative_share
FROM (SELECT organism, cath_id, count(*) AS n_hits FROM classified GROUP BY ALL)
WINDOW ranking AS (PARTITION BY organism ORDER BY n_hits DESC, cath_id) QUALIFY rank <= 10
"""


def family_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, structures and families per organism at all four CATH hierarchy levels."""
    return families.roll_up_hierarchy(read_table(spark, data_dir, "stored_hits"))


FAMILY_HIERARCHY_ROLLUP_SQL = f"""
WITH {sql.CLASSIFIED_CTE}
SELECT organism, array_to_string(string_split(cath_id, '.')[:level], '.') AS node, level,
       count(*) AS n_hits, count(DISTINCT structure_id) AS n_structures,
       count(DISTINCT cath_id) AS n_families
FROM (SELECT *, unnest([1, 2, 3, 4]) AS level FROM classified) GROUP BY ALL
"""


def approx_family_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct structure count per CATH node from persisted, mergeable sketches."""
    sketches = families.build_structure_sketches(
        read_table(spark, data_dir, "stored_hits")
    )
    return families.estimate_structure_counts(
        save_table(sketches, work_folder(spark, "reach"), "sketches")
    )


def human_ecoli_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare family counts and relative frequencies between human and E. coli."""
    hits = read_table(spark, data_dir, "stored_hits")
    comparison = families.compare_organisms(hits, *STANDARD_ORGANISMS)
    return comparison.withColumnsRenamed(
        {
            f"{prefix}_{metric}": f"{organism}_{metric}"
            for prefix, organism in zip(("first", "second"), STANDARD_ORGANISMS)
            for metric in ("count", "share")
        }
    )


HUMAN_ECOLI_COMPARISON_SQL = f"""
WITH {sql.CLASSIFIED_CTE},
counts AS (
    SELECT cath_id, count(*) FILTER (organism = 'human') AS human_count,
           count(*) FILTER (organism = 'ecoli') AS ecoli_count,
           if(count(DISTINCT organism) = 2, 'both', min(organism)) AS found_in
    FROM classified WHERE organism IN ('human', 'ecoli') GROUP BY cath_id
)
SELECT *, human_count / nullif(sum(human_count) OVER (), 0) AS human_share,
       ecoli_count / nullif(sum(ecoli_count) OVER (), 0) AS ecoli_share,
       if(found_in = 'both', human_share / ecoli_share, NULL) AS share_ratio
FROM counts
"""


def family_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Fisher's exact test p-values and q-values for family enrichment per organism."""
    return families.compute_enrichment(read_table(spark, data_dir, "stored_hits"))


FAMILY_ENRICHMENT_SQL = f"""
WITH {sql.STRUCTURE_FAMILIES_CTE},
margins AS (
    SELECT *, (SELECT count(DISTINCT (organism, structure_id)) FROM held) AS everyone
    FROM (SELECT organism, cath_id, count(*) AS n_structures FROM held GROUP BY ALL)
    JOIN (SELECT organism, count(DISTINCT structure_id) AS drawn FROM held GROUP BY ALL)
        USING (organism)
    JOIN (SELECT cath_id, count(*) AS marked FROM held GROUP BY ALL) USING (cath_id)
), tails AS (
    SELECT organism, cath_id, n_structures, drawn * marked / everyone AS expected,
           least(1, sum(exp({sql.log_choose("marked", "found")}
                            + {sql.log_choose("everyone - marked", "drawn - found")}
                            - {sql.log_choose("everyone", "drawn")}))) AS tail
    FROM (SELECT *, unnest(range(n_structures, least(marked, drawn) + 1)) AS found FROM margins)
    GROUP BY ALL
), scaled AS (
    SELECT * EXCLUDE (tail), if(tail < 1e-300, 0, tail) AS p_value,
           p_value / cume_dist() OVER (ORDER BY tail) AS scaled
    FROM tails
)
SELECT * EXCLUDE (scaled), min(scaled) OVER (ORDER BY p_value DESC) AS q_value FROM scaled
"""


def organism_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Jaccard and cosine similarity between organisms' family profiles."""
    return compute_similarity_matrix(read_table(spark, data_dir, "stored_hits"))


ORGANISM_SIMILARITY_SQL = f"""
WITH {sql.CLASSIFIED_CTE},
profiles AS (SELECT organism, cath_id, count(*) AS n FROM classified GROUP BY ALL),
sizes AS (
    SELECT organism, count(*) AS n_codes, sqrt(sum(n * n)) AS norm FROM profiles GROUP BY ALL
),
common AS (
    SELECT a.organism AS name_a, b.organism AS name_b, count(*) AS n, sum(a.n * b.n) AS product
    FROM profiles a JOIN profiles b USING (cath_id) GROUP BY ALL
)
SELECT a.organism AS organism_a, b.organism AS organism_b, coalesce(n, 0) AS n_shared,
       n_shared / (a.n_codes + b.n_codes - n_shared) AS jaccard,
       coalesce(product, 0) / (a.norm * b.norm) AS cosine
FROM sizes a JOIN sizes b ON a.organism < b.organism
LEFT JOIN common ON name_a = a.organism AND name_b = b.organism
"""


def family_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each clade's families, flagging those that are core or exclusive to the clade."""
    return families.compute_conservation(
        *read_tables(spark, data_dir, "stored_hits", "organisms")
    )


FAMILY_CONSERVATION_SQL = f"""
WITH {sql.CLASSIFIED_CTE}, counted AS (FROM classified JOIN organisms USING (organism))
SELECT *, n_organisms = clade_size AS is_core,
       count(*) OVER (PARTITION BY cath_id) = 1 AS is_exclusive
FROM (SELECT clade, cath_id, count(DISTINCT organism) AS n_organisms FROM counted GROUP BY ALL)
JOIN (SELECT clade, count(DISTINCT organism) AS clade_size FROM counted GROUP BY ALL) USING (clade)
"""


def family_rarefaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected family counts when sampling each organism's structures in 10% steps.

    A flat rarefaction curve indicates saturation.
    """
    return families.compute_rarefaction(
        read_table(spark, data_dir, "stored_hits"), range(10, 101, 10)
    )


FAMILY_RAREFACTION_SQL = f"""
WITH {sql.STRUCTURE_FAMILIES_CTE},
draws AS (
    SELECT *, (size * "percent" + 99) // 100 AS n_drawn
    FROM (SELECT organism, count(DISTINCT structure_id) AS size,
                 unnest(range(10, 101, 10))::INT AS "percent"
          FROM stored_hits GROUP BY organism)
)
SELECT organism, "percent", n_drawn,
       sum(CASE WHEN marked IS NULL THEN 0 WHEN size - marked < n_drawn THEN 1
                ELSE 1 - exp({sql.log_choose("size - marked", "n_drawn")}
                             - {sql.log_choose("size", "n_drawn")}) END) AS expected_families
FROM draws
LEFT JOIN (SELECT organism, cath_id, count(*) AS marked FROM held GROUP BY ALL) USING (organism)
GROUP BY ALL
"""
