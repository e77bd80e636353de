"""Queries on protein domain architectures and family co-occurrence."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from foldcensus.operators import combinations, domains
from foldcensus.queries import sql_terms as sql
from foldcensus.sources.tables import read_table

# Require two shared proteins to link families, since a single one may be a search artifact.
MIN_LINK_STRUCTURES = 2

_DOMAIN_FAMILIES_CTE = f"""{sql.CLASSIFIED_CTE},
domain_families AS (
    SELECT DISTINCT ON (organism, structure_id, domain_no)
        organism, structure_id, domain_no, cath_id
    FROM classified WHERE domain_no IS NOT NULL AND isfinite(score) ORDER BY score DESC, hit_pos
)"""

_PAIRS_CTE = f"""{sql.STRUCTURE_FAMILIES_CTE},
pairs AS (
    SELECT organism, structure_id, a.cath_id AS cath_a, b.cath_id AS cath_b
    FROM held a JOIN held b USING (organism, structure_id) WHERE a.cath_id < b.cath_id
)"""


def best_hit_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's best hit and its best hit with a different label."""
    return domains.get_best_hits(read_table(spark, data_dir, "stored_hits"))


BEST_HIT_PER_DOMAIN_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER ranking AS rank, first(cath_id) OVER ranking AS best_label
    FROM (SELECT DISTINCT * REPLACE (coalesce(cath_id, 'None') AS cath_id) FROM stored_hits
          WHERE domain_no IS NOT NULL AND isfinite(score))
    WINDOW ranking AS (PARTITION BY organism, structure_id, domain_no ORDER BY score DESC, hit_pos)
)
SELECT organism, structure_id, domain_no, arg_min(hit_pos, rank) AS hit_pos, best_label AS cath_id,
       arg_min_null(target_id, rank) AS target_id, max(score) AS score, count(*) AS n_hits,
       arg_min(cath_id, rank) FILTER (cath_id <> best_label) AS rival_cath_id,
       max(score) FILTER (cath_id <> best_label) AS rival_score
FROM ranked GROUP BY ALL
"""


def family_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find family pairs that match the same domains and that the search may confuse."""
    return domains.find_confused_families(read_table(spark, data_dir, "stored_hits"))


FAMILY_CONFUSION_SQL = f"""
WITH {sql.CLASSIFIED_CTE},
contests AS (
    SELECT list(cath_id ORDER BY score DESC, hit_pos) AS labels,
           list(score ORDER BY score DESC) AS scores, labels[1] AS winner,
           list_filter(labels, lambda other: other <> winner)[1] AS rival
    FROM classified WHERE domain_no IS NOT NULL AND isfinite(score)
    GROUP BY organism, structure_id, domain_no
), pairs AS (
    SELECT least(winner, rival) AS cath_a, greatest(winner, rival) AS cath_b, count(*) AS n_domains,
           count(*) FILTER (winner < rival) AS n_won_by_a,
           avg(scores[1] - scores[list_position(labels, rival)]) AS mean_margin
    FROM contests WHERE rival IS NOT NULL GROUP BY ALL
)
SELECT *, list_filter([1, 2, 3, 4],
                      lambda n: split_part(cath_a, '.', n) <> split_part(cath_b, '.', n))[1] - 1
    AS shared_levels
FROM pairs
"""


def residue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's residue coverage by classified hits and the longest gap between them."""
    return domains.residue_coverage(read_table(spark, data_dir, "stored_hits"))


RESIDUE_COVERAGE_SQL = f"""
WITH {sql.CLASSIFIED_CTE},
residues AS (
    SELECT DISTINCT organism, structure_id, unnest(generate_series(res_start, res_end)) AS residue
    FROM classified WHERE res_start <= res_end
)
SELECT organism, structure_id, count(*) AS n_covered, 1 + count(*) FILTER (gap > 0) AS n_segments,
       coalesce(max(gap), 0) AS longest_gap
FROM (SELECT *, residue - 1 - lag(residue) OVER chain AS gap
      FROM residues WINDOW chain AS (PARTITION BY organism, structure_id ORDER BY residue))
GROUP BY ALL
"""


def domain_architectures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count structures and organisms per domain architecture (ordered sequence of families)."""
    return domains.summarize_architectures(read_table(spark, data_dir, "stored_hits"))


DOMAIN_ARCHITECTURES_SQL = f"""
WITH {_DOMAIN_FAMILIES_CTE}
SELECT architecture, n_domains, count(*) AS n_structures, count(DISTINCT organism) AS n_organisms
FROM (SELECT organism, structure_id, string_agg(cath_id, '>' ORDER BY domain_no) AS architecture,
             count(*) AS n_domains
      FROM domain_families GROUP BY ALL)
GROUP BY ALL
"""


def tandem_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive domains from the same family."""
    return domains.tandem_repeats(read_table(spark, data_dir, "stored_hits"))


TANDEM_REPEATS_SQL = f"""
WITH {_DOMAIN_FAMILIES_CTE},
marked AS (
    SELECT *, lag(cath_id) OVER chain = cath_id
        AND lag(domain_no) OVER chain = domain_no::BIGINT - 1 AS continues
    FROM domain_families WINDOW chain AS (PARTITION BY organism, structure_id ORDER BY domain_no)
)
SELECT organism, structure_id, first_domain_no, count(*) AS n_domains, cath_id
FROM (SELECT *, max(if(continues, NULL, domain_no))
          OVER (PARTITION BY organism, structure_id ORDER BY domain_no) AS first_domain_no
      FROM marked)
GROUP BY ALL HAVING n_domains > 1
"""


def domain_order_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often families that are adjacent on a chain occur in each order."""
    return domains.count_neighbour_orders(read_table(spark, data_dir, "stored_hits"))


DOMAIN_ORDER_BIAS_SQL = f"""
WITH {_DOMAIN_FAMILIES_CTE}
SELECT least(cath_id, next_id) AS cath_a, greatest(cath_id, next_id) AS cath_b,
       count(*) FILTER (cath_id < next_id) AS n_a_first,
       count(*) FILTER (cath_id > next_id) AS n_b_first, count(DISTINCT organism) AS n_organisms
FROM (SELECT *, lead(cath_id) OVER chain AS next_id, lead(domain_no) OVER chain AS next_no
      FROM domain_families WINDOW chain AS (PARTITION BY organism, structure_id ORDER BY domain_no))
WHERE next_no = domain_no::BIGINT + 1 AND next_id <> cath_id GROUP BY ALL
"""


def family_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for family pairs found in the same protein."""
    return combinations.compute_cooccurrence(read_table(spark, data_dir, "stored_hits"))


FAMILY_COOCCURRENCE_SQL = f"""
WITH {_PAIRS_CTE}, sizes AS (SELECT cath_id, count(*) AS n FROM held GROUP BY ALL)
SELECT cath_a, cath_b, count(*) AS n_structures, count(DISTINCT organism) AS n_organisms,
       count(*) * (SELECT count(DISTINCT (organism, structure_id)) FROM held) / (a.n * b.n) AS lift
FROM pairs JOIN sizes a ON a.cath_id = cath_a JOIN sizes b ON b.cath_id = cath_b
GROUP BY cath_a, cath_b, a.n, b.n
"""


def domain_fusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find family pairs that are fused in one protein in some organisms but separate in others."""
    return combinations.find_fusions(read_table(spark, data_dir, "stored_hits"))


DOMAIN_FUSIONS_SQL = f"""
WITH {_PAIRS_CTE},
owners AS (SELECT cath_id, list(DISTINCT organism) AS names FROM held GROUP BY ALL),
fused AS (
    SELECT cath_a, cath_b, count(*) AS n_fused,
           first(organism ORDER BY n DESC, organism) AS top_organism
    FROM (SELECT cath_a, cath_b, organism, count(*) AS n FROM pairs GROUP BY ALL) GROUP BY ALL
)
SELECT cath_a, cath_b, n_fused, len(list_intersect(a.names, b.names)) - n_fused AS n_apart,
       top_organism
FROM fused JOIN owners a ON a.cath_id = cath_a JOIN owners b ON b.cath_id = cath_b WHERE n_apart > 0
"""


def frequent_family_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find family sets that co-occur in at least five proteins with a minimum support of 1/500."""
    hits = read_table(spark, data_dir, "stored_hits")
    return combinations.find_frequent_sets(
        hits, min_structures=5, min_support=Fraction(1, 500)
    )


FREQUENT_FAMILY_SETS_SQL = f"""
WITH RECURSIVE {sql.STRUCTURE_FAMILIES_CTE},
population AS (SELECT count(DISTINCT (organism, structure_id)) AS size FROM held),
contained AS (
    SELECT organism, structure_id, [cath_id] AS codes FROM held
    UNION ALL
    SELECT organism, structure_id, list_append(codes, cath_id)
    FROM contained JOIN held USING (organism, structure_id) WHERE cath_id > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, cath_id) >= greatest(5, (FROM population) / 500)
)
SELECT array_to_string(codes, ';') AS families, len(codes) AS n_families, count(*) AS n_structures,
       count(*) / (FROM population) AS support
FROM contained WHERE len(codes) > 1 GROUP BY codes
"""


def family_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the family co-occurrence network."""
    hits = read_table(spark, data_dir, "stored_hits")
    return combinations.find_network_components(hits, MIN_LINK_STRUCTURES)


FAMILY_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE {_PAIRS_CTE},
arcs AS MATERIALIZED (
    SELECT unnest([cath_a, cath_b]) AS cath_id, unnest([cath_b, cath_a]) AS neighbour
    FROM pairs GROUP BY cath_a, cath_b HAVING count(*) >= {MIN_LINK_STRUCTURES}
), reach AS (
    SELECT cath_id AS origin, cath_id FROM held
    UNION SELECT origin, neighbour FROM reach JOIN arcs USING (cath_id)
)
SELECT cath_id, min(origin) AS component, count(*) AS component_size,
       (SELECT count(*) FROM arcs WHERE arcs.cath_id = reach.cath_id) AS degree
FROM reach GROUP BY cath_id
"""


def family_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the co-occurrence network; widely connected families rank highest."""
    hits = read_table(spark, data_dir, "stored_hits")
    return combinations.centrality(hits, MIN_LINK_STRUCTURES, damping=0.85)


def family_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect network modules: communities of families that mostly co-occur with each other."""
    return combinations.detect_modules(
        read_table(spark, data_dir, "stored_hits"), MIN_LINK_STRUCTURES
    )
