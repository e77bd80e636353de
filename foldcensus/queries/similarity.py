"""Vector similarity searches: domain to library, domain to domain, and within the library."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.checkpoints import work_folder
from foldcensus.operators import library_search, relatives
from foldcensus.operators.confidence import CONFIDENT_PLDDT
from foldcensus.plans import annotate, models
from foldcensus.queries import sql_terms as sql
from foldcensus.queries.summaries import STANDARD_ORGANISMS
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.sources.tables import read_repartitioned, read_table

# Minimum cosine similarity for two domains to count as similar, members of the same family,
# close relatives, or the same fold.
RESEMBLANCE_SCORE = 0.6
FAMILY_SCORE = 0.7
RELATIVE_SCORE = 0.8
SAME_FOLD_SCORE = 0.9

APPROXIMATE_RECALL = 0.95


def _read_domains_and_library(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    domains = read_repartitioned(spark, data_dir, "query_domains")
    return domains, read_table(spark, data_dir, "library_domains")


def domain_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest library domains for each query domain."""
    domains, library = _read_domains_and_library(spark, data_dir)
    hits = annotate.search_library(
        domains, library, work_folder(spark, "vector-search"), k=5
    )
    return hits.select(
        "domain_id", "rank", *STRUCTURE_KEY, "target_id", "cath_id", "score"
    )


DOMAIN_SEARCH_SQL = f"""
WITH {sql.LIBRARY_SCORES_CTE}
SELECT domain_id, rank, organism, structure_id, target_id, cath_id, score
FROM ranked WHERE rank <= 5
"""


def approx_domain_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per domain by probing the closest library cells."""
    domains, library = _read_domains_and_library(spark, data_dir)
    query_vectors = domains.select("domain_id", "embedding")
    hits = library_search.find_nearest_domains(
        query_vectors, library, k=5, recall=APPROXIMATE_RECALL
    )
    return hits.select("domain_id", "rank", "target_id", "cath_id", "score")


def candidate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each query domain's candidate families with its best match in each."""
    return library_search.candidate_families(
        *_read_domains_and_library(spark, data_dir), FAMILY_SCORE
    )


CANDIDATE_FAMILIES_SQL = f"""
WITH {sql.LIBRARY_SCORES_CTE}
SELECT domain_id, cath_id, count(*) AS n_targets, max(score) AS best_score,
       first(target_id ORDER BY score DESC, target_id) AS target_id,
       count(*) OVER (PARTITION BY domain_id) AS n_candidates
FROM scores WHERE {sql.IS_FAMILY} AND score >= {FAMILY_SCORE} GROUP BY domain_id, cath_id
"""


def novel_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate new folds: high-confidence domains with no similar library domain."""
    domains, library = _read_domains_and_library(spark, data_dir)
    return library_search.novel_domains(
        domains, library, CONFIDENT_PLDDT, RESEMBLANCE_SCORE
    )


NOVEL_DOMAINS_SQL = f"""
WITH {sql.LIBRARY_SCORES_CTE}
SELECT domain_id, organism, structure_id, plddt, target_id, score AS best_score
FROM domains
LEFT JOIN (SELECT domain_id, target_id, score FROM ranked WHERE rank = 1) USING (domain_id)
WHERE isfinite(plddt) AND plddt >= {CONFIDENT_PLDDT} AND (score >= {RESEMBLANCE_SCORE}) IS NOT TRUE
"""


def search_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between vector search labels and stored labels for the same structures."""
    hits = read_table(spark, data_dir, "stored_hits")
    return library_search.compute_label_agreement(
        *_read_domains_and_library(spark, data_dir), hits
    )


SEARCH_AGREEMENT_SQL = f"""
WITH {sql.LIBRARY_SCORES_CTE}, {sql.CLASSIFIED_CTE},
best AS (
    FROM scores WHERE {sql.IS_FAMILY}
    QUALIFY row_number() OVER (PARTITION BY domain_id ORDER BY score DESC, target_id) = 1
), compared AS (
    SELECT organism, len(list_intersect(found, stored)) / list_unique(found || stored) AS jaccard
    FROM (SELECT organism, structure_id, list(DISTINCT cath_id) AS found FROM best GROUP BY ALL)
    JOIN (SELECT organism, structure_id, list(DISTINCT cath_id) AS stored
          FROM classified GROUP BY ALL) USING (organism, structure_id)
)
SELECT organism, count(*) AS n_structures, count(*) FILTER (jaccard = 1) AS n_equal,
       count(*) FILTER (jaccard = 0) AS n_disjoint, avg(jaccard) AS mean_jaccard
FROM compared GROUP BY ALL
"""


def reciprocal_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of human and E. coli domains that are each other's best match."""
    domains = read_table(spark, data_dir, "query_domains")
    return relatives.find_reciprocal_best_matches(domains, *STANDARD_ORGANISMS).toDF(
        "human_domain_id",
        "ecoli_domain_id",
        "human_structure_id",
        "ecoli_structure_id",
        "score",
    )


RECIPROCAL_BEST_MATCHES_SQL = f"""
WITH {sql.VECTORS_CTE}
FROM (SELECT h.domain_id AS human_domain_id, e.domain_id AS ecoli_domain_id,
             h.structure_id AS human_structure_id, e.structure_id AS ecoli_structure_id,
             {sql.score("h", "e")} AS score
      FROM domains h, domains e WHERE h.organism = 'human' AND e.organism = 'ecoli')
QUALIFY row_number() OVER (PARTITION BY human_domain_id ORDER BY score DESC, ecoli_domain_id) = 1
    AND row_number() OVER (PARTITION BY ecoli_domain_id ORDER BY score DESC, human_domain_id) = 1
"""


def approx_cross_organism_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a close match in another organism for each domain that has one.

    The search is approximate and may miss a few matches.
    """
    domains = read_repartitioned(spark, data_dir, "query_domains")
    return relatives.find_cross_organism_matches(
        domains, RELATIVE_SCORE, APPROXIMATE_RECALL, tolerance=0.01
    )


def novel_fold_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains with no library match into candidate new families."""
    domains, library = _read_domains_and_library(spark, data_dir)
    return relatives.cluster_novel_domains(
        domains, library, RESEMBLANCE_SCORE, SAME_FOLD_SCORE
    )


def transitive_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label domains from the library, falling back to label propagation through close matches."""
    domains, library = _read_domains_and_library(spark, data_dir)
    return relatives.propagate_labels(domains, library, FAMILY_SCORE, RELATIVE_SCORE)


_LIBRARY_NEIGHBOURS_CTE = f"""{sql.VECTORS_CTE},
neighbours AS (
    SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY score DESC, other_id) AS rank
    FROM (SELECT a.target_id, a.cath_id, b.target_id AS other_id, b.cath_id AS other_cath_id,
                 {sql.score("a", "b")} AS score
          FROM family_members a, family_members b WHERE a.target_id <> b.target_id)
)"""


def library_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find library domains where most of the five nearest neighbours agree on another family."""
    library = read_repartitioned(spark, data_dir, "library_domains")
    return library_search.find_suspect_labels(library, k=5, min_score=FAMILY_SCORE)


LIBRARY_LABEL_CHECK_SQL = f"""
WITH {_LIBRARY_NEIGHBOURS_CTE}
SELECT target_id, cath_id, other_cath_id AS suggested_cath_id,
       count(*) FILTER (score >= {FAMILY_SCORE} AND other_cath_id <> cath_id) AS n_votes
FROM neighbours WHERE rank <= 5 GROUP BY ALL HAVING n_votes >= 3
"""


def score_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and precision at each score cutoff, evaluated on the library itself."""
    library = read_repartitioned(spark, data_dir, "library_domains")
    return library_search.compute_cutoff_curve(library, percents=range(0, 100, 5))


SCORE_CUTOFF_CURVE_SQL = f"""
WITH {_LIBRARY_NEIGHBOURS_CTE}, best AS MATERIALIZED (FROM neighbours WHERE rank = 1)
SELECT cutoff_percent, count(score) AS n_assigned,
       count(*) FILTER (other_cath_id = cath_id) AS n_correct,
       n_assigned / nullif((SELECT count(*) FROM family_members), 0) AS coverage,
       n_correct / nullif(n_assigned, 0) AS "precision"
FROM (SELECT range::INT AS cutoff_percent FROM range(0, 100, 5))
LEFT JOIN best ON score >= cutoff_percent / 100 GROUP BY cutoff_percent
"""


def family_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each family's most central library domain and save the result as a reduced library."""
    library = read_table(spark, data_dir, "library_domains")
    return models.build_small_library(library, work_folder(spark, "representatives"))


FAMILY_REPRESENTATIVES_SQL = f"""
WITH {sql.VECTORS_CTE}
SELECT DISTINCT ON (cath_id) *
FROM (SELECT cath_id, count(*) AS n_members, a.target_id,
             round(avg(list_cosine_similarity(a.embedding, b.embedding))
                   FILTER (a.target_id <> b.target_id), 6) AS centrality
      FROM family_members a JOIN family_members b USING (cath_id) GROUP BY ALL)
ORDER BY centrality DESC, target_id
"""
