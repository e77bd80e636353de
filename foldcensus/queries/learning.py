"""Queries that fit ML models and return predictions, clusters and projections."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.checkpoints import work_folder
from foldcensus.plans import models
from foldcensus.queries import sql_terms as sql
from foldcensus.sources.tables import read_repartitioned, read_table, read_tables


def learn_fold_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the CATH class and architecture of every query domain, including unmatched ones."""
    return models.train_fold_classifier(
        read_table(spark, data_dir, "library_domains"),
        read_repartitioned(spark, data_dir, "query_domains"),
        work_folder(spark, "fold-class"),
    )


def learn_alignment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scored hit's alignment quality, with its structure held out of training."""
    hits = read_table(spark, data_dir, "stored_hits")
    return models.train_alignment_model(hits, work_folder(spark, "alignment-score"))


SCORED_HITS_SQL = """
SELECT DISTINCT organism, structure_id, hit_pos, if(isfinite(tm_score), tm_score, NULL) AS tm_score
FROM stored_hits WHERE isfinite(score)
"""


def learn_search_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each structure file's search time, with its attempts held out of training."""
    tables = read_tables(spark, data_dir, "structure_files", "search_attempts")
    return models.train_search_time_model(*tables, work_folder(spark, "search-time"))


TIMED_FILES_SQL = f"""
WITH {sql.STRUCTURES_CTE}, {sql.ATTEMPTS_CTE}
SELECT organism, file_name,
       len(list_filter({sql.lines("content")}, lambda line: line LIKE 'ATOM%')) AS n_atoms,
       avg(duration) FILTER (NOT failed) AS observed_seconds
FROM pdb_files LEFT JOIN attempts USING (organism, structure_id) GROUP BY ALL
"""


def cluster_domain_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each query domain to one of 50 k-means clusters based on its embedding."""
    domains = read_table(spark, data_dir, "query_domains")
    return models.cluster_domains(domains, 50, work_folder(spark, "clusters"))


def domain_vector_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each query domain's embedding onto the first two principal components."""
    domains = read_table(spark, data_dir, "query_domains")
    return models.map_domains(domains, work_folder(spark, "map"))
