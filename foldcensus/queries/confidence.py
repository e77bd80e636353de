"""Queries on the distribution of prediction confidence (pLDDT) in stored hits."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.operators import confidence
from foldcensus.queries import sql_terms as sql
from foldcensus.sources.tables import read_table, read_tables


def family_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pLDDT mean, standard deviation, median and share of confident hits per family."""
    return confidence.family_confidence(read_table(spark, data_dir, "stored_hits"))


FAMILY_CONFIDENCE_SQL = f"""
WITH {sql.CLASSIFIED_CTE}
SELECT cath_id, count(*) AS n_hits, avg(plddt) AS mean_plddt,
       coalesce(stddev_samp(plddt), 0) AS plddt_std, median(plddt) AS median_plddt,
       avg((plddt >= 70)::INT) AS confident_share
FROM classified WHERE isfinite(plddt) GROUP BY ALL
"""


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listed organism's structures in the four standard pLDDT bands."""
    return confidence.confidence_bands(
        *read_tables(spark, data_dir, "stored_hits", "organisms")
    )


CONFIDENCE_BANDS_SQL = f"""
WITH {sql.STRUCTURE_MEANS_CTE},
banded AS (
    SELECT *, round(mean_plddt, 6) AS mean,
           CASE WHEN mean < 50 THEN 'very_low' WHEN mean < 70 THEN 'low'
                WHEN mean < 90 THEN 'confident' ELSE 'very_high' END AS band
    FROM structure_means
)
SELECT organism, band, count(mean) AS n_structures,
       count(mean) / nullif(sum(count(mean)) OVER (PARTITION BY organism), 0) AS share
FROM (SELECT organism, unnest(['very_low', 'low', 'confident', 'very_high']) AS band FROM organisms)
LEFT JOIN banded USING (organism, band) GROUP BY organism, band
"""


def structure_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pLDDT per structure and flag z-scores below -2 within each organism."""
    return confidence.compute_structure_z_scores(
        read_table(spark, data_dir, "stored_hits"), low_below=-2
    )


STRUCTURE_CONFIDENCE_SQL = f"""
WITH {sql.STRUCTURE_MEANS_CTE}
SELECT *, (z_score < -2) IS TRUE AS is_low
FROM (SELECT *, avg(mean_plddt) OVER peers AS organism_mean,
             CASE WHEN count(DISTINCT round(mean_plddt, 10)) OVER peers > 1
                  THEN (mean_plddt - organism_mean) / stddev_samp(mean_plddt) OVER peers
             END AS z_score
      FROM structure_means WINDOW peers AS (PARTITION BY organism))
"""


def approx_plddt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of hit pLDDT per organism."""
    hits = read_table(spark, data_dir, "stored_hits")
    return confidence.compute_plddt_quantiles(hits, percents=(5, 25, 50, 75, 95))


def bootstrap_plddt_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a reproducible 95% bootstrap confidence interval for mean pLDDT per organism."""
    return confidence.compute_bootstrap_interval(
        read_table(spark, data_dir, "stored_hits")
    )
