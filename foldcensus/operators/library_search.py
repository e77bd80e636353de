"""Vector search of query domains against the labelled library, and library consistency checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from foldcensus.functions.values import label, finite_or_null
from foldcensus.operators.families import classified
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.skew import join_aggregates
from foldcensus.vectors.blocks import SCORE_DECIMALS
from foldcensus.vectors.embeddings import (
    is_valid_embedding,
    unit_vector,
    filter_valid_embeddings,
)
from foldcensus.vectors.index import VectorIndex


def build_library_index(library: DataFrame) -> VectorIndex:
    """Index the library domains that have valid embeddings, tagged with their labels."""
    return VectorIndex(
        filter_valid_embeddings(library).withColumnRenamed("cath_id", "tag")
    )


def search_all(
    domains: DataFrame,
    index: VectorIndex,
    k: int = 1,
    min_score: float | None = None,
    depth: int | None = None,
) -> DataFrame:
    """Search like :func:`find_nearest_domains`, adding a null-score row per invalid embedding."""
    queries = domains.withColumn(
        "embedding", when(is_valid_embedding(), col("embedding"))
    )
    return index.nearest(queries, k, min_score, depth=depth).withColumnRenamed(
        "tag", "cath_id"
    )


def unusable_vectors(search_results: DataFrame, library: DataFrame) -> DataFrame:
    """Return the ``side`` and ``id`` of each invalid vector skipped by :func:`search_all`."""
    queries = search_results.filter(isnull("score")).select(lit("query"), "domain_id")
    targets = library.filter(~is_valid_embedding()).select(lit("library"), "target_id")
    return queries.union(targets).toDF("side", "id")


def find_nearest_domains(
    domains: DataFrame,
    library: DataFrame,
    k: int = 1,
    min_score: float | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Find the ``k`` nearest library domains per valid query, with rank, ``cath_id`` and score."""
    index = build_library_index(library)
    queries = filter_valid_embeddings(domains)
    depth = (
        None if recall is None else index.calibrate(queries, recall, k, min_score).depth
    )
    return index.nearest(queries, k, min_score, depth=depth).withColumnRenamed(
        "tag", "cath_id"
    )


def match_domains(
    domains: DataFrame, index: VectorIndex, min_score: float
) -> DataFrame:
    """Classify each domain as 'matched' (with its best match), 'unmatched' or 'unusable'."""
    best_matches = index.best(
        filter_valid_embeddings(domains).select("domain_id", "embedding"), min_score
    )
    is_match = col("score").isNotNull()
    search_results = best_matches.select(
        "domain_id",
        when(is_match, "matched").otherwise("unmatched").alias("status"),
        "target_id",
        when(is_match, label("tag")).alias("cath_id"),
        "score",
    )
    invalid = domains.filter(~is_valid_embedding()).select(
        "domain_id", lit("unusable").alias("status")
    )
    return search_results.unionByName(invalid, allowMissingColumns=True)


def candidate_families(
    domains: DataFrame, library: DataFrame, min_score: float
) -> DataFrame:
    """Return, for each domain, every family with a match scoring at least ``min_score``."""
    queries = filter_valid_embeddings(domains).select("domain_id", "embedding")
    return (
        build_library_index(classified(library))
        .best_per_tag(queries, min_score)
        .select(
            "domain_id",
            col("tag").alias("cath_id"),
            "n_targets",
            col("score").alias("best_score"),
            "target_id",
            count("*").over(Window.partitionBy("domain_id")).alias("n_candidates"),
        )
    )


def novel_domains(
    domains: DataFrame, library: DataFrame, min_plddt: float, min_score: float
) -> DataFrame:
    """Find confidently predicted domains with no library match scoring at least ``min_score``."""
    high_confidence = domains.filter(finite_or_null("plddt") >= min_plddt)
    high_confidence = high_confidence.select(
        "domain_id", *STRUCTURE_KEY, "plddt", "embedding"
    )
    best_matches = (
        build_library_index(library)
        .best(filter_valid_embeddings(high_confidence))
        .drop("tag")
    )
    is_novel = col("score").isNull() | (col("score") < min_score)
    return best_matches.filter(is_novel).withColumnRenamed("score", "best_score")


def compute_label_agreement(
    domains: DataFrame, library: DataFrame, hits: DataFrame
) -> DataFrame:
    """Compare each structure's vector search families with its stored ones, aggregated by organism."""
    queries = domains.select("domain_id", *STRUCTURE_KEY, "embedding")
    predicted = find_nearest_domains(queries, classified(library)).select(
        *STRUCTURE_KEY, "cath_id", lit(True)
    )
    stored = classified(hits).select(
        *STRUCTURE_KEY, "cath_id", lit(False).alias("is_new")
    )
    intersection_size = col("n_common")
    union_size = col("n_either")
    return (
        stored.union(predicted)
        .groupBy(*STRUCTURE_KEY, "cath_id")
        .agg(
            bool_or("is_new").alias("in_new"),
            bool_or(~col("is_new")).alias("in_stored"),
        )
        .groupBy(*STRUCTURE_KEY)
        .agg(
            (bool_or("in_new") & bool_or("in_stored")).alias("is_comparable"),
            count_if(col("in_new") & col("in_stored")).alias("n_common"),
            count("*").alias("n_either"),
        )
        .filter("is_comparable")
        .groupBy("organism")
        .agg(
            count("*").alias("n_structures"),
            count_if(intersection_size == union_size).alias("n_equal"),
            count_if(intersection_size == 0).alias("n_disjoint"),
            avg(intersection_size / union_size).alias("mean_jaccard"),
        )
    )


def _find_library_neighbours(
    members: DataFrame, k: int, min_score: float | None = None
) -> DataFrame:
    """Find each member's ``k`` nearest other members, with their family as ``neighbour_cath_id``."""
    index = VectorIndex(members.withColumn("tag", col("target_id")))
    queries = members.withColumnRenamed("target_id", "domain_id")
    labels = members.select("target_id", col("cath_id").alias("neighbour_cath_id"))
    return index.nearest(queries, k, min_score, avoid="domain_id").join(
        labels, "target_id"
    )


def find_suspect_labels(library: DataFrame, k: int, min_score: float) -> DataFrame:
    """Find library domains where a majority of ``k`` nearest neighbours agree on another family."""
    return (
        _find_library_neighbours(
            classified(filter_valid_embeddings(library)), k, min_score
        )
        .filter(col("neighbour_cath_id") != col("cath_id"))
        .groupBy("domain_id", "cath_id", "neighbour_cath_id")
        .count()
        .filter(2 * col("count") > k)
        .toDF("target_id", "cath_id", "suggested_cath_id", "n_votes")
    )


def compute_cutoff_curve(library: DataFrame, percents: range) -> DataFrame:
    """Compute leave-one-out coverage and precision of the best match at each score cutoff."""
    members = classified(filter_valid_embeddings(library))
    best_matches = _find_library_neighbours(members, k=1)
    is_correct = col("neighbour_cath_id") == col("cath_id")
    cutoffs = lit(list(percents))
    cutoffs_met = F.filter(cutoffs, lambda percent: col("score") >= percent / 100)
    counts = (
        best_matches.select(
            explode(cutoffs_met).alias("cutoff_percent"), is_correct.alias("is_correct")
        )
        .groupBy("cutoff_percent")
        .agg(count("*").alias("n_assigned"), count_if("is_correct").alias("n_correct"))
    )
    return (
        members.agg(count("*").alias("n_members"))
        .withColumn("cutoff_percent", explode(cutoffs))
        .join(counts, "cutoff_percent", "left")
        .fillna(0)
        .select(
            *counts.columns,
            try_divide("n_assigned", "n_members").alias("coverage"),
            try_divide("n_correct", "n_assigned").alias("precision"),
        )
    )


def sum_family_vectors(library: DataFrame) -> DataFrame:
    """Return each family's ``n_members`` and the element-wise sum of its unit vectors as ``total``."""
    sum_vector = sort_array(collect_list(struct("axis", "value")))["value"]
    return (
        classified(filter_valid_embeddings(library))
        .select("cath_id", posexplode(unit_vector()).alias("axis", "value"))
        .groupBy("cath_id", "axis")
        .agg(count("*").alias("n_members"), F.sum("value").alias("value"))
        .groupBy("cath_id")
        .agg(F.max("n_members").alias("n_members"), sum_vector.alias("total"))
    )


def representatives(library: DataFrame) -> DataFrame:
    """Return each family's medoid: the member with the highest mean cosine similarity to the rest.

    The sum of a unit vector's cosine similarities to all members equals its dot product with the
    sum of their unit vectors, so no pairwise comparison is needed.
    """
    products = zip_with(unit_vector(), "total", lambda x, y: x * y)
    similarity_sum = aggregate(products, lit(-1.0), lambda acc, x: acc + x)
    centrality = F.round(
        try_divide(similarity_sum, col("n_members") - 1), SCORE_DECIMALS
    )
    medoid = min_by(
        struct("target_id", "centrality", "embedding"),
        struct(-col("centrality"), "target_id"),
    )
    return (
        join_aggregates(
            filter_valid_embeddings(library), sum_family_vectors(library), "cath_id"
        )
        .withColumn("centrality", centrality)
        .groupBy("cath_id", "n_members")
        .agg(medoid.alias("chosen"))
        .select("cath_id", "n_members", "chosen.*")
    )
