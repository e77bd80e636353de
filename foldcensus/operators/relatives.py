"""Similarity self-joins of query domains, where both sides of the search grow with the data.

Identical vectors always get identical scores, so they are deduplicated before searching. Dense
clusters (large groups of near-duplicate vectors) are handled first, without pairwise comparison.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    struct,
    when,
    xxhash64,
)

from foldcensus.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_to_parquet,
)
from foldcensus.graphs.components import connected_components
from foldcensus.operators.families import classified
from foldcensus.operators.library_search import build_library_index
from foldcensus.skew import join_aggregates
from foldcensus.tasks import task_count
from foldcensus.vectors.embeddings import filter_valid_embeddings
from foldcensus.vectors.index import DEFAULT_LIMITS, IndexLimits, VectorIndex
from foldcensus.vectors.sampling import find_dense_cluster_center, hash_sample


def _deduplicate_vectors(domains: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate vectors within ``keys``, returning the minimum ``domain_id`` and ``n_copies``."""
    return domains.groupBy("embedding", *keys).agg(
        F.min("domain_id").alias("domain_id"), F.count("*").alias("n_copies")
    )


def _find_duplicate_vectors(domains: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Map each ``domain_id`` dropped by :func:`_deduplicate_vectors` to the retained ``first_id``."""
    canonical = deduplicated.filter(col("n_copies") > 1).withColumnRenamed(
        "domain_id", "first_id"
    )
    duplicates = domains.join(canonical, "embedding").filter(
        col("domain_id") != col("first_id")
    )
    return duplicates.select("domain_id", "first_id")


def _build_target_index(
    domains: DataFrame, n_domains: int, limits: IndexLimits, tag: str = "domain_id"
) -> VectorIndex:
    columns = {"target_id": col("domain_id"), "tag": col(tag)}
    return VectorIndex(domains.withColumns(columns), limits, n_domains)


def _prepare_probes(domains: DataFrame) -> DataFrame:
    """Repartition probes across all cores, as a search costs far more than its input size suggests."""
    probes = domains.select("domain_id", "embedding")
    return probes.repartition(task_count(domains.sparkSession), "domain_id")


def _find_best_with_embedding(
    index: VectorIndex, probes: DataFrame, min_score: float, avoid: str | None = None
) -> DataFrame:
    """Run :meth:`VectorIndex.best`, keeping each probe's ``embedding`` for subsequent searches."""
    results = index.best(probes.withColumn("kept", col("embedding")), min_score, avoid)
    return results.withColumnRenamed("kept", "embedding")


def _is_matched() -> Column:
    return col("score").isNotNull()


def find_reciprocal_best_matches(
    domains: DataFrame,
    first_organism: str,
    second_organism: str,
    limits: IndexLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the pairs of domains from two organisms that are each other's nearest neighbour.

    The reverse search covers only the domains matched by the forward search.
    """
    domains = domains.filter(col("organism").isin(first_organism, second_organism))
    filters = [col("organism") == name for name in (first_organism, second_organism)]
    deduplicated = _deduplicate_vectors(filter_valid_embeddings(domains), "organism")
    deduplicated, n_first, n_second = checkpoint_with_metrics(
        deduplicated, *map(count_if, filters)
    )
    first_domains, second_domains = map(deduplicated.where, filters)
    pair_key = ["first_domain_id", "second_domain_id"]

    forward = _build_target_index(second_domains, n_second, limits).nearest(
        _prepare_probes(first_domains)
    )
    forward = checkpoint(
        forward.select("domain_id", "target_id", "score").toDF(*pair_key, "score")
    )
    matched = second_domains.join(
        forward, col("domain_id") == col("second_domain_id"), "left_semi"
    )
    reverse = _build_target_index(first_domains, n_first, limits).nearest(
        _prepare_probes(matched)
    )

    structures = domains.select("domain_id", "structure_id")
    return (
        forward.join(
            reverse.select("target_id", "domain_id").toDF(*pair_key),
            pair_key,
            "left_semi",
        )
        .join(
            structures.toDF("first_domain_id", "first_structure_id"), "first_domain_id"
        )
        .join(
            structures.toDF("second_domain_id", "second_structure_id"),
            "second_domain_id",
        )
        .select(*pair_key, "first_structure_id", "second_structure_id", "score")
    )


def find_cross_organism_matches(
    domains: DataFrame,
    min_score: float,
    recall: float,
    tolerance: float,
    limits: IndexLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each domain's nearest neighbour in another organism, if it reaches ``min_score``.

    The search is approximate: of the domains with such a neighbour, a fraction of about ``recall``
    get a match within ``tolerance`` of its score.
    """
    probes = filter_valid_embeddings(domains).select(
        "domain_id", "organism", "embedding"
    )
    # Two duplicates from different organisms suffice: at least one is outside any probe's organism.
    domain_ref = struct("domain_id", "organism")
    targets, n_targets = checkpoint_with_metrics(
        _deduplicate_vectors(probes, "organism")
        .groupBy(xxhash64("embedding"), "embedding")
        .agg(
            array_distinct(array(F.min(domain_ref), F.max(domain_ref))).alias("copies")
        )
        .select(inline("copies"), "embedding"),
        F.count("*"),
    )
    # No score exceeds 1, so a match within the tolerance of 1 needs no further search. Members of
    # a dense cluster find such a match in any sample, which avoids comparing them pairwise.
    sample = hash_sample(targets, n_targets, "domain_id", limits.probe_sample)
    index = _build_target_index(sample, sample.count(), limits, tag="organism")
    sample_results = checkpoint_to_parquet(
        _find_best_with_embedding(index, probes, 1 - tolerance, avoid="organism")
    )
    probes = sample_results.filter(~_is_matched()).select(probes.columns)
    index = _build_target_index(targets, n_targets, limits, tag="organism")
    search_params = {"min_score": min_score, "avoid": "organism"}
    depth = index.calibrate(probes, recall, **search_params).depth
    results = sample_results.filter(_is_matched()), index.nearest(
        probes, depth=depth, **search_params
    )
    matches = (df.select("domain_id", "target_id", "tag", "score") for df in results)
    output_columns = "domain_id", "match_domain_id", "match_organism", "score"
    return reduce(DataFrame.union, matches).toDF(*output_columns)


def cluster_novel_domains(
    domains: DataFrame,
    library: DataFrame,
    min_library_score: float,
    min_link_score: float,
    limits: IndexLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run single-linkage clustering on the domains that have no match in the library."""
    probes = filter_valid_embeddings(domains).select(
        "domain_id", "organism", "embedding"
    )
    results = _find_best_with_embedding(
        build_library_index(library), probes, min_library_score
    )
    unmatched = checkpoint(results.filter(~_is_matched()).select(probes.columns))
    edges = reduce(
        DataFrame.union, _iter_spanning_edges(unmatched, min_link_score, limits)
    )
    clusters = connected_components(edges.toDF("node", "neighbour"))
    members = (
        unmatched.drop("embedding")
        .join(clusters.toDF("domain_id", "cluster_id"), "domain_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "domain_id"))
    )
    sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        count_distinct("organism").alias("n_organisms"),
    )
    return join_aggregates(members, sizes, "cluster_id").select(
        "domain_id", *sizes.columns
    )


def _iter_spanning_edges(
    domains: DataFrame, min_score: float, limits: IndexLimits
) -> Iterator[DataFrame]:
    """Yield edge lists whose union has the same components as the ``min_score`` similarity graph."""
    remaining, n_remaining = checkpoint_with_metrics(
        _deduplicate_vectors(domains), F.count("*")
    )
    yield _find_duplicate_vectors(domains, remaining)
    while True:
        center_id = find_dense_cluster_center(
            remaining, n_remaining, min_score, limits.crowd, limits.probe_sample
        )
        if center_id is None:
            break
        # A dense cluster is connected through its center, so only its external edges need a search.
        center_index = _build_target_index(
            remaining.filter(col("domain_id") == center_id), 1, limits
        )
        results, n_members = checkpoint_with_metrics(
            _find_best_with_embedding(
                center_index, _prepare_probes(remaining), min_score
            ),
            count_if(_is_matched()),
        )
        members = results.filter(_is_matched())
        remaining = results.filter(~_is_matched())
        n_remaining -= n_members
        yield members.select("domain_id", "target_id")
        yield _build_target_index(members, n_members, limits).connections(
            _prepare_probes(remaining), min_score
        )
    yield _build_target_index(remaining, n_remaining, limits).connections(
        _prepare_probes(remaining), min_score
    )


def propagate_labels(
    domains: DataFrame,
    library: DataFrame,
    min_library_score: float,
    min_link_score: float,
    limits: IndexLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Assign family labels from the library, then propagate them to similar unlabelled domains.

    An unlabelled domain has already failed to match all earlier labels, so each round searches
    only the domains labelled in the previous round.
    """
    domains = filter_valid_embeddings(domains).select("domain_id", "embedding")
    deduplicated = checkpoint(_deduplicate_vectors(domains))
    index = build_library_index(classified(library))
    min_score = min_library_score
    unlabelled, labelled = deduplicated, []
    for round_no in count():
        results = _find_best_with_embedding(
            index, _prepare_probes(unlabelled), min_score
        )
        round_column = when(_is_matched(), round_no).cast("long").alias("round_no")
        results = results.select(*domains.columns, "tag", round_column, "score")
        results, n_labelled = checkpoint_with_metrics(results, count_if(_is_matched()))
        index.release()
        unlabelled = results.filter(~_is_matched())
        if not n_labelled:
            break
        labelled.append(results.filter(_is_matched()))
        index = _build_target_index(labelled[-1], n_labelled, limits, "tag")
        min_score = min_link_score

    labels = reduce(DataFrame.union, labelled, unlabelled).drop("embedding")
    duplicates = _find_duplicate_vectors(domains, deduplicated)
    duplicate_labels = duplicates.join(
        labels.withColumnRenamed("domain_id", "first_id"), "first_id"
    )
    return labels.union(duplicate_labels.select(labels.columns)).withColumnRenamed(
        "tag", "cath_id"
    )
