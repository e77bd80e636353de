"""Compare the similarity join with brute-force results in broadcast and sharded modes."""

from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from foldcensus.operators import library_search, relatives
from foldcensus.plans import annotate
from foldcensus.queries import similarity
from foldcensus.sources.tables import read_table, read_tables
from foldcensus.vectors.cells import Cells
from foldcensus.vectors.embeddings import normalize_rows, filter_valid_embeddings
from foldcensus.vectors.index import IndexLimits, VectorIndex
from tests.support import (
    pairwise_scores,
    read_folder_contents,
    run_sql,
    reference_connected_components,
    load_valid_vectors,
)

SMALL_LIMITS = IndexLimits(
    broadcast_targets=10, shard_targets=25, task_probes=100, cells=40, crowd=20
)


@pytest.fixture(params=[IndexLimits(), SMALL_LIMITS], ids=["broadcast", "sharded"])
def limits(request):
    return request.param


@pytest.fixture
def probes(spark, awkward_dir):
    return filter_valid_embeddings(
        read_table(spark, awkward_dir, "query_domains")
    ).select("domain_id", "embedding")


@pytest.fixture
def index(spark, awkward_dir, limits):
    library_df = filter_valid_embeddings(
        read_table(spark, awkward_dir, "library_domains")
    )
    return VectorIndex(library_df.withColumnRenamed("cath_id", "tag"), limits)


@pytest.fixture(scope="module")
def rankings(awkward_dir):
    """Map each domain ID to all (target_id, cath_id, score) tuples, by descending score."""
    domains, domain_vectors = load_valid_vectors(awkward_dir, "query_domains")
    library, library_vectors = load_valid_vectors(awkward_dir, "library_domains")
    return {
        domain["domain_id"]: [
            (library[idx]["target_id"], library[idx]["cath_id"], scores[idx])
            for idx in np.argsort(-scores, kind="stable")
        ]
        for domain, scores in zip(
            domains, pairwise_scores(domain_vectors, library_vectors)
        )
    }


@pytest.mark.parametrize(
    ("k", "min_score"), [(1, None), (5, None), (3, 0.8), (1000, None)]
)
def test_nearest_matches_brute_force(index, probes, rankings, k, min_score):
    excluded_tag = "1.1.8.10"
    result_df = index.nearest(
        probes.withColumn("own", lit(excluded_tag)), k, min_score, avoid="own"
    )
    assert sorted(
        result_df.select("domain_id", "rank", "target_id", "tag", "score").collect()
    ) == [
        (domain_id, rank, *match)
        for domain_id, ranking in rankings.items()
        for rank, match in enumerate(
            [match for match in ranking if match[1] != excluded_tag][:k], 1
        )
        if min_score is None or match[2] >= min_score
    ]


def test_search_all_keeps_rows_with_invalid_embeddings(
    spark, awkward_dir, index, rankings
):
    domains_df = read_table(spark, awkward_dir, "query_domains").select(
        "domain_id", "embedding"
    )
    result_df = library_search.search_all(domains_df, index).select(
        "domain_id", "rank", "score"
    )
    invalid_ids = {row.domain_id for row in domains_df.collect()} - set(rankings)
    assert invalid_ids and Counter(result_df.collect()) == Counter(
        [(domain_id, None, None) for domain_id in invalid_ids]
        + [(domain_id, 1, ranking[0][2]) for domain_id, ranking in rankings.items()]
    )


def test_search_library_reads_each_domain_once(spark, awkward_dir, tmp_path):
    domains_df, library_df = read_tables(
        spark, awkward_dir, "query_domains", "library_domains"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    annotate.search_library(
        domains_df.mapInArrow(count_rows, domains_df.schema), library_df, str(tmp_path)
    )
    assert rows_read.value == domains_df.count()


def test_best_per_tag_matches_brute_force(index, probes, rankings):
    matches = defaultdict(list)
    for domain_id, ranking in rankings.items():
        for target_id, tag, score in ranking:
            if score >= 0.7:
                matches[domain_id, tag].append((target_id, score))
    result_df = index.best_per_tag(probes, 0.7)
    rows = result_df.select(
        "domain_id", "tag", "target_id", "score", "n_targets"
    ).collect()
    assert Counter(rows) == {
        (*key, *group[0], len(group)): 1 for key, group in matches.items()
    }


def test_dense_cluster_is_connected_with_few_edges(spark):
    similar_vectors = np.ones((300, 64)) + np.random.default_rng(0).normal(
        0, 0.01, (300, 64)
    )
    schema = "domain_id BIGINT, embedding ARRAY<FLOAT>"
    domains_df = spark.createDataFrame(enumerate(similar_vectors.tolist()), schema)
    index = VectorIndex(
        domains_df.withColumns({"target_id": col("domain_id"), "tag": lit("")})
    )
    edges = index.connections(domains_df.coalesce(1), 0.9).collect()
    assert len(edges) < 2 * 300
    assert set(reference_connected_components(range(300), edges).values()) == {0}


def test_zone_pruning_skips_most_targets_without_false_negatives():
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(40, 64)).repeat(50, axis=0)
    vectors = normalize_rows(centers + rng.normal(0, 0.3, centers.shape))
    cells = Cells.fit(vectors, 160)
    candidate_mask = cells.can_reach(vectors, np.full(2000, 0.9), cells.zones(vectors))
    assert candidate_mask[pairwise_scores(vectors, vectors) >= 0.9].all()
    assert candidate_mask.mean() < 0.1


def test_reciprocal_best_matches_are_symmetric(spark, awkward_dir, limits):
    domains_df = read_table(spark, awkward_dir, "query_domains")
    swapped_df = relatives.find_reciprocal_best_matches(
        domains_df, "ecoli", "human", limits
    )
    expected = run_sql(awkward_dir, similarity.RECIPROCAL_BEST_MATCHES_SQL).to_pylist()
    pairs_df = swapped_df.select("second_domain_id", "first_domain_id", "score")
    assert sorted(pairs_df.collect()) == sorted(
        (row["human_domain_id"], row["ecoli_domain_id"], row["score"])
        for row in expected
    )


def brute_force_clusters(data_dir):
    domains, vectors = load_valid_vectors(data_dir, "query_domains")
    _, library_vectors = load_valid_vectors(data_dir, "library_domains")
    unmatched = np.flatnonzero(
        pairwise_scores(vectors, library_vectors).max(axis=1) < 0.6
    )
    edges = np.argwhere(pairwise_scores(vectors[unmatched], vectors[unmatched]) >= 0.9)
    clusters = defaultdict(list)
    for member_idx, root_idx in reference_connected_components(
        unmatched, unmatched[edges].tolist()
    ).items():
        clusters[domains[root_idx]["domain_id"]].append(domains[member_idx])
    return sorted(
        (
            member["domain_id"],
            cluster_id,
            len(members),
            len({domain["organism"] for domain in members}),
        )
        for cluster_id, members in clusters.items()
        for member in members
    )


def brute_force_labels(data_dir):
    domains, vectors = load_valid_vectors(data_dir, "query_domains")
    library, source_vectors = load_valid_vectors(
        data_dir, "library_domains", families_only=True
    )
    families, labels = [row["cath_id"] for row in library], {}
    for round_no in count():
        new_labels = {
            idx: (families[scores.argmax()], round_no, scores.max())
            for idx, scores in enumerate(pairwise_scores(vectors, source_vectors))
            if idx not in labels and scores.max() >= (0.8 if round_no else 0.7)
        }
        if not new_labels:
            domain_ids = (domain["domain_id"] for domain in domains)
            return [
                (domain_id, *labels.get(idx, [None] * 3))
                for idx, domain_id in enumerate(domain_ids)
            ]
        labels = dict(sorted((labels | new_labels).items()))
        families, source_vectors = [label[0] for label in labels.values()], vectors[
            list(labels)
        ]


def test_novel_domain_clusters_match_brute_force(
    spark, as_if_large, awkward_dir, limits
):
    tables = read_tables(spark, awkward_dir, "query_domains", "library_domains")
    clusters_df = relatives.cluster_novel_domains(*tables, 0.6, 0.9, limits)
    assert sorted(clusters_df.collect()) == brute_force_clusters(awkward_dir)


def test_labels_propagate_transitively(spark, awkward_dir, limits):
    tables = read_tables(spark, awkward_dir, "query_domains", "library_domains")
    labels = sorted(relatives.propagate_labels(*tables, 0.7, 0.8, limits).collect())
    assert labels == brute_force_labels(awkward_dir)
    assert max(label.round_no or 0 for label in labels) >= 3


def test_clusters_and_labels_match_brute_force_on_sample_data(spark, sample_dir):
    clusters_df = similarity.novel_fold_clusters(spark, sample_dir)
    labels_df = similarity.transitive_annotation(spark, sample_dir)
    assert sorted(clusters_df.collect()) == brute_force_clusters(sample_dir)
    assert sorted(labels_df.collect()) == brute_force_labels(sample_dir)


def test_approximate_search_reaches_90_percent_recall(spark, data_dir):
    domains, vectors = load_valid_vectors(data_dir, "query_domains")
    library, library_vectors = load_valid_vectors(data_dir, "library_domains")
    idx_by_target_id = {target["target_id"]: idx for idx, target in enumerate(library)}
    matches_by_domain = defaultdict(list)
    for match in sorted(similarity.approx_domain_search(spark, data_dir).collect()):
        matches_by_domain[match.domain_id].append(match)
    assert list(matches_by_domain) == [domain["domain_id"] for domain in domains]

    n_recalled = 0
    for matches, scores in zip(
        matches_by_domain.values(), pairwise_scores(vectors, library_vectors)
    ):
        assert [match.rank for match in matches] == [1, 2, 3, 4, 5][: len(matches)]
        sort_keys = [(-match.score, match.target_id) for match in matches]
        assert sort_keys == sorted(set(sort_keys))
        for match in matches:
            idx = idx_by_target_id[match.target_id]
            assert (match.score, match.cath_id) == (
                scores[idx],
                library[idx]["cath_id"],
            )
        n_recalled += sum(
            match.score >= np.partition(scores, -5)[-5] for match in matches
        )
    assert n_recalled >= 0.9 * 5 * len(domains)


def check_cross_organism_matches(matches, data_dir):
    domains, vectors = load_valid_vectors(data_dir, "query_domains")
    idx_by_domain_id = {domain["domain_id"]: idx for idx, domain in enumerate(domains)}
    organisms = np.array([domain["organism"] for domain in domains])
    scores = np.where(
        organisms[:, None] != organisms, pairwise_scores(vectors, vectors), -1
    )
    assert len({match.domain_id for match in matches}) == len(matches)
    n_recalled = 0
    for match in matches:
        query_idx = idx_by_domain_id[match.domain_id]
        match_idx = idx_by_domain_id[match.match_domain_id]
        assert match.score == scores[query_idx, match_idx] >= 0.8
        assert match.match_organism == organisms[match_idx]
        n_recalled += match.score >= scores[query_idx].max() - 0.01
    assert n_recalled >= 0.9 * (scores.max(axis=1) >= 0.8).sum()


def test_cross_organism_search_reaches_90_percent_recall(spark, data_dir):
    matches_df = similarity.approx_cross_organism_matches(spark, data_dir)
    check_cross_organism_matches(matches_df.collect(), data_dir)


def test_approximate_search_supports_sharded_index(spark, awkward_dir):
    domains_df = read_table(spark, awkward_dir, "query_domains")
    matches_df = relatives.find_cross_organism_matches(
        domains_df, 0.8, 0.95, 0.01, SMALL_LIMITS
    )
    check_cross_organism_matches(matches_df.collect(), awkward_dir)


def test_calibrated_depth_stays_low_when_few_probes_match(spark):
    rng = np.random.default_rng(0)
    targets = rng.normal(size=(400, 64))
    probes = np.vstack(
        [targets[:200] + rng.normal(0, 0.3, (200, 64)), rng.normal(size=(4800, 64))]
    )
    schema = "domain_id BIGINT, embedding ARRAY<FLOAT>"
    targets, probes = (
        spark.createDataFrame(enumerate(vectors.tolist()), schema)
        for vectors in (targets, probes)
    )
    index = VectorIndex(
        targets.withColumns({"target_id": col("domain_id"), "tag": lit("")})
    )
    depth = index.calibrate(probes, 0.95, min_score=0.8).depth
    assert depth <= 8
    assert index.nearest(probes, 1, 0.8, depth=depth).count() >= 190


def test_calibrated_depth_is_cached_per_library(
    spark, sample_dir, tmp_path, monkeypatch
):
    domains_df, library_df = read_tables(
        spark, sample_dir, "query_domains", "library_domains"
    )

    def collect_hits(domains_df, library_df, recall=0.95):
        hits_df = annotate.search_library(
            domains_df, library_df, str(tmp_path), recall=recall
        )
        return set(hits_df.select("domain_id", "score").collect())

    collect_hits(domains_df.limit(3), library_df)
    assert not read_folder_contents(tmp_path / "depths")
    exact_hits = collect_hits(domains_df, library_df, None)
    approx_hits = collect_hits(domains_df, library_df)
    assert len(approx_hits & exact_hits) >= 0.95 * len(exact_hits)
    monkeypatch.delattr(VectorIndex, "calibrate")
    assert collect_hits(domains_df, library_df.repartition(3)) == approx_hits
    with pytest.raises(AttributeError, match="calibrate"):
        collect_hits(domains_df, library_df.limit(100))
