"""Check that the models are accurate, free of target leakage and reusable after saving."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from foldcensus.learning import alignment_score, fold_class, fold_space, search_time
from foldcensus.learning.regression import LinearModel
from foldcensus.plans import models
from foldcensus.queries import learning
from foldcensus.sources.tables import read_table, read_tables
from foldcensus.vectors.embeddings import unit_matrix, filter_valid_embeddings
from tests.support import pairwise_scores, assert_same_rows, run_sql, load_valid_vectors


def assert_duplicates_consistent(vectors, values):
    distinct_pairs = {
        (vector.tobytes(), value) for vector, value in zip(vectors, values)
    }
    assert len(distinct_pairs) == len(np.unique(vectors, axis=0))


def test_fold_classes_agree_with_nearest_library_domains(spark, data_dir):
    domains, vectors = load_valid_vectors(data_dir, "query_domains")
    library, library_vectors = load_valid_vectors(
        data_dir, "library_domains", families_only=True
    )
    classes = np.array([target["cath_id"].rsplit(".", 2)[0] for target in library])
    ids, predicted, confidences = zip(
        *sorted(learning.learn_fold_class(spark, data_dir).collect())
    )
    assert list(ids) == [domain["domain_id"] for domain in domains]
    assert set(predicted) <= set(classes)
    assert 0 < min(confidences) and max(confidences) <= 1
    assert_duplicates_consistent(vectors, zip(predicted, confidences))
    scores = pairwise_scores(vectors, library_vectors)
    assert (classes[scores.argmax(axis=1)] == predicted)[
        scores.max(axis=1) >= 0.7
    ].mean() >= 0.8


@pytest.mark.parametrize("block_components", [400, 50_000])
def test_predictions_sum_densities_over_all_families(
    spark, sample_dir, block_components
):
    library, domains = read_tables(
        spark, sample_dir, "library_domains", "query_domains"
    )
    model = fold_class.fit(library)
    families = model.toArrow()
    classes, class_indices = np.unique(
        families["architecture"].to_numpy(), return_inverse=True
    )
    scores = pairwise_scores(
        load_valid_vectors(sample_dir, "query_domains")[1], unit_matrix(families)
    )
    densities = np.exp(30 * scores) @ np.eye(len(classes))[class_indices]
    rows = sorted(fold_class.predict(domains, model, block_components).collect())
    assert [row.predicted for row in rows] == list(classes[densities.argmax(axis=1)])
    expected_confidences = densities.max(axis=1) / densities.sum(axis=1)
    assert [row.confidence for row in rows] == pytest.approx(
        list(expected_confidences), abs=1e-5
    )


def make_axis_vectors_df(spark, rows, columns):
    """Build a DataFrame, replacing each row's last value with the unit vector along that axis."""
    rows = [(*row[:-1], np.eye(64)[row[-1]].tolist()) for row in rows]
    return spark.createDataFrame(rows, f"{columns}, embedding ARRAY<FLOAT>").coalesce(1)


@pytest.fixture
def two_families(spark):
    families = [("1.10.8.10", "1.10", 0), ("2.40.50.140", "2.40", 1)]
    return make_axis_vectors_df(spark, families, "cath_id STRING, architecture STRING")


def test_partition_size_stays_bounded_as_input_grows(spark, two_families):
    for n_domains in (200, 2000):
        domains = make_axis_vectors_df(
            spark, [(i, i % 2) for i in range(n_domains)], "domain_id LONG"
        )
        predictions = fold_class.predict(domains, two_families, domains_per_task=100)
        sizes = dict(
            predictions.groupBy(spark_partition_id()).count().collect()
        ).values()
        assert sum(sizes) == n_domains and max(sizes) < 150


@pytest.mark.parametrize("block_components", [1, 2])
def test_returns_one_prediction_per_domain_id(
    spark, as_if_large, two_families, block_components
):
    rows = [(1, 1)] + [(2, 0)] * 30 + [(2, 1)] * 10 + [(3, 2)]
    domains = make_axis_vectors_df(spark, rows, "domain_id LONG")
    predictions = fold_class.predict(domains, two_families, block_components).collect()
    assert sorted(predictions) == [
        (1, "2.40", 1.0),
        (2, "1.10", 0.75),
        (3, "2.40", 0.5),
    ]
    assert fold_class.predict(domains, two_families.limit(0)).collect() == []


def test_clusters_converge_and_are_independent_of_partitioning(spark, sample_dir):
    domains = read_table(spark, sample_dir, "query_domains")
    baseline_rows, repartitioned_rows = (
        sorted(
            fold_space.assign_clusters(domains.repartition(n), 50)
            .drop("unit")
            .collect()
        )
        for n in (3, 8)
    )
    assert baseline_rows == repartitioned_rows
    vectors = load_valid_vectors(sample_dir, "query_domains")[1]
    clusters = np.array(baseline_rows)[:, 1]
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(50)]
    )
    nearest = np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.99


def test_classifier_reports_held_out_accuracy(spark, sample_dir, tmp_path):
    tables = read_tables(spark, sample_dir, "library_domains", "query_domains")
    models.train_fold_classifier(*tables, str(tmp_path))
    n_held_out, accuracy = spark.read.parquet(f"{tmp_path}/held_out.parquet").first()
    assert n_held_out > 1000
    assert 0.8 < accuracy < 1


def test_predicts_alignment_score_for_every_scored_hit(spark, data_dir):
    predictions = learning.learn_alignment_score(spark, data_dir).toArrow()
    assert_same_rows(
        predictions.drop("predicted"), run_sql(data_dir, learning.SCORED_HITS_SQL)
    )
    assert all(0 <= value <= 1 for value in predictions["predicted"].to_pylist())


def test_alignment_model_outperforms_linear_baseline(spark, sample_dir, tmp_path):
    hits = read_table(spark, sample_dir, "stored_hits")
    predictions = models.train_alignment_model(hits, str(tmp_path)).toPandas().dropna()
    scored = alignment_score.get_scored_hits(hits)
    aligned = scored.select("score", "tm_score").toPandas().dropna()
    baseline = np.polyval(np.polyfit(aligned.score, aligned.tm_score, 1), aligned.score)
    rmse = math.sqrt(((predictions.predicted - predictions.tm_score) ** 2).mean())
    assert rmse < math.sqrt(((baseline - aligned.tm_score) ** 2).mean())
    assert spark.read.parquet(
        f"{tmp_path}/held_out.parquet"
    ).first().rmse == pytest.approx(rmse)
    model = LinearModel.from_table(spark.read.parquet(f"{tmp_path}/model.parquet"))
    saved_model_metrics = alignment_score.errors(alignment_score.predict(scored, model))
    assert saved_model_metrics.first().rmse == pytest.approx(rmse, rel=0.01)


def test_structure_labels_do_not_leak_into_own_predictions(
    spark, awkward_dir, tmp_path
):
    hits = read_table(spark, awkward_dir, "stored_hits")
    is_perturbed = (col("organism") == "human") & (col("structure_id") == "P0")
    perturbed_hits = hits.withColumn(
        "tm_score", when(is_perturbed, 1.0).otherwise(col("tm_score"))
    )
    before, after = (
        models.train_alignment_model(df, str(tmp_path))
        .groupBy(is_perturbed)
        .avg("predicted")
        .collect()
        for df in (hits, perturbed_hits)
    )
    assert dict(after)[True] == pytest.approx(dict(before)[True])
    assert dict(after)[False] > dict(before)[False] + 0.05


def test_predicts_search_time_for_every_structure_file(spark, data_dir):
    predictions = learning.learn_search_time(spark, data_dir).toArrow()
    expected = run_sql(data_dir, learning.TIMED_FILES_SQL)
    assert_same_rows(predictions.drop("predicted_seconds"), expected)
    assert all(
        0 < value < math.inf for value in predictions["predicted_seconds"].to_pylist()
    )


def test_search_time_model_outperforms_median_baseline(spark, sample_dir, tmp_path):
    tables = read_tables(spark, sample_dir, "structure_files", "search_attempts")
    timings = models.train_search_time_model(*tables, str(tmp_path)).toPandas().dropna()
    mae = (timings.predicted_seconds - timings.observed_seconds).abs().mean()
    assert (
        mae
        < 0.9
        * (timings.observed_seconds.median() - timings.observed_seconds).abs().mean()
    )
    held_out = spark.read.parquet(f"{tmp_path}/held_out.parquet").first()
    assert held_out.mean_absolute_error == pytest.approx(mae)
    model = LinearModel.from_table(spark.read.parquet(f"{tmp_path}/model.parquet"))
    saved_model_metrics = search_time.errors(
        search_time.predict(search_time.join_search_times(*tables), model)
    )
    assert saved_model_metrics.first().mean_absolute_error == pytest.approx(
        mae, rel=0.05
    )


def test_clusters_are_compact_and_reproducible(spark, data_dir, tmp_path):
    domains, vectors = load_valid_vectors(data_dir, "query_domains")
    rows = learning.cluster_domain_vectors(spark, data_dir).collect()
    ids, clusters, distances = zip(*sorted(rows))
    assert list(ids) == [domain["domain_id"] for domain in domains]
    assert_duplicates_consistent(vectors, clusters)
    cluster_ids, labels = np.unique(clusters, return_inverse=True)
    assert len(cluster_ids) >= 45 and set(cluster_ids) <= set(range(50))
    centroids = np.array(
        [vectors[labels == index].mean(axis=0) for index in range(len(cluster_ids))]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.array(distances) == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        np.square(distances).sum()
        <= 0.72 * np.square(vectors - vectors.mean(axis=0)).sum()
    )

    repartitioned = read_table(spark, data_dir, "query_domains").repartition(
        5, "organism"
    )
    rerun_rows = sorted(
        models.cluster_domains(repartitioned, 50, str(tmp_path)).collect()
    )
    assert tuple(row.cluster for row in rerun_rows) == clusters
    saved_centroids = sorted(
        spark.read.parquet(f"{tmp_path}/centres.parquet").collect()
    )
    assert np.array([row.centre for row in saved_centroids]) == pytest.approx(centroids)


def test_projection_matches_first_two_principal_components(spark, data_dir):
    _, vectors = load_valid_vectors(data_dir, "query_domains")
    rows = learning.domain_vector_map(spark, data_dir).collect()
    projected = np.array([row[1:] for row in sorted(rows)])
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    expected = left_vectors[:, :2] * singular_values[:2]
    assert projected == pytest.approx(
        expected * np.sign((expected * projected).sum(axis=0)), abs=1e-9
    )
    assert_duplicates_consistent(vectors, map(tuple, projected))


def test_saved_axes_reproduce_projection_for_subset(spark, awkward_dir, tmp_path):
    domains = read_table(spark, awkward_dir, "query_domains")
    full_projection = set(models.map_domains(domains, str(tmp_path)).collect())
    axes = spark.read.parquet(f"{tmp_path}/map_axes.parquet")
    subset_projection = fold_space.project_domains(
        domains.where("organism = 'ecoli'"), axes
    )
    assert set() < set(subset_projection.collect()) < full_projection


def test_single_vector_is_its_own_centroid(spark, awkward_dir, tmp_path):
    single_domain = filter_valid_embeddings(
        read_table(spark, awkward_dir, "query_domains")
    ).limit(1)
    assert models.map_domains(single_domain, str(tmp_path)).first()[
        1:
    ] == pytest.approx((0, 0))
    assert models.cluster_domains(single_domain, 50, str(tmp_path)).first()[
        1:
    ] == pytest.approx((0, 0))
