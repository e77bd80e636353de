"""Jobs that fit a ``model``, save it with its ``held_out`` metrics, and apply the saved model."""

from types import ModuleType

from pyspark.sql import DataFrame

from foldcensus.checkpoints import checkpoint
from foldcensus.learning import alignment_score, fold_class, fold_space, search_time
from foldcensus.learning.regression import LinearModel
from foldcensus.operators import library_search
from foldcensus.sinks.tables import save_table


def train_fold_classifier(
    library: DataFrame, domains: DataFrame, output_dir: str
) -> DataFrame:
    """Train a CATH architecture classifier on the library and apply it to every valid domain."""
    save_table(fold_class.compute_holdout_accuracy(library), output_dir, "held_out")
    return fold_class.predict(
        domains, save_table(fold_class.fit(library), output_dir, "model")
    )


def train_alignment_model(hits: DataFrame, output_dir: str) -> DataFrame:
    """Train an alignment quality model on the aligned hits and apply it to every scored hit."""
    return _cross_fit(
        alignment_score, alignment_score.get_scored_hits(hits), output_dir
    )


def train_search_time_model(
    structure_files: DataFrame, search_attempts: DataFrame, output_dir: str
) -> DataFrame:
    """Train a search time model on the search log and apply it to every structure file."""
    files = search_time.join_search_times(structure_files, search_attempts)
    return _cross_fit(search_time, files, output_dir)


def _cross_fit(
    estimator: ModuleType, examples: DataFrame, output_dir: str
) -> DataFrame:
    examples = checkpoint(examples)
    model_table = save_table(
        estimator.fit(examples).to_table(examples.sparkSession), output_dir, "model"
    )
    predictions = estimator.predict(
        examples, LinearModel.from_table(model_table), held_out=True
    )
    save_table(estimator.errors(predictions), output_dir, "held_out")
    return predictions


def cluster_domains(domains: DataFrame, k: int, output_dir: str) -> DataFrame:
    """Cluster the domains, save the ``centres``, and return each domain's cluster and distance."""
    clustered = fold_space.assign_clusters(domains, k)
    centres = save_table(fold_space.cluster_centres(clustered), output_dir, "centres")
    return fold_space.distances_to_centres(clustered, centres)


def map_domains(domains: DataFrame, output_dir: str) -> DataFrame:
    """Fit PCA, save the components as ``map_axes`` for reuse, and project the domains onto them."""
    components = save_table(fold_space.fit_pca(domains), output_dir, "map_axes")
    return fold_space.project_domains(domains, components)


def build_small_library(library: DataFrame, output_dir: str) -> DataFrame:
    """Save each family's most central domain to ``small_library``; return these representatives."""
    representatives = checkpoint(library_search.representatives(library))
    save_table(representatives.select(library.columns), output_dir, "small_library")
    return representatives.drop("embedding")
