"""ML on record structure: clustering similar shapes and predicting business codes.

A record's shape is the set of its payload paths. Logs have few distinct shapes, so models are
trained on the distinct shapes, weighted by record count. The model is then applied to each record
instead of joining the results back, which avoids join skew on the most common shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions.batches import map_documents
from rowmill.functions.sql import literal
from rowmill.functions.trees import path_set
from rowmill.plans.reuse import collect_bounded, materialise, with_column_evaluated_once

# A model stores each path's name, plus one number per path and cluster or label. It is sent to
# every task, so its size is capped: exceeding ``model_bytes`` raises ``LimitExceededError``.
MAX_MODEL_BYTES = 512 * 2**20
_NAME_BYTES, _NUMBER_BYTES = 200, 8

_SHAPES_PER_TASK = 5_000
_MIN_PATH_SUPPORT = 0.5


@dataclass(frozen=True)
class ShapeClusters:
    """``records`` has line_id, path_count and cluster_id; ``clusters`` describes each cluster."""

    records: DataFrame
    clusters: DataFrame


def cluster_shapes(
    framed_df: DataFrame,
    num_clusters: int = 12,
    seed: int = 0,
    model_bytes: int = MAX_MODEL_BYTES,
) -> ShapeClusters:
    """Group records into at most ``num_clusters`` clusters using k-means on their path sets.

    Each cluster is summarised by its record count and the paths in at least half of its records.
    """
    paths_df = _materialise_record_paths(framed_df, "line_id")
    shapes_df = materialise(
        paths_df.groupBy("paths").agg(F.count("*").alias("weight")), "shapes"
    )
    vectorizer = _build_path_vectorizer(shapes_df, num_clusters, model_bytes)
    model = None
    if num_shapes := shapes_df.count():
        # k-means initialisation depends on row order, so order by content for reproducible results.
        partitioned_df = shapes_df.repartition(
            1 + num_shapes // _SHAPES_PER_TASK, "paths"
        )
        kmeans = KMeans(
            k=num_clusters, seed=seed, weightCol="weight", maxIter=50, tol=0.01
        )
        model = kmeans.fit(
            vectorizer.transform(partitioned_df.sortWithinPartitions("paths"))
        )

    def assign_clusters(df: DataFrame) -> DataFrame:
        if model is None:
            return df.withColumn("cluster_id", F.lit(0))
        predictions_df = model.transform(vectorizer.transform(df))
        return predictions_df.withColumnRenamed("prediction", "cluster_id")

    return ShapeClusters(
        assign_clusters(paths_df).select(
            "line_id", F.size("paths").alias("path_count"), "cluster_id"
        ),
        _describe_clusters(assign_clusters(shapes_df)),
    )


def _describe_clusters(shapes_df: DataFrame) -> DataFrame:
    cluster_sizes_df = shapes_df.groupBy("cluster_id").agg(
        F.sum("weight").alias("records")
    )
    path_counts_df = (
        shapes_df.select("cluster_id", "weight", F.explode_outer("paths").alias("path"))
        .groupBy("cluster_id", "path")
        .agg(F.sum("weight").alias("holders"))
    )
    typical_path = F.when(
        F.col("holders") >= _MIN_PATH_SUPPORT * F.col("records"), F.col("path")
    )
    return (
        path_counts_df.join(cluster_sizes_df, "cluster_id")
        .groupBy("cluster_id", "records")
        .agg(F.sort_array(F.collect_list(typical_path)).alias("typical_paths"))
    )


def predict_labels(
    framed_df: DataFrame, model_bytes: int = MAX_MODEL_BYTES
) -> DataFrame:
    """Predict a label for each non-training record, using only its payload paths as features.

    ``framed_df`` must have ``line_id``, ``payload``, ``label`` and a ``training`` flag. The model
    is naive Bayes, which trains in one aggregation; ``confidence`` is the probability it assigns
    to ``predicted``. Both columns are NULL if there is no training data.
    """
    paths_df = _materialise_record_paths(framed_df, "line_id", "label", "training")
    training_df = paths_df.filter("training")
    inference_df = paths_df.filter("NOT training")
    labels_df = training_df.select("label").distinct()
    label_rows = collect_bounded(
        labels_df, model_bytes // _NAME_BYTES, "labels; raise model_bytes"
    )
    if not label_rows:
        return inference_df.selectExpr(
            "line_id",
            "label",
            "string(NULL) AS predicted",
            "double(NULL) AS confidence",
        )

    labels = F.expr(
        f"array({', '.join(literal(label) for (label,) in sorted(label_rows))})"
    )
    examples_df = training_df.groupBy(
        (F.array_position(labels, F.col("label")) - 1).alias("label_index"), "paths"
    ).agg(F.count("*").alias("weight"))
    vectorizer = _build_path_vectorizer(training_df, len(label_rows), model_bytes)
    classifier = NaiveBayes(
        labelCol="label_index", weightCol="weight", modelType="bernoulli", smoothing=0.1
    )
    predictions_df = classifier.fit(vectorizer.transform(examples_df)).transform(
        vectorizer.transform(inference_df)
    )
    return predictions_df.select(
        "line_id",
        "label",
        F.get(labels, F.col("prediction").cast("int")).alias("predicted"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def held_out_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of the predictions that have a known label."""
    return predictions_df.filter("label IS NOT NULL").selectExpr(
        "count(*) AS held_out", "avg(int(predicted = label)) AS accuracy"
    )


def _materialise_record_paths(framed_df: DataFrame, *columns: str) -> DataFrame:
    """Materialise ``columns`` and each record's ``paths`` so that lines are parsed only once."""
    paths_df = with_column_evaluated_once(
        framed_df, "paths", map_documents(path_set, "array<string>")
    )
    return materialise(
        paths_df.filter("paths IS NOT NULL").select(*columns, "paths"), "shapes"
    )


def _build_path_vectorizer(
    shapes_df: DataFrame, num_classes: int, model_bytes: int
) -> CountVectorizerModel:
    """Build a model that encodes ``paths`` as a binary ``features`` vector, one entry per path."""
    max_paths = model_bytes // (_NAME_BYTES + num_classes * _NUMBER_BYTES)
    vocabulary_df = shapes_df.select(F.explode("paths")).distinct()
    paths = sorted(
        path
        for (path,) in collect_bounded(
            vocabulary_df, max_paths, "paths; raise model_bytes"
        )
    )
    return CountVectorizerModel.from_vocabulary(
        paths or [""], "paths", "features", binary=True
    )
