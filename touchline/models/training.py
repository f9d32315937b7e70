"""Shared helpers for supervised models: feature assembly, persistence and holdout metrics."""

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from touchline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*features)))


def fit_and_save(
    estimator: Estimator,
    examples: DataFrame,
    features: Sequence[str],
    num_labels: int,
    warehouse: Warehouse,
    name: str,
) -> tuple[Model, str]:
    """Fit on the ``label`` column, save to a new directory, and return the reloaded model and path.

    One all-zero example is added for each label from 0 to ``num_labels - 1``, as in add-one
    smoothing, so the model covers every class even at the very start of a season.
    """
    smoothing_rows = warehouse.spark.range(num_labels, numPartitions=1).select(
        col("id").cast("double").alias("label"),
        *(lit(0.0).alias(name) for name in features),
    )
    model = estimator.fit(
        with_features(
            examples.select(smoothing_rows.columns).union(smoothing_rows), features
        )
    )
    path = f"{warehouse.root}/{name}/model-{uuid4().hex}"
    model.save(path)
    return type(model).load(path), path


def report_loss(
    scored: DataFrame,
    loss: Column,
    baseline_loss: Column,
    warehouse: Warehouse,
    name: str,
    path: str,
) -> None:
    """Write the mean model and baseline holdout losses to ``<name>_metrics``, and log them."""
    metrics = scored.agg(
        lit(path).alias("model_path"),
        count("*").alias("examples"),
        avg(loss).alias("model_loss"),
        avg(baseline_loss).alias("baseline_loss"),
    )
    saved_metrics = warehouse.table(f"{name}_metrics").replace(metrics)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", name, saved_metrics.first().asDict())
