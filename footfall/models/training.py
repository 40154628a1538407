"""Shared model helpers: logistic regression that handles degenerate data, and metrics reporting."""

import logging

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from footfall.operators.frames import create_literal_df, union_by_name
from footfall.sources.scratch import checkpoint_and_measure

log = logging.getLogger(__name__)

# Gradients are summed in task completion order, so digits beyond these are nondeterministic.
_ROUND_DIGITS = 6


def fit_logistic(
    examples: DataFrame, encoder: Transformer, path: str, prior: float = 2.0
) -> PipelineModel:
    """Fit a logistic regression that predicts ``label`` from the ``features`` built by ``encoder``.

    The model is saved to ``path``, which must not exist, then reloaded and returned.

    Identical examples are aggregated into one weighted row, so each iteration scans far fewer rows.
    ``prior`` sets the L2 regularisation, which weakens as the example count grows. A pseudo-count
    of 0.5 per label keeps the fit finite when one or both labels are absent.
    """
    weighted_examples = examples.groupBy(*examples.columns).agg(
        count("*").cast("double").alias("weight")
    )
    pseudo_counts = create_literal_df(
        examples.sparkSession,
        [(False, 0.5), (True, 0.5)],
        "label boolean, weight double",
    )
    training, metrics = checkpoint_and_measure(
        union_by_name([weighted_examples, pseudo_counts])
        .fillna(0)
        .withColumn("label", col("label").cast("double")),
        weight=F.sum("weight"),
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=prior / metrics["weight"],
        standardization=False,
        tol=1e-5,
    )
    Pipeline(stages=[encoder, regression]).fit(training).save(path)
    return PipelineModel.load(path)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class, clipped to strictly between 0 and 1."""
    probability = F.round(vector_to_array(col("probability"))[1], _ROUND_DIGITS)
    clipped = least(
        greatest(probability, lit(10.0**-_ROUND_DIGITS)), lit(1 - 10.0**-_ROUND_DIGITS)
    )
    return model.transform(df).select(*df.columns, clipped.alias(output_col))


def report_metrics(metrics_df: DataFrame, folder: str) -> dict:
    """Write one row of held-out metrics to a new folder as JSON, log it and return it."""
    metrics_df.write.json(folder)
    metrics = (
        metrics_df.sparkSession.read.schema(metrics_df.schema)
        .json(folder)
        .first()
        .asDict()
    )
    log.info("held-out quality, saved in %s: %s", folder, metrics)
    return metrics
