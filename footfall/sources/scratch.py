"""Scratch space in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results are written there instead of cached on executors, to survive executor loss.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from footfall.session import is_local
from footfall.sources.files import Folder


class Scratch:
    """A unique directory for one job's intermediate tables.

    When used as a context manager, the directory is deleted on exit. Otherwise it is retained, so
    DataFrames backed by it can be returned to the caller.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._shared = Folder(spark, get_checkpoint_dir(spark))
        self._name = f"footfall-{uuid4().hex}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._shared.remove(self._name)

    def __truediv__(self, name: str) -> str:
        return self._shared / f"{self._name}/{name}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize rows to Parquet and read them back with no lineage and a known size."""
        path = self / uuid4().hex
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def save_and_measure(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`save`, but also compute the named aggregates in the same pass."""
        observed_df, observation = observe_metrics(rows, **metrics)
        return self.save(observed_df), observation.get


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage between iterations with a reliable checkpoint."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`checkpoint`, but also compute the named aggregates in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return checkpoint(observed_df), observation.get


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregates to a DataFrame as observed metrics.

    Do not shuffle downstream: Spark only counts retried tasks exactly once in a job's final stage.
    """
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_cols), observation


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()
