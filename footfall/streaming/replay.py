"""Replay a stored table as a stream to run a streaming job over historical data."""

from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, pmod, xxhash64

from footfall.sources.files import Folder
from footfall.streaming.runner import StreamingJob

Job = TypeVar("Job", bound=StreamingJob)


class Replay:
    """Splits a table into batches and moves them into an inbox directory one at a time.

    Rows with the same integer ``batch_id`` form a batch; batches are delivered in ascending order.
    A single job writes all batches without a shuffle, with every task adding a file to each batch.
    """

    def __init__(self, rows: DataFrame, batch_id: Column, folder: str):
        self._folder = Folder(rows.sparkSession, folder)
        self._schema = rows.schema
        batched_df = rows.withColumn("delivery", batch_id.cast("long"))
        batched_df.write.partitionBy("delivery").parquet(self._folder / "waiting")
        partition_dirs = [
            name
            for name in self._folder.names("waiting")
            if name.startswith("delivery=")
        ]
        if not partition_dirs:
            partition_dirs = ["delivery=0"]
            rows.write.parquet(self._folder / "waiting/delivery=0")
        self._waiting = sorted(int(name.partition("=")[2]) for name in partition_dirs)
        self._folder.make("inbox")

    def stream(self) -> DataFrame:
        """Read the inbox as a file stream with the table's schema."""
        reader = self._folder.spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", True).parquet(
            self._folder / "inbox"
        )

    def deliver(self) -> bool:
        """Move the next batch into the inbox. Return False if no batches remain."""
        if not self._waiting:
            return False
        batch_id = self._waiting.pop(0)
        self._folder.rename(f"waiting/delivery={batch_id}", f"inbox/{batch_id}")
        return True

    def play(self, job: Job) -> Job:
        """Run a job to completion, restarting it from its checkpoint after each batch."""
        while self.deliver():
            job.drain()
        if job.late_rows():
            raise RuntimeError(
                "the job met late rows; it needs deliveries in order of time"
            )
        job.finish()
        return job


def assign_batches_by_range(
    rows: DataFrame, sort_key: Column, num_batches: int
) -> Column:
    """Return batch ids that split rows into similarly sized ranges of a numeric ``sort_key``.

    Rows with the same sort key are assigned to the same batch.
    """
    if num_batches == 1:
        return lit(0)
    quantiles = [n / num_batches for n in range(1, num_batches)]
    boundaries = rows.agg(percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    return sum(((sort_key > boundary).cast("int") for boundary in boundaries), lit(0))


def assign_batches_by_hash(key: str, num_batches: int) -> Column:
    """Return batch ids that hash-partition rows by ``key``, so that they arrive out of order."""
    return pmod(xxhash64(key), lit(num_batches))
