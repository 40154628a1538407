"""Base class for streaming jobs: checkpointing, an idempotent sink and run modes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.operators.frames import with_columns_no_inline
from footfall.session import configure
from footfall.sources.scratch import Scratch
from footfall.sources.table import TransactionId


class StreamingJob(ABC):
    """Transforms a source stream and commits each micro-batch to the job's tables.

    The checkpoint and tables are stored under ``folder``. A job recreated with the same folder
    resumes from that checkpoint.
    """

    output_mode = "append"

    def __init__(self, source: DataFrame, folder: str):
        self.spark = configure(source.sparkSession)
        self.source = source
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def transform(self) -> DataFrame:
        """Apply the job's streaming transformations to the source."""
        return self.source

    @abstractmethod
    def commit(
        self, batch_df: DataFrame, txn_id: TransactionId, scratch: Scratch
    ) -> None:
        """Write one micro-batch. After a failure, Spark retries it with the same ``txn_id``."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the job without blocking. ``trigger`` takes Spark's trigger arguments."""
        writer = self.transform().writeStream.outputMode(self.output_mode)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(self._on_batch).start(
            checkpointLocation=self.checkpoint
        )

    def drain(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def late_rows(self) -> int:
        """Return the number of rows quarantined for arriving out of event-time order."""
        return 0

    def finish(self) -> None:
        """Flush results still pending in state. Call this only after the input has ended."""

    def open_groups(self, aggregation: DataFrame) -> DataFrame:
        """Read a streaming aggregation's open groups from its last committed state.

        Works for count, min and max, whose state equals their result. The state fields have no
        usable names, so they are matched by position to the aggregation's last columns.
        """
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        num_aggs = len(state_df.schema["value"].dataType)
        value = col("value").cast(
            StructType(aggregation.schema.fields[-num_aggs:]).toNullable()
        )
        keys = [f"key.{name}" for name in aggregation.columns[:-num_aggs]]
        return with_columns_no_inline(state_df, value=value).select(*keys, "value.*")

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            self.commit(batch_df, TransactionId(self._query_id(), batch_id), scratch)

    def _query_id(self) -> str:
        """Return the query id, which survives restarts and changes when batch ids are reset.

        Only available while a batch is being processed.
        """
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
