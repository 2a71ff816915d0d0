"""Trigger and checkpoint configuration for streaming queries."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from notesift.session import setting


@dataclass(frozen=True)
class StreamConfig:
    """`progress` is a shared-storage checkpoint path, owned by one query for its target's lifetime.

    With a trigger `interval` such as '1 minute', the query runs until stopped. Without one, it
    processes all available data and then terminates.
    """

    progress: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch(batch_df, batch_id)` for each micro-batch. Replays reuse the same id."""

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            # The query id is stable across restarts but unique to its checkpoint, so a new
            # query's micro-batches are never mistaken for replays of an earlier query's.
            query_id = stream_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch_df, f"{query_id}-{epoch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )


def limit_state_partitions(
    spark: SparkSession, max_partitions: int = 16
) -> AbstractContextManager:
    """Temporarily cap shuffle partitions while starting a query with little state.

    A query keeps one state store per shuffle partition of the session that first starts it, and
    commits each after every micro-batch. A session tuned for batch jobs would create thousands.
    """
    conf_key = "spark.sql.shuffle.partitions"
    return setting(spark, conf_key, min(int(spark.conf.get(conf_key)), max_partitions))
