"""Source, trigger and checkpoint helpers shared by all streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from needlemill.session import configure
from needlemill.sources.folders import file_stream_reader
from needlemill.sources.tables import SCHEMAS


def stream_table(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the table's declared schema."""
    return (
        file_stream_reader(spark, files_per_batch).schema(SCHEMAS[table]).parquet(inbox)
    )


def checkpoint_path(folder: str) -> str:
    """Return the checkpoint location of the query that writes to ``folder``."""
    return f"{folder}/checkpoint"


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``<folder>/checkpoint``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path(folder))
        .trigger(**trigger)
        .start()
    )


def start_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch(batch, batch_id)`` per micro-batch; a failure may replay a batch."""

    def configure_and_process(batch: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a cloned session, where AQE may be disabled.
        configure(batch.sparkSession)
        process_batch(batch, batch_id)

    return start(
        stream.writeStream.foreachBatch(configure_and_process), folder, interval
    )
