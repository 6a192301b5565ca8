"""Exactly-once building blocks for micro-batch jobs.

Every writing step of a micro-batch goes to a folder named after the batch
(``.../batch_id=N``) and is written with overwrite.  When a batch fails after
some of its writes and Structured Streaming replays it from the checkpoint,
the replay rewrites the same folders instead of adding rows, so every sink
ends up as if the batch had run once.

``Landing`` keeps the distinct messages of each batch.  Copies of a message
(rows equal in topic, partition and offset) may arrive in one batch or in
different ones: within a batch they collapse with one shuffle on the
position, and against earlier batches an anti-join removes positions already
landed.  Only landed rows inside the batch's own offset range take part in
that join, so the comparison grows with the batch, not with the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamsift.sources.messages import POSITION
from streamsift.sources.tables import MESSAGE_SCHEMA


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def run_to_end(writer: DataStreamWriter, checkpoint: str, trigger_seconds: int | None = None) -> None:
    """Run a stream over all input available now, then stop.

    Without ``trigger_seconds`` the stream uses the available-now trigger;
    with it, a fixed processing-time trigger, stopped once every available
    file is processed.  A later call with the same ``checkpoint`` continues
    with input that arrived since.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_seconds is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return
    query = writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


class BatchTable:
    """A table written one folder per micro-batch; replays overwrite their folder."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def prepare(self, spark: SparkSession, schema: str) -> None:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(batch_folder(self.path, -1))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(batch_folder(self.path, batch_id))

    def write_once(self, rows: DataFrame, batch_id: int) -> None:
        """Write the batch unless an earlier attempt completed it.

        A stream that reads this table knows its input by file, so it would
        count a rewritten batch again.
        """
        done = BatchTable(f"{self.path}_done")
        done.prepare(rows.sparkSession, "done boolean")
        if done.last(rows.sparkSession) < batch_id:
            self.write(rows, batch_id)
            done.write(rows.sparkSession.createDataFrame([(True,)], "done boolean"), batch_id)

    def last(self, spark: SparkSession) -> int:
        """The id of the last batch with rows; -1 before the first."""
        return spark.read.parquet(self.path).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]

    def read(self, spark: SparkSession, keep_batch_id: bool = False) -> DataFrame:
        rows = spark.read.parquet(self.path)
        return rows if keep_batch_id else rows.drop("batch_id")

    def newest(self, spark: SparkSession) -> DataFrame:
        """The rows of the last batch alone."""
        return spark.read.parquet(batch_folder(self.path, self.last(spark)))


class Landing(BatchTable):
    """Distinct messages, one folder per micro-batch, under ``path``.

    ``once`` keeps completed batches as they are, for landings that another stream reads.
    """

    def __init__(self, path: str, schema: str = MESSAGE_SCHEMA, once: bool = False):
        super().__init__(path)
        self.schema = schema
        self.once = once

    def prepare(self, spark: SparkSession) -> None:
        """Create the empty opening folder so that history reads never fail."""
        super().prepare(spark, self.schema)

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Land the messages of ``batch`` not landed by an earlier batch; return them.

        The batch's lowest and highest offset become a literal filter on the
        landed folder, so Parquet statistics skip the history outside that
        range, and the range is one row however many partitions a batch has.
        """
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(POSITION)
        low, high = fresh.agg(F.min("offset"), F.max("offset")).first()
        if low is not None:
            earlier = spark.read.parquet(self.path).where((F.col("batch_id") < batch_id) & F.col("offset").between(low, high))
            fresh = fresh.join(earlier.select(*POSITION), POSITION, "left_anti")
        (self.write_once if self.once else self.write)(fresh, batch_id)
        return spark.read.parquet(batch_folder(self.path, batch_id))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The landed rows as a stream for further queries; run it once landing has ended."""
        return spark.readStream.schema(self.schema).parquet(f"{self.path}/batch_id=*")


class BatchCounts(BatchTable):
    """Input rows per micro-batch, counted while the batch is processed."""

    SCHEMA = "batch_id bigint, rows bigint"

    def __init__(self, path: str):
        super().__init__(path)

    def counting(self, batch: DataFrame, batch_id: int, process: Callable[[DataFrame], None]) -> None:
        """Run ``process`` on the batch and record how many rows it read.

        The count rides along the processing as an observed metric, so the
        input is scanned once.
        """
        seen = Observation(f"batch_rows_{batch_id}")
        process(batch.observe(seen, F.count(F.lit(1)).alias("rows")))
        rows = seen.get["rows"]
        spark = batch.sparkSession
        self.write(spark.createDataFrame([(rows,)], "rows bigint"), batch_id)

    def read(self, spark: SparkSession, keep_batch_id: bool = True) -> DataFrame:
        counts = spark.read.parquet(self.path).where(F.col("batch_id") >= 0)
        return counts.select(F.col("batch_id").cast("bigint").alias("batch_id"), "rows")


def to_console(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    rows: int = 20,
    trigger_seconds: int | None = None,
) -> None:
    """Print each micro-batch of ``stream`` to standard output, for trials and debugging."""
    writer = (
        stream.writeStream.format("console")
        .outputMode(output_mode)
        .option("numRows", str(rows))
        .option("truncate", "false")
    )
    run_to_end(writer, checkpoint, trigger_seconds)
