"""Which offsets of a message log have landed, kept as bitmaps.

Every delivery of messages adds its offsets, one bit each, to the coverage of
their partitions.  A delivery is judged against the stored bitmaps that its own
offsets fall into and one row per partition, so earlier messages are never read
again.  Bitmaps merge, so messages delivered twice change nothing, and a
delivery that is replayed overwrites its own folders.

Use ``LandingCoverage.add`` for files as they arrive, or as the function of a
stream's ``foreachBatch``.  Offsets count from 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.operators import offsets as off
from streamsift.streaming.intake import BatchTable

PARTITION = ["topic", "partition"]
BITS = 4096 * 8  # of one bitmap


class LandingCoverage:
    """Bitmaps and a report for each delivery, under ``path``."""

    def __init__(self, path: str):
        self.bitmaps, self.reports = BatchTable(f"{path}/bitmaps"), BatchTable(f"{path}/reports")

    def prepare(self, spark: SparkSession) -> None:
        """Create the empty tables; a coverage that exists is kept."""
        self.bitmaps.prepare(spark, "topic string, partition int, bucket bigint, bitmap binary, late bigint, smallest bigint, largest bigint")
        self.reports.prepare(spark, "topic string, partition int, landed bigint, late bigint, smallest bigint, largest bigint, received bigint")

    def _partitions(self, spark: SparkSession, before: int) -> DataFrame:
        """Per partition the smallest and largest offset and the number of offsets received before a delivery."""
        state = F.max_by(F.struct("smallest", "largest", "received"), "batch_id").alias("s")
        earlier = self.reports.read(spark, keep_batch_id=True).where(F.col("batch_id") < before)
        return earlier.groupBy(*PARTITION).agg(state).select(*PARTITION, *[F.col(f"s.{c}").alias(f"old_{c}") for c in ("smallest", "largest", "received")])

    def add(self, messages: DataFrame, delivery: int) -> None:
        """Take in a delivery; deliveries are numbered from 0 in the order of their arrival."""
        spark = messages.sparkSession
        known = F.broadcast(self._partitions(spark, delivery))  # one row for each partition of the log
        bit = F.bitmap_bit_position("offset")
        rows = messages.select(*PARTITION, "offset").join(known, PARTITION, "left")
        self.bitmaps.write(
            rows.groupBy(*PARTITION, F.bitmap_bucket_number("offset").alias("bucket")).agg(
                F.bitmap_construct_agg(bit).alias("bitmap"),
                F.bitmap_count(F.bitmap_construct_agg(F.when(F.col("offset") < F.col("old_largest"), bit))).alias("late"),
                F.min("offset").alias("smallest"),
                F.max("offset").alias("largest"),
            ),
            delivery,
        )
        held = self.bitmaps.read(spark, keep_batch_id=True)
        own = held.where(F.col("batch_id") == delivery)
        low, high = own.agg(F.min("bucket"), F.max("bucket")).first()
        earlier = held.where((F.col("batch_id") < delivery) & F.col("bucket").between(low, high))
        old = earlier.groupBy(*PARTITION, "bucket").agg(F.bitmap_or_agg("bitmap").alias("old"))
        # A merged bitmap has as many new bits as the delivery has new offsets.
        both = own.select(*PARTITION, "bucket", "bitmap").unionByName(old.withColumnRenamed("old", "bitmap"))
        merged = both.groupBy(*PARTITION, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("merged"))
        new = own.join(merged, [*PARTITION, "bucket"]).join(old, [*PARTITION, "bucket"], "left")
        fresh = F.col("merged") - F.coalesce(F.bitmap_count("old"), F.lit(0))
        totals = new.groupBy(*PARTITION).agg(
            F.sum(F.bitmap_count("bitmap")).alias("landed"),
            F.sum("late").alias("late"),
            F.min("smallest").alias("smallest"),
            F.max("largest").alias("largest"),
            F.sum(fresh).alias("fresh"),
        )
        self.reports.write(
            totals.join(known, PARTITION, "left").select(
                *PARTITION,
                "landed",
                "late",
                F.least("smallest", "old_smallest").alias("smallest"),
                F.greatest("largest", "old_largest").alias("largest"),
                (F.col("fresh") + F.coalesce("old_received", F.lit(0))).alias("received"),
            ),
            delivery,
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Per delivery and partition: offsets landed, those late, and those missing so far.

        Late offsets lie below the largest one that an earlier delivery
        brought.  Missing ones lie between the smallest and the largest
        received up to then.
        """
        missing = F.col("largest") - F.col("smallest") + 1 - F.col("received")
        rows = self.reports.read(spark, keep_batch_id=True)
        return rows.select(*PARTITION, F.col("batch_id").alias("delivery"), "landed", "late", missing.alias("missing"))

    def positions(self, spark: SparkSession) -> DataFrame:
        """Every topic, partition and offset that has landed, read off the bitmaps."""
        merged = self.bitmaps.read(spark).groupBy(*PARTITION, "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
        octets = merged.select(*PARTITION, "bucket", "bitmap", F.explode(F.sequence(F.lit(0), F.lit(BITS // 8 - 1))).alias("place"))
        value = F.conv(F.hex(F.expr("substring(bitmap, place + 1, 1)")), 16, 10).cast("int")
        bits = octets.select(*PARTITION, "bucket", "place", value.alias("value")).where("value > 0")
        held = F.filter(F.sequence(F.lit(0), F.lit(7)), lambda bit: F.expr("value").bitwiseAND(F.call_function("shiftleft", F.lit(1), bit)) != 0)
        offset = F.when(F.col("bucket") == 0, F.lit(0)).otherwise((F.col("bucket") - 1) * BITS + F.col("place") * 8 + F.col("bit") + 1)
        return bits.select(*PARTITION, "bucket", "place", F.explode(held).alias("bit")).select(*PARTITION, offset.cast("bigint").alias("offset"))

    def gaps(self, spark: SparkSession) -> DataFrame:
        """Every run of offsets still missing between a partition's smallest and largest."""
        return off.gaps(self.positions(spark))
