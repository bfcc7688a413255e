"""Structured Streaming jobs over a message feed delivered as Parquet files.

Every job reads the feed with a declared schema (a stream never infers one),
appends to a Parquet folder and keeps a checkpoint folder, so a stopped job
restarts where it left off without losing or repeating a batch. The file
sink's own log makes appends exactly-once; the bounded "take" job writes each
batch to a folder named by its batch id with overwrite, so a replayed batch
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.geo import in_box
from quarry.functions.times import parse_feed_time
from quarry.sources.tables import days_of, read_written, replace_days

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screen_name", T.StringType()),
                    T.StructField("followers_count", T.LongType()),
                ]
            ),
        ),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("retweeted_id", T.LongType()),
    ]
)

# West, south, east, north edges of the default box, in degrees.
DEFAULT_BOX = (-56.172725, -34.936937, -56.010177, -34.877229)


def read_feed(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed at ``source`` (a folder or file pattern of Parquet files) as a stream."""
    reader = spark.readStream.schema(POSTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def parse_messages(feed: DataFrame) -> DataFrame:
    """Message id, parsed UTC time, author handle and text of every delivery."""
    return feed.select(
        "msg_id",
        parse_feed_time(F.col("created_at")).alias("created_ts"),
        F.col("user.screen_name").alias("screen_name"),
        "text",
    )


def in_bbox(feed: DataFrame, box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    """Deliveries located inside the box (edges included), parsed, with their coordinates."""
    west, south, east, north = box
    kept = feed.filter(in_box(F.col("lon"), F.col("lat"), west, south, east, north))
    return kept.select(
        "msg_id",
        parse_feed_time(F.col("created_at")).alias("created_ts"),
        F.col("user.screen_name").alias("screen_name"),
        "text",
        "lon",
        "lat",
    )


def append_to_folder(stream: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder with a checkpoint; ``once`` processes what is there and stops."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)


def _written(spark: SparkSession, out_dir: str, before_batch: int) -> int:
    try:
        done = spark.read.parquet(out_dir)
    except AnalysisException:
        return 0
    return done.filter(F.col("batch_id") < before_batch).count()


def take_first(
    spark: SparkSession, stream: DataFrame, n: int, out_dir: str, checkpoint_dir: str, once: bool = True
) -> StreamingQuery:
    """Write the first ``n`` rows of a stream across batches, then stop.

    The count already written is read back from the output folder, so after
    a restart the total stays ``n``. The row limit is the purpose of the job.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        remaining = n - _written(spark, out_dir, batch_id)
        if remaining <= 0:
            return
        batch.limit(remaining).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    query = writer.start()
    while query.isActive:
        query.awaitTermination(5)
        if query.isActive and query.lastProgress and _written(spark, out_dir, 1 << 62) >= n:
            query.stop()
    return query


SEEN_SCHEMA = "msg_id long, hour_start timestamp_ntz, lang string, retweet boolean, day date, batch long"
HOURLY_SCHEMA = "hour_start timestamp_ntz, lang string, n_messages long, n_retweets long, day date"


def count_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Add one batch of the feed to the hourly counts in ``store``; running it again changes nothing.

    ``seen`` holds a short row for every message, in a folder per batch and in the
    order of time, so that reading a few days skips most files. Messages of earlier
    batches are left out; then the counts of the batch's own days are taken anew.
    The cost of a batch does not grow with the age of the feed.
    """
    spark = batch.sparkSession
    hour = F.date_trunc("hour", parse_feed_time(F.col("created_at"))).cast("timestamp_ntz")
    rows = batch.select("msg_id", hour.alias("hour_start"), "lang", F.col("retweeted_id").isNotNull().alias("retweet"))
    rows = rows.where("hour_start is not null").withColumn("day", F.to_date("hour_start")).dropDuplicates(["msg_id"]).persist()
    days = days_of(rows)
    if days:
        seen = read_written(spark, f"{store}/seen", SEEN_SCHEMA).where(F.col("day").isin(days))
        new = rows.join(seen.where(F.col("batch") < batch_id), "msg_id", "left_anti")
        new.repartitionByRange("hour_start", "msg_id").sortWithinPartitions("hour_start").write.mode("overwrite").parquet(f"{store}/seen/batch={batch_id}")
        seen = read_written(spark, f"{store}/seen", SEEN_SCHEMA).where(F.col("day").isin(days))
        counts = seen.groupBy("hour_start", "lang", "day").agg(F.count("*").alias("n_messages"), F.count_if("retweet").alias("n_retweets"))
        replace_days(counts, f"{store}/hourly")
    rows.unpersist()


def count_hourly(feed: DataFrame, store: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Keep the messages per hour and language of a feed in ``store``, however late or often they arrive."""
    writer = feed.writeStream.foreachBatch(lambda batch, n: count_batch(batch, n, store)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def hourly_counts(spark: SparkSession, store: str) -> DataFrame:
    """The stored counts: ``hour_start, lang, n_messages, n_retweets``."""
    return read_written(spark, f"{store}/hourly", HOURLY_SCHEMA).drop("day")
