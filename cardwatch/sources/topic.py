"""The payments topic: publish JSON messages and subscribe to them.

Production uses Kafka (the connector package must be on the classpath).  The
transport is a parameter, so the same jobs run against a folder that holds the
topic's records in Kafka's own layout - which is how they are exercised where
no broker is reachable.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.sources.files import wire_projection

TOPIC = "transactions"

# Columns of a subscription that put messages in order, also across partitions.
MESSAGE_ORDER = ["broker_ts", "msg_partition", "msg_offset"]

# Column layout of a topic record, as the Kafka source produces it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)


@dataclass
class Topic:
    """Where the topic lives: ``kafka`` with bootstrap servers, or a ``folder`` path."""

    name: str = TOPIC
    servers: str | None = None
    folder: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.folder is None


def to_messages(df: DataFrame) -> DataFrame:
    """One unkeyed JSON message per row of wire fields; null fields are omitted."""
    wire = wire_projection(df)
    return wire.select(F.lit(None).cast("binary").alias("key"), F.to_json(F.struct(*wire.columns)).cast("binary").alias("value"))


def publish(messages: DataFrame, topic: Topic, batch: str | None = None) -> None:
    """Publish ``(key, value)`` rows to the topic.

    On a folder, publishing under the same ``batch`` name again replaces the first
    attempt, so each message is there once. Kafka keeps both attempts: there a batch
    that failed after publishing is delivered at least once.
    """
    if topic.is_kafka:
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .options(**topic.options)
            .save()
        )
    else:
        records = messages.select("key", "value").withColumn("topic", F.lit(topic.name)).write
        if batch is None:
            records.mode("append").parquet(topic.folder)
        else:
            records.mode("overwrite").parquet(f"{topic.folder}/{batch}")


def publish_json(df: DataFrame, topic: Topic) -> None:
    """Publish each row of wire fields as one unkeyed JSON message."""
    publish(to_messages(df), topic)


def read_published(spark: SparkSession, topic: Topic) -> DataFrame:
    """Batch read of the topic: ``key`` and ``value`` as strings."""
    if topic.is_kafka:
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
            .load()
        )
    else:
        raw = spark.read.option("recursiveFileLookup", True).parquet(topic.folder)
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def subscribe(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """Stream of topic records from the earliest retained offset.

    Columns ``msg_partition``, ``msg_offset``, ``broker_ts`` and ``value`` (text).  The query's
    checkpoint records the offsets read, so a restart neither loses nor
    repeats records - including those produced while the job was stopped.
    """
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
            .options(**topic.options)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        raw = reader.load()
    else:
        reader = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", True)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        raw = reader.parquet(topic.folder)
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"),
    )
