"""Topic subscriptions and the Kafka source for `messages` rows."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SECURITY_PROTOCOLS = ("PLAINTEXT", "SSL", "SASL_PLAINTEXT", "SASL_SSL")
KERBEROS_SERVICE_NAME = "kafka"
# Sentinel that tells the Kafka source to start a partition at its latest offset.
LATEST_OFFSET = -1
# Without a limit, the first trigger after a restart would consume the entire backlog and store it as one row.
MAX_RECORDS_PER_TRIGGER = 1_000_000


def parse_topic_names(topic_list: str | None) -> list[str]:
    """Parse a comma-separated list into distinct topic names, preserving whitespace and dropping empty names."""
    return sorted(set((topic_list or "").split(",")) - {""})


def build_kafka_options(
    brokers: str,
    topic_list: str,
    protocol: str,
    group: str,
    max_records: int = MAX_RECORDS_PER_TRIGGER,
) -> dict[str, str]:
    """Build Spark Kafka source options for a job that starts at the latest offsets on its first run.

    Each trigger reads up to roughly `max_records`, split across partitions in proportion to their backlogs, and
    defers the rest to later triggers. No data is skipped: the job fails if records expire before they are read.
    """
    if max_records < 1:
        raise ValueError("a trigger must be allowed to take a record")
    # Skip names with surrounding whitespace: the connector trims them, turning a typo into a subscription.
    topic_names = [
        name for name in parse_topic_names(topic_list) if name == name.strip()
    ]
    if not topic_names:
        raise ValueError(f"no topic to subscribe to in {topic_list!r}")
    return {
        "kafka.bootstrap.servers": brokers,
        "kafka.security.protocol": protocol,
        "kafka.sasl.kerberos.service.name": KERBEROS_SERVICE_NAME,
        "kafka.group.id": group,
        "subscribe": ",".join(topic_names),
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": str(max_records),
        "failOnDataLoss": "true",
    }


def build_starting_offsets(
    partitions: Iterable[tuple[str, int]], positions: Iterable[tuple[str, int, int]]
) -> str:
    """Build the `startingOffsets` option, which must list exactly the existing partitions.

    Partitions without a committed offset start at the latest offset.
    """
    committed_offsets = {
        (topic, partition): offset for topic, partition, offset in positions
    }
    starting_offsets: dict[str, dict[str, int]] = {}
    for topic, partition in sorted(partitions):
        starting_offsets.setdefault(topic, {})[str(partition)] = committed_offsets.get(
            (topic, partition), LATEST_OFFSET
        )
    return json.dumps(starting_offsets) if starting_offsets else "latest"


def broker_partitions(
    spark: SparkSession, options: Mapping[str, str]
) -> list[tuple[str, int]]:
    """List the subscribed (topic, partition) pairs using the AdminClient bundled with the Kafka source."""
    properties = spark._jvm.java.util.Properties()
    for name, value in options.items():
        if name.startswith("kafka."):
            properties.put(name.removeprefix("kafka."), value)
    admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(properties)
    try:
        existing_topics = [
            name
            for name in options["subscribe"].split(",")
            if name in admin.listTopics().names().get()
        ]
        metadata = admin.describeTopics(existing_topics).allTopicNames().get()
        return [
            (name, partition.partition())
            for name in existing_topics
            for partition in metadata[name].partitions()
        ]
    finally:
        admin.close()


def to_messages(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the `messages` schema.

    `arrival_time` is the timestamp of the trigger that reads the record, which Spark stores in the checkpoint.
    It already marks the end of the batch, so count this stream by trigger time.
    """
    return kafka_df.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("record_time"),
        F.col("timestampType").alias("timestamp_type"),
        F.current_timestamp().alias("arrival_time"),
    )


def stream_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream messages from Kafka. The `spark-sql-kafka-0-10` package must be on the classpath."""
    return to_messages(spark.readStream.format("kafka").options(**options).load())
