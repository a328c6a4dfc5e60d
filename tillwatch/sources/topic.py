"""Readers and writers for the message topic between ingestion and scoring.

A topic is either a ``kafka://host:port/name`` URI or a directory of message files. Both provide
``msg_value`` and a ``msg_position`` that increases with message order. A file-based topic has a
single partition, with ``msg_partition`` 0.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    to_json,
    unix_micros,
)

from tillwatch.operators.layout import restore_columns
from tillwatch.schemas import MESSAGE_FIELD_NAMES, RECORD_SCHEMA, to_ddl
from tillwatch.sources.storage import Folder
from tillwatch.sources.tables import (
    TriggerConfig,
    file_stream_reader,
    read_parts,
    repartition_if_small_file,
    stream_path,
)

# Schema of a file-based topic. Broker archives set msg_offset; our own writers set msg_position.
MESSAGE_SCHEMA = {
    "msg_offset": "bigint",
    "msg_position": "array<bigint>",
    "msg_key": "string",
    "msg_value": "binary",
    "msg_source": "string",
    "msg_format": "string",
}

# Default message limit per core for each micro-batch when processing a Kafka backlog.
_BATCH_MESSAGES_PER_CORE = 1_000_000

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def kafka_options(topic: str, topic_option_key: str) -> dict[str, str] | None:
    """Parse a ``kafka://`` URI and its query string into connector options; None if not Kafka."""
    url = urlsplit(topic)
    if url.scheme != "kafka":
        return None
    return {
        "kafka.bootstrap.servers": url.netloc,
        topic_option_key: url.path.strip("/"),
        **dict(parse_qsl(url.query)),
    }


def encode_messages(
    records_df: DataFrame, position: Column, source_col: str, format_col: str
) -> DataFrame:
    """Serialise each record as a JSON message with the current field names and source metadata."""
    payload = struct(
        *[
            col(field).alias(wire_name)
            for field, wire_name in MESSAGE_FIELD_NAMES.items()
        ]
    )
    return records_df.select(
        position.alias("msg_position"),
        col("trx_id").cast("string").alias("msg_key"),
        to_json(payload, _JSON_OPTIONS).cast("binary").alias("msg_value"),
        col(source_col).cast("string").alias("msg_source"),
        col(format_col).alias("msg_format"),
    )


def decode_trusted_messages(messages_df: DataFrame) -> DataFrame:
    """Deserialise the output of ``encode_messages``, which needs no strict validation."""
    column_types = {**RECORD_SCHEMA, "ingested_at": "timestamp"}
    schema = to_ddl(
        {
            MESSAGE_FIELD_NAMES[field]: data_type
            for field, data_type in column_types.items()
        }
    )
    payload = from_json(col("msg_value").cast("string"), schema, _JSON_OPTIONS)
    parsed_df = messages_df.select(
        "msg_position", "msg_source", "msg_format", payload.alias("body")
    )
    return restore_columns(
        parsed_df.select("*", "body.*").drop("body"), MESSAGE_FIELD_NAMES
    )


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, partitioned by key and sorted by position."""
    headers = [
        struct(lit(name).alias("key"), col(f"msg_{name}").cast("binary").alias("value"))
        for name in ("source", "format")
    ]
    return (
        messages_df.repartition("msg_key")
        .sortWithinPartitions("msg_position")
        .select(
            col("msg_key").alias("key"),
            col("msg_value").alias("value"),
            array(*headers).alias("headers"),
        )
    )


def kafka_reader_options(topic: str, cores: int) -> dict[str, str] | None:
    """Return reader ``kafka_options``, with defaults that bound batch size and use all cores."""
    defaults = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(cores * _BATCH_MESSAGES_PER_CORE),
        "minPartitions": str(cores),
    }
    options = kafka_options(topic, "subscribe")
    return options and defaults | options


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages whose ``msg_position`` sorts by timestamp first.

    Offsets alone are insufficient: an unkeyed correction can be sent to any partition.
    """
    position = array(
        unix_micros("timestamp"), "offset", col("partition").cast("bigint")
    )
    return kafka_df.select(
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        position.alias("msg_position"),
        col("value").alias("msg_value"),
    )


def create_topic(spark: SparkSession, topic: str) -> None:
    """Create a file-based topic's directory so consumers can start before the first message."""
    if not kafka_options(topic, "topic"):
        Folder(spark, topic).create()


def write_topic(
    messages_df: DataFrame, topic: str, part_name: str, topic_format: str = "parquet"
) -> None:
    """Publish messages exactly once per ``part_name`` to files, or at least once to Kafka."""
    if options := kafka_options(topic, "topic"):
        to_kafka_rows(messages_df).write.format("kafka").options(**options).save()
    else:
        Folder(messages_df.sparkSession, topic).publish(
            part_name, messages_df.write.format(topic_format).save
        )


def read_topic(
    spark: SparkSession,
    topic: str,
    topic_format: str = "parquet",
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream a topic from its earliest message."""
    if options := kafka_reader_options(topic, spark.sparkContext.defaultParallelism):
        return from_kafka_rows(
            spark.readStream.format("kafka").options(**options).load()
        )
    raw_df = file_stream_reader(spark, pace).load(
        stream_path(spark, topic),
        topic_format,
        to_ddl(MESSAGE_SCHEMA),
        recursiveFileLookup=True,
    )
    position = coalesce("msg_position", array("msg_offset")).alias("msg_position")
    messages_df = raw_df.select(
        lit(0).alias("msg_partition"), "msg_offset", position, "msg_value"
    )
    return repartition_if_small_file(messages_df, topic)


def scan_topic(
    spark: SparkSession, topic: str, topic_format: str = "parquet"
) -> DataFrame:
    """Batch-read all messages currently in a file-based topic."""
    return read_parts(spark, topic, to_ddl(MESSAGE_SCHEMA), topic_format)
