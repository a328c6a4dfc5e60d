"""Tests for Kafka and Elasticsearch connector inputs and outputs. Hostnames are placeholders."""

from tests.support import create_df, rows
from tests.tables import at, write_tables
from tillwatch.schemas import SERVED_SCHEMA, to_ddl
from tillwatch.sources import topic
from tillwatch.sources.feeds import preview
from tillwatch.sources.served_store import open_store
from tillwatch.sources.tables import stream_table


def test_parses_kafka_url_into_connector_options():
    url = "kafka://a.example:9092,b.example:9092/payments?maxOffsetsPerTrigger=500"
    assert topic.kafka_options(url, "subscribe") == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "payments",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.kafka_options("hdfs:///topics/payments", "subscribe") is None


def test_kafka_messages_are_ordered_within_key(spark):
    messages = [
        (None, [position], "7", bytes([position]), "a.csv", "csv")
        for position in (3, 1, 2)
    ]
    kafka_df = topic.to_kafka_rows(
        create_df(spark, to_ddl(topic.MESSAGE_SCHEMA), messages).repartition(3)
    )
    assert dict(kafka_df.dtypes)["headers"] == "array<struct<key:string,value:binary>>"
    assert rows(kafka_df.select("key", "value")) == [
        ("7", b"\x01"),
        ("7", b"\x02"),
        ("7", b"\x03"),
    ]


def test_kafka_reader_uses_default_batch_limit_and_parallelism_unless_overridden():
    options = topic.kafka_reader_options(
        "kafka://a.example:9092/payments?minPartitions=3", cores=8
    )
    assert (options["maxOffsetsPerTrigger"], options["minPartitions"]) == (
        "8000000",
        "3",
    )
    assert (
        topic.kafka_reader_options("kafka://a.example:9092/payments", 8)[
            "minPartitions"
        ]
        == "8"
    )


def test_newer_message_on_another_partition_is_latest_despite_lower_offset(spark):
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    kafka_df = create_df(
        spark, schema, [(b"old", 0, 900, at(0)), (b"new", 1, 5, at(1))]
    )
    latest = (
        topic.from_kafka_rows(kafka_df).orderBy("msg_position", ascending=False).first()
    )
    assert (latest.msg_value, latest.msg_partition, latest.msg_offset) == (b"new", 1, 5)


def test_elasticsearch_store_builds_one_document_per_transaction_with_wire_field_names(
    spark,
):
    url = "elasticsearch://search.example:9200/payments?es.net.ssl=true"
    index = open_store(spark, url, SERVED_SCHEMA)
    assert index.options == {
        "es.nodes": "search.example:9200",
        "es.resource": "payments",
        "es.mapping.id": "TRX_ID",
        "es.mapping.version": "msg_version",
        "es.mapping.version.type": "external_gte",
        "es.mapping.exclude": "msg_version",
        "es.write.rest.error.handlers": "es",
        "es.write.rest.error.handler.es.client.resource": "payments-refused",
        "es.net.ssl": "true",
    }
    writes = [
        (1, None, 7, 8, amount, 0, 0, None, 1.0, [n])
        for n, amount in [(2, 6.0), (1, 5.0)]
    ]
    (document,) = index.documents(
        create_df(spark, to_ddl(index.layout), writes)
    ).collect()
    assert (document["TRX_AMOUNT"], document["@timestamp"], len(document)) == (
        6.0,
        None,
        10,
    )
    assert document["msg_version"] == 2


def test_preview_prints_stream_rows(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path, client_watchlist=[(5, 123456)])
    preview(stream_table(spark, input_dir, "client_watchlist"))
    assert "123456" in capsys.readouterr().out
