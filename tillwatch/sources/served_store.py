"""Serving stores for scored transactions: a file-based upsert table or an Elasticsearch index."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from tillwatch.operators.keys import latest_per_key
from tillwatch.operators.layout import mask_columns
from tillwatch.schemas import MESSAGE_FIELD_NAMES, SERVED_SCHEMA, ColumnTypes
from tillwatch.sources.merge_table import UpsertTable, MergeTable, upsert_by_key


class SearchIndex:
    """An index at ``elasticsearch://host:port/index`` with one document per transaction.

    Requires the Elasticsearch connector for Spark. Query parameters become connector options.

    Documents are versioned by message timestamp or offset, so the index rejects stale updates.
    Rejected documents go to the dead-letter index ``<index>-refused``, along with the reason.
    """

    def __init__(self, target: str, layout: ColumnTypes):
        url = urlsplit(target)
        index = url.path.strip("/")
        self.layout = layout
        self.options = {
            "es.nodes": url.netloc,
            "es.resource": index,
            "es.mapping.id": MESSAGE_FIELD_NAMES["trx_id"],
            "es.mapping.version": "msg_version",
            "es.mapping.version.type": "external_gte",
            "es.mapping.exclude": "msg_version",
            "es.write.rest.error.handlers": "es",
            "es.write.rest.error.handler.es.client.resource": f"{index}-refused",
            **dict(parse_qsl(url.query)),
        }

    def claim(self, writer_id: str) -> None:
        """Accept any writer, since document writes are idempotent."""

    def documents(self, df: DataFrame) -> DataFrame:
        """Return the latest row per transaction, using wire-format field names.

        Deduplicating prevents tasks from racing to write the same document.
        """
        latest_df = latest_per_key(df.select(*self.layout), ["trx_id"], "msg_position")
        versioned_df = latest_df.withColumn("msg_version", get("msg_position", 0))
        return mask_columns(versioned_df.drop("msg_position"), MESSAGE_FIELD_NAMES)

    def add(self, rows: DataFrame, number: int) -> None:
        """Index one batch."""
        writer = self.documents(rows).write.format("org.elasticsearch.spark.sql")
        writer.options(**self.options).mode("append").save()


class WriteLogTable:
    """A serving table materialised from a write log, stored with its rejects under ``base_dir``.

    Each increment is numbered by the last ``write_seq`` it covers, so later runs can resume there.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = {**SERVED_SCHEMA, "write_seq": "bigint"}
        self.table = UpsertTable(
            spark, f"{base_dir}/served", schema, "trx_id", "write_seq"
        )
        self.rejects = MergeTable(
            spark, f"{base_dir}/rejects", schema, lambda df: df.distinct()
        )

    def apply(self, log_df: DataFrame, first_seq: int, last_seq: int) -> None:
        """Idempotently upsert writes ``first_seq`` through ``last_seq`` as one increment."""
        increment_df = log_df.where(col("write_seq").between(first_seq, last_seq))
        upsert_by_key(increment_df, last_seq, self.table, self.rejects)

    def catch_up(self, log_df: DataFrame, num_increments: int) -> None:
        """Apply pending writes in up to ``num_increments`` increments, then compact and vacuum.

        Only recent parts are compacted, so the cost scales with the volume of new writes.
        """
        write_seq = col("write_seq")
        last_applied = self.table.last_number()
        pending_df = (
            log_df if last_applied is None else log_df.where(write_seq > last_applied)
        )
        first_seq, last_seq = pending_df.agg(F.min(write_seq), F.max(write_seq)).first()
        if first_seq is not None:
            step = (last_seq - first_seq) // num_increments + 1
            for start_seq in range(first_seq, last_seq + 1, step):
                self.apply(log_df, start_seq, min(start_seq + step - 1, last_seq))
        self.table.compact_recent()
        self.table.vacuum()

    def read(self) -> DataFrame:
        """Return the latest write for each transaction."""
        return self.table.read().select(*SERVED_SCHEMA)


def open_served_table(
    spark: SparkSession, path: str, layout: ColumnTypes, file_format: str = "parquet"
) -> UpsertTable:
    """Open an upsert table that keeps the row from each transaction's latest message."""
    return UpsertTable(
        spark, path, _with_position_field(layout), "trx_id", "msg_position", file_format
    )


def open_store(
    spark: SparkSession, target: str, layout: ColumnTypes, file_format: str = "parquet"
) -> UpsertTable | SearchIndex:
    """Open an Elasticsearch index or an upsert table, based on the URI scheme of ``target``."""
    if urlsplit(target).scheme == "elasticsearch":
        return SearchIndex(target, _with_position_field(layout))
    return open_served_table(spark, target, layout, file_format)


def _with_position_field(layout: ColumnTypes) -> ColumnTypes:
    return {**layout, "msg_position": "array<bigint>"}
