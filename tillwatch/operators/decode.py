"""Parse raw lines, request bodies and topic messages into typed records.

Feeds come from external producers and are parsed leniently: ``" 12.7 "`` becomes the integer 12.
Topic messages and training files are parsed strictly, because a type mismatch there indicates
corruption. Unparseable input is returned as a flagged row rather than dropped.

An *ingest row* is a typed record with its ``source_id``, ``line_no``, ``line_format``,
``ingested_at`` and ``text_bytes``. Invalid rows also have ``problem`` and ``raw_text`` set.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    get,
    length,
    lit,
    ltrim,
    min_by,
    nullif,
    octet_length,
    posexplode,
    rtrim,
    sort_array,
    struct,
    substr,
    to_json,
    try_validate_utf8,
    when,
)

from tillwatch.functions import documents, text
from tillwatch.functions.numbers import (
    ColumnOrName,
    any_of,
    floor_div,
    null_to_false,
    null_to_zero,
)
from tillwatch.operators.enrich import with_ingest_time
from tillwatch.operators.layout import restore_columns, with_computed
from tillwatch.operators.ordering import SeriesSpec, with_running_totals
from tillwatch.schemas import (
    CURRENT_FIELD_NAMES,
    HISTORY_SCHEMA,
    INGEST_TIME_FIELD,
    LEGACY_FIELD_NAMES,
    MASKED_FIELD_NAMES,
    RECORD_SCHEMA,
    ColumnTypes,
)
from tillwatch.session import get_shuffle_partitions
from tillwatch.workspace import stash

# Long records are assembled from chunks of this many lines, which are concatenated in parallel.
_LINES_PER_CHUNK = 4096

# Records from a request body are distributed across tasks in chunks of this size.
_RECORDS_PER_CHUNK = 1024


def detect_format(
    df: DataFrame, column: str = "line_text", output_column: str = "line_format"
) -> DataFrame:
    """Add a format column: ``json`` for text in braces, otherwise ``csv`` (including for nulls)."""
    is_json = col(column).startswith("{") & col(column).endswith("}")
    return df.withColumn(output_column, when(is_json, "json").otherwise("csv"))


def assemble_records(lines: DataFrame, *carried: str) -> DataFrame:
    """Concatenate each source's lines into records; a line starting with ``{`` begins a new one.

    The ``carried`` columns are taken from a record's first line. Lines are read and shuffled once,
    in chunks. Only the first and last fragment of a chunk may need merging across chunks.
    """
    is_record_start = col("record_text").startswith("{")
    chunk_window = Window.partitionBy("source_id", "run")
    sorted_parts = sort_array(collect_list(struct("first_line_no", "record_text")))
    record_aggs = [
        F.min("first_line_no").alias("first_line_no"),
        F.sum("line_count").alias("line_count"),
        array_join(sorted_parts["record_text"], "\n").alias("record_text"),
        *[min_by(name, "first_line_no").alias(name) for name in carried],
    ]
    chunked_lines = lines.select(
        "source_id",
        floor_div("line_no", _LINES_PER_CHUNK).alias("run"),
        col("line_no").alias("first_line_no"),
        lit(1).alias("line_count"),
        coalesce("line_text", lit("")).alias("record_text"),
        *carried,
    )
    fragments = stash(
        chunked_lines.withColumn(
            "openers",
            count_if(is_record_start).over(chunk_window.orderBy("first_line_no")),
        )
        .withColumn(
            "at_end",
            col("openers").isin(0, count_if(is_record_start).over(chunk_window)),
        )
        .groupBy("source_id", "run", "openers", "at_end")
        .agg(*record_aggs)
        .drop("run", "openers")
    )
    boundary_fragments = with_running_totals(
        fragments.where("at_end"),
        SeriesSpec(
            keys=["source_id"], order=["first_line_no"], row_id=["first_line_no"]
        ),
        {"openers": is_record_start.cast("int")},
    )
    merged = (
        boundary_fragments.groupBy("source_id", "running_openers")
        .agg(*record_aggs)
        .drop("running_openers")
    )
    records = fragments.where("NOT at_end").drop("at_end").unionByName(merged)
    return detect_format(records, "record_text", "record_format")


def collapse_multiline_records(lines: DataFrame) -> DataFrame:
    """Collapse each record to one row at its first line number, trimming trailing whitespace."""
    return assemble_records(lines, "received_at").select(
        "source_id",
        col("first_line_no").alias("line_no"),
        "received_at",
        rtrim("record_text", lit(" \t\r\n")).alias("line_text"),
    )


def parse_json_lines(
    df: DataFrame, line: ColumnOrName, field_names: Iterable[str]
) -> DataFrame:
    """Add ``json``, a struct of the given fields as strings; null if the line is not an object."""
    return with_computed(df, {"json": documents.members(line, field_names)})


def parse_csv_lines(
    df: DataFrame, line: ColumnOrName, field_names: Iterable[str]
) -> DataFrame:
    """Add ``csv``, a struct of fields mapped by position, and ``right_width``, a field count check.

    Empty and missing fields are null, and extra fields are ignored.
    """
    tokenised = with_computed(df, {"csv": text.split_csv_line(line)})
    fields = [
        nullif(get("csv", i), lit("")).alias(name) for i, name in enumerate(field_names)
    ]
    field_count_matches = null_to_false(array_size("csv") == len(fields))
    return tokenised.withColumns(
        {"csv": struct(*fields), "right_width": field_count_matches}
    )


def coerce_types(df: DataFrame, schema: ColumnTypes = RECORD_SCHEMA) -> DataFrame:
    """Leniently cast string columns to the schema's numeric types; invalid values become null."""
    return with_computed(
        df,
        {
            name: text.parse_number_lenient(col(name), dtype)
            for name, dtype in schema.items()
        },
    )


def feed_records(
    lines: DataFrame, accept_json: bool = True, carried: Iterable[str] = ()
) -> DataFrame:
    """Parse a feed of JSON objects and eight-field CSV lines into one ingest row per line.

    JSON fields may use masked or current names. The ``carried`` columns are passed through.
    """
    if accept_json:
        classified = detect_format(lines)
    else:
        classified = lines.withColumn("line_format", lit("csv"))
    is_json = col("line_format") == "json"
    field_names = [*MASKED_FIELD_NAMES.values(), *CURRENT_FIELD_NAMES.values()]
    parsed = parse_json_lines(classified, when(is_json, col("line_text")), field_names)
    parsed = parse_csv_lines(parsed, when(~is_json, col("line_text")), RECORD_SCHEMA)
    json, csv = col("json"), col("csv")
    fields = {
        field: coalesce(
            json[MASKED_FIELD_NAMES[field]],
            json[CURRENT_FIELD_NAMES[field]],
            csv[field],
        )
        for field in RECORD_SCHEMA
    }
    error_reason = (
        when(col("line_text").isNull(), "missing_line")
        .when(is_json & json.isNull(), "invalid_json")
        .when(~is_json & ~col("right_width"), "wrong_field_count")
    )
    extracted = parsed.withColumns({**fields, "text_bytes": text_bytes()})
    return _build_ingest_rows(extracted, error_reason, col("line_text"), *carried)


def text_bytes(column: str = "line_text") -> Column:
    """Return the UTF-8 byte length of a string column, or 0 for null."""
    return null_to_zero(octet_length(column))


def parse_multiline_records(lines: DataFrame) -> DataFrame:
    """Return valid multiline JSON records as ingest rows, numbered by their first line.

    Line-by-line ingestion quarantines these records. A record ends at its closing brace, and any
    text before the next record goes in ``leftover_text``. Records that are complete on their first
    line are excluded, since line-by-line ingestion has already handled them.
    """
    full_text = col("line_text")
    record = col("record")
    leading_object = nullif(documents.extract_leading_object(full_text), lit(""))
    candidates = collapse_multiline_records(lines).where(
        full_text.startswith("{") & full_text.contains("\n")
    )
    trailing_text = ltrim(substr(full_text, length(record) + 1), lit(" \t\r\n"))
    multiline_records = (
        with_computed(candidates, {"record": coalesce(leading_object, full_text)})
        .where(record.contains("\n"))
        .withColumns(
            {"leftover_text": nullif(trailing_text, lit("")), "line_text": record}
        )
    )
    return feed_records(multiline_records, carried=["leftover_text"]).where(
        col("problem").isNull()
    )


def payload_records(payloads: DataFrame) -> DataFrame:
    """Return one ingest row per object in the request bodies, and one per unparseable body.

    A body is a JSON array of masked records, or a single record. Each body must be split by a
    single task, so its records are then repartitioned across all tasks.
    """
    num_partitions = get_shuffle_partitions(payloads.sparkSession)
    chunk_id = floor_div("line_no", _RECORDS_PER_CHUNK)
    masked = _parse_payload_objects(payloads).repartition(
        num_partitions, "source_id", chunk_id
    )
    return _build_ingest_rows(
        restore_columns(masked.select("*", "json.*", lit("json").alias("line_format"))),
        when(col("json").isNull(), "invalid_body"),
        col("raw_text"),
    )


def _parse_payload_objects(payloads: DataFrame) -> DataFrame:
    """Explode payloads into one ``json`` struct per object, with ``raw_text`` for invalid input."""

    def is_missing_id(json: Column) -> Column:
        return text.parse_number_lenient(
            json[MASKED_FIELD_NAMES["trx_id"]], RECORD_SCHEMA["trx_id"]
        ).isNull()

    parsed = with_computed(
        payloads, {"objects": documents.objects("body", MASKED_FIELD_NAMES.values())}
    )
    raw_objects = when(
        exists("objects", is_missing_id), documents.extract_raw_objects("body")
    )
    bodies = parsed.select(
        col("delivery_id").alias("source_id"),
        "received_at",
        text_bytes("body").alias("text_bytes"),
        coalesce("objects", array(lit(None))).alias("json"),
        when(col("objects").isNull(), array("body"))
        .otherwise(coalesce(raw_objects, array()))
        .alias("written"),
    )
    exploded_objects = posexplode(arrays_zip("json", "written")).alias(
        "line_no", "object"
    )
    json = col("object.json")
    return bodies.select(
        "source_id", "received_at", "text_bytes", exploded_objects
    ).select(
        "source_id",
        "line_no",
        "received_at",
        when(col("line_no") == 0, col("text_bytes")).alias("text_bytes"),
        json,
        when(is_missing_id(json), coalesce("object.written", to_json(json))).alias(
            "raw_text"
        ),
    )


def _build_ingest_rows(
    df: DataFrame, error_reason: Column, raw_text: Column, *carried: str
) -> DataFrame:
    typed = coerce_types(with_ingest_time(df, col("received_at")))
    error_reason = error_reason.when(col("trx_id").isNull(), "missing_id")
    return typed.select(
        "source_id",
        "line_no",
        "line_format",
        *RECORD_SCHEMA,
        "ingested_at",
        error_reason.alias("problem"),
        when(error_reason.isNotNull(), raw_text).alias("raw_text"),
        "text_bytes",
        *carried,
    )


def parse_history_records(lines: DataFrame) -> DataFrame:
    """Strictly parse lines from training files, flagging invalid ones as ``malformed``.

    ``right_width`` distinguishes an unparseable field from an incorrect field count.
    """
    csv = col("csv")
    typed = with_computed(
        parse_csv_lines(lines, "line_text", HISTORY_SCHEMA),
        {
            name: text.parse_value_strict(csv[name], dtype)
            for name, dtype in HISTORY_SCHEMA.items()
        },
    )
    has_parse_error = any_of(
        csv[name].isNotNull() & col(name).isNull() for name in HISTORY_SCHEMA
    )
    return typed.select(
        *HISTORY_SCHEMA,
        (~col("right_width") | has_parse_error).alias("malformed"),
        "right_width",
    )


def decode_messages(
    messages: DataFrame, schema: ColumnTypes = RECORD_SCHEMA
) -> DataFrame:
    """Add ``readable``, the schema's fields and ``ingested_at`` from the JSON in ``msg_value``.

    A field that is missing or has the wrong type becomes null without affecting the others.
    """
    name_mapping = {field: CURRENT_FIELD_NAMES[field] for field in schema}
    parsed = _parse_message_fields(
        messages, [*name_mapping.values(), INGEST_TIME_FIELD]
    )
    json = col("json")
    fields = _cast_fields(
        {field: json[name] for field, name in name_mapping.items()}, schema
    )
    return with_computed(parsed, {"readable": json.isNotNull(), **fields}).drop("json")


def message_status(required_fields: Iterable[str]) -> Column:
    """Classify a message as ``unreadable``, ``incomplete`` (a required field is null) or ``ok``."""
    is_incomplete = any_of(col(field).isNull() for field in required_fields)
    return (
        when(~col("readable"), "unreadable")
        .when(is_incomplete, "incomplete")
        .otherwise("ok")
    )


def recover_messages(messages: DataFrame) -> DataFrame:
    """Decode messages that have a legacy or masked id field instead of the current one.

    The ``naming`` column records which naming scheme was detected.
    """
    current_id_field = CURRENT_FIELD_NAMES["trx_id"]
    field_names = [
        current_id_field,
        *LEGACY_FIELD_NAMES.values(),
        *MASKED_FIELD_NAMES.values(),
        INGEST_TIME_FIELD,
    ]
    json = col("json")

    def has_id(name_mapping: Mapping[str, str]) -> Column:
        return documents.cast_tagged_field(
            json[name_mapping["trx_id"]], "bigint"
        ).isNotNull()

    recoverable = (
        _parse_message_fields(messages, field_names)
        .where(json[current_id_field].isNull())
        .withColumn(
            "naming",
            when(has_id(LEGACY_FIELD_NAMES), "legacy").when(
                has_id(MASKED_FIELD_NAMES), "masked"
            ),
        )
        .where(col("naming").isNotNull())
    )
    is_legacy = col("naming") == "legacy"
    tagged_fields = {
        field: when(is_legacy, json[LEGACY_FIELD_NAMES[field]]).otherwise(
            json[MASKED_FIELD_NAMES[field]]
        )
        for field in RECORD_SCHEMA
    }
    return with_computed(recoverable, _cast_fields(tagged_fields, RECORD_SCHEMA)).drop(
        "json"
    )


def _parse_message_fields(messages: DataFrame, field_names: Iterable[str]) -> DataFrame:
    body = try_validate_utf8(col("msg_value").cast("string"))
    return with_computed(
        messages, {"json": documents.parse_tagged_fields(body, field_names)}
    )


def _cast_fields(
    tagged_fields: Mapping[str, Column], schema: ColumnTypes
) -> dict[str, Column]:
    fields = {
        field: documents.cast_tagged_field(tagged_fields[field], dtype)
        for field, dtype in schema.items()
    }
    ingested_at = documents.cast_tagged_field(
        col("json")[INGEST_TIME_FIELD], "timestamp"
    )
    return {**fields, "ingested_at": ingested_at}
