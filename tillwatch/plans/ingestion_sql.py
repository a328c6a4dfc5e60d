"""DuckDB SQL equivalents of the ingestion plans."""

from tillwatch.plans.sql_fragments import (
    DECODED_MESSAGES,
    MESSAGE_OBJECTS,
    split_csv_fields,
    format_epoch_millis,
    extract_last_json_value,
    parse_record_leniently,
    member,
    to_utc,
    valid_json_or_null,
)
from tillwatch.schemas import (
    CURRENT_FIELD_NAMES,
    LEGACY_FIELD_NAMES,
    MASKED_FIELD_NAMES,
    RECORD_SCHEMA,
    ColumnTypes,
)


def _text_fields_sql(*field_mappings: ColumnTypes) -> str:
    def coalesce_field(field: str) -> str:
        candidates = (
            extract_last_json_value(mapping[field]) for mapping in field_mappings
        )
        return f"coalesce({', '.join(candidates)})"

    return f"[{', '.join(map(coalesce_field, RECORD_SCHEMA))}]"


def _typed_fields_sql(field_mapping: ColumnTypes) -> str:
    return ", ".join(
        f"{member(field_mapping[field], dtype)} AS {field}"
        for field, dtype in RECORD_SCHEMA.items()
    )


PAYLOAD_ROWS = f"""(
    WITH bodies AS (
        SELECT delivery_id, received_at,
            if(json_type(valid) = 'ARRAY', json_extract(valid, '$[*]'), [valid::JSON]) AS elements,
            len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) > 0 AS bad
        FROM (SELECT *, {valid_json_or_null("body")} AS valid FROM wire_payloads)
    ), objects AS (
        SELECT delivery_id, received_at, bad, unnest(if(bad, [NULL], elements)) AS doc FROM bodies
    )
    SELECT delivery_id, {parse_record_leniently("texts")}, {to_utc("received_at")} AS ingested_at,
        CASE WHEN bad THEN 'invalid_body' WHEN trx_id IS NULL THEN 'missing_id' END AS problem
    FROM (SELECT *, {_text_fields_sql(MASKED_FIELD_NAMES)} AS texts FROM objects)
)"""


def _parse_lines_sql(lines_table: str) -> str:
    return f"""(
        WITH routed AS (
            SELECT *, if(line_text LIKE '{{%}}', 'json', 'csv') AS line_format,
                {valid_json_or_null("line_text")} AS doc
            FROM {lines_table}
        ), split AS (
            SELECT *, CASE line_format WHEN 'json' THEN {_text_fields_sql(MASKED_FIELD_NAMES, CURRENT_FIELD_NAMES)}
                ELSE {split_csv_fields("line_text")} END AS texts
            FROM routed
        )
        SELECT source_id, line_no, line_format, {parse_record_leniently("texts")},
            {to_utc("received_at")} AS ingested_at,
            CASE WHEN line_text IS NULL THEN 'missing_line'
                WHEN line_format = 'json' AND doc IS NULL THEN 'invalid_json'
                WHEN len(texts) <> 8 THEN 'wrong_field_count'
                WHEN trx_id IS NULL THEN 'missing_id' END AS problem
        FROM split
    )"""


INGEST_PAYLOAD_STREAM = (
    f"SELECT * EXCLUDE (problem) FROM {PAYLOAD_ROWS} WHERE problem IS NULL"
)

INGEST_FEED_STREAM = f"""
SELECT * EXCLUDE (line_no, problem) FROM {_parse_lines_sql("feed_lines")} WHERE problem IS NULL
"""

_REPAIRED_LINES = f"""(
    SELECT source_id, line_no, received_at, if(fixed_text IS NULL, 'parser', 'sender') AS repair,
        trim(coalesce(fixed_text, own_text), ' ') AS trimmed,
        if(trimmed LIKE '[%]', trimmed[2:-2], trimmed) AS bare,
        if(contains(bare, ','), bare, replace(bare, ';', ',')) AS line_text
    FROM (SELECT * RENAME (line_text AS own_text) FROM feed_lines)
    SEMI JOIN (FROM {_parse_lines_sql("feed_lines")} WHERE problem IS NOT NULL) USING (source_id, line_no)
    LEFT JOIN (
        SELECT source_id, line_no, arg_max(fixed_text, fix_id) AS fixed_text FROM sender_fixes
        WHERE fixed_text IS NOT NULL GROUP BY ALL
    ) USING (source_id, line_no)
)"""

REPLAY_QUARANTINE = f"""
SELECT source_id, line_no, repair, r.* EXCLUDE (source_id, line_no, line_format, problem)
FROM {_parse_lines_sql(_REPAIRED_LINES)} r JOIN {_REPAIRED_LINES} USING (source_id, line_no)
WHERE problem IS NULL
"""

INGEST_OUTCOMES_BY_DAY = f"""
SELECT feed, ingested_at::DATE AS received_date, coalesce(problem, 'published') AS outcome,
    count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY feed, received_date) AS share
FROM (
    SELECT 'wire_payloads' AS feed, ingested_at, problem FROM {PAYLOAD_ROWS}
    UNION ALL SELECT 'feed_lines', ingested_at, problem FROM {_parse_lines_sql("feed_lines")}
)
GROUP BY feed, received_date, outcome
"""

DECODE_TOPIC_MESSAGES = f"""
SELECT msg_offset,
    CASE WHEN NOT readable THEN 'unreadable'
        WHEN trx_id IS NULL OR trx_amount IS NULL OR is_fraud IS NULL THEN 'incomplete'
        ELSE 'ok' END AS status,
    trx_id, {format_epoch_millis("trx_datetime")} AS trx_datetime, client_id, terminal_id, trx_amount,
    trx_seconds, is_fraud, on_night, ingested_at
FROM {DECODED_MESSAGES}
"""

RECOVER_LEGACY_MESSAGES = f"""
WITH misnamed AS (
    SELECT *, {member("TRANSACTION_ID", "bigint")} IS NOT NULL AS is_legacy
    FROM {MESSAGE_OBJECTS} WHERE json_extract_string(doc, '$.TRX_ID') IS NULL
)
SELECT msg_offset, 'legacy' AS naming, {_typed_fields_sql(LEGACY_FIELD_NAMES)} FROM misnamed WHERE is_legacy
UNION ALL SELECT msg_offset, 'masked', {_typed_fields_sql(MASKED_FIELD_NAMES)} FROM misnamed
WHERE NOT is_legacy AND trx_id IS NOT NULL
"""

ASSEMBLE_MULTILINE_RECORDS = """
SELECT source_id, min(line_no) AS first_line_no, count(*) AS line_count,
    string_agg(coalesce(line_text, ''), chr(10) ORDER BY line_no) AS record_text,
    if(record_text LIKE '{%}', 'json', 'csv') AS record_format
FROM (
    SELECT *,
        count(*) FILTER (line_text LIKE '{%') OVER (PARTITION BY source_id ORDER BY line_no) AS n
    FROM feed_lines WHERE channel = 'http'
)
GROUP BY source_id, n
"""

FEED_RESEND_AUDIT = f"""
SELECT trx_id, count(delivery_id) AS payload_records, count(source_id) AS line_records,
    count(DISTINCT trx_amount) AS distinct_amounts,
    min(ingested_at) AS first_received, max(ingested_at) AS last_received
FROM (({INGEST_PAYLOAD_STREAM}) UNION ALL BY NAME ({INGEST_FEED_STREAM}))
GROUP BY trx_id HAVING count(*) > 1
"""

# A record ends on the first line where its braces balance, ignoring braces inside strings.
_MULTILINE_RECORDS = rf"""(
    WITH split AS (
        SELECT source_id, first_line_no AS line_no, string_split(record_text, chr(10)) AS lines,
            list_transform(lines, lambda l: regexp_replace(l, '"([^"\\]|\\.)*"', '', 'g')) AS bare,
            list_transform(
                bare, lambda l: length(replace(l, '}}', '')) - length(replace(l, '{{', ''))
            ) AS steps,
            list_position(list_transform(steps, lambda s, n: list_sum(steps[:n])), 0) AS last_line
        FROM ({ASSEMBLE_MULTILINE_RECORDS}) WHERE record_text LIKE '{{%'
    ), blank AS (SELECT ' ' || chr(9) || chr(10) || chr(13) AS spacing)
    SELECT source_id, line_no, received_at,
        rtrim(array_to_string(lines[:last_line], chr(10)), spacing) AS line_text,
        nullif(trim(array_to_string(lines[last_line + 1:], chr(10)), spacing), '') AS leftover_text
    FROM split JOIN feed_lines USING (source_id, line_no), blank WHERE last_line > 1
)"""

RECOVER_MULTILINE_RECORDS = f"""
SELECT r.* EXCLUDE (line_format, problem), leftover_text
FROM {_parse_lines_sql(_MULTILINE_RECORDS)} r JOIN {_MULTILINE_RECORDS} USING (source_id, line_no)
WHERE problem IS NULL
"""
