"""DuckDB SQL fragments shared by the plans' reference queries.

The queries favour simplicity over speed, so that they verify the plans independently rather than
mirror their implementation. Timestamps are returned as timezone-naive UTC.
"""

from tillwatch.schemas import RECORD_SCHEMA

DISTINCT_TRANSACTIONS = "(SELECT DISTINCT * FROM card_transactions)"

LATEST_SERVED_ROWS = """(
    SELECT * FROM served_log WHERE trx_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY write_seq DESC) = 1
)"""

HOME_DISTANCE = """sqrt(
    (x_client_coordinate - x_terminal_coordinate) * (x_client_coordinate - x_terminal_coordinate)
    + (y_client_coordinate - y_terminal_coordinate) * (y_client_coordinate - y_terminal_coordinate)
)"""

CARDHOLDER_LOCATIONS = """(
    SELECT * FROM cardholders
    WHERE isfinite(x_client_coordinate) AND isfinite(y_client_coordinate)
)"""

TERMINAL_LOCATIONS = """(
    SELECT *, x_terminal_coordinate AS x, y_terminal_coordinate AS y FROM terminals
    WHERE isfinite(x_terminal_coordinate) AND isfinite(y_terminal_coordinate)
)"""

NEARBY_PAIRS = f"""(
    SELECT client_id, terminal_id, {HOME_DISTANCE} AS distance
    FROM {CARDHOLDER_LOCATIONS} JOIN {TERMINAL_LOCATIONS} ON {HOME_DISTANCE} < 5
)"""

ASSIGNED_DRAFTS = f"""(
    SELECT d.*, terminal_id, candidates::INT AS candidates
    FROM purchase_drafts d JOIN (
        SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY terminal_id) - 1 AS position,
            count(*) OVER (PARTITION BY client_id) AS candidates
        FROM {NEARBY_PAIRS}
    ) USING (client_id)
    WHERE ('0x' || substr(md5('near:0:' || draft_id), 1, 13))::BIGINT % candidates = position
)"""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def valid_json_or_null(text: str) -> str:
    """Return the text if it is strictly valid JSON, else null.

    Rejects NaN and trailing commas, which DuckDB's ``json_valid`` accepts.
    """
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"(CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END)"


def extract_last_json_value(key: str) -> str:
    """Extract the last value for ``key`` in ``doc`` as text. DuckDB's JSON paths return the first."""
    position = f"list_position(list_reverse(json_keys(doc)), '{key}')"
    return f"list_reverse(json_extract_string(doc, '$.*'))[{position}]"


MESSAGE_OBJECTS = f"""(
    SELECT msg_offset, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS doc
    FROM (SELECT msg_offset, {valid_json_or_null("try(decode(msg_value))")} AS body FROM topic_messages)
)"""


def finite_or_null(value: str) -> str:
    """Return the value, or null if it is not finite."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def night(timestamp: str) -> str:
    """Return the night flag for a timestamp: 1 before 07:00 UTC, else 0."""
    return f"(hour({to_utc(timestamp)}) < 7)::INT"


def parse_timestamp(text: str) -> str:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a timestamp, returning null if it is invalid."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"(CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END)"


def format_epoch_millis(millis: str) -> str:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss``, or null outside years 1 to 9999."""
    valid_millis = f"CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN {millis} END"
    return f"strftime(epoch_ms({valid_millis}), '%Y-%m-%d %H:%M:%S')"


def listed(alias: str, entity: str, watchlist: str | None = None) -> str:
    """Check whether the terminal or client in ``alias`` is watchlisted on the transaction day."""
    watch_days = {"terminal": 28, "client": 14}[entity]
    return f"""EXISTS (
        SELECT 1 FROM {watchlist or entity + "_watchlist"} w WHERE w.{entity}_id = {alias}.{entity}_id
        AND {alias}.trx_days >= w.start_day AND {alias}.trx_days < w.start_day::BIGINT + {watch_days}
    )"""


def is_large_amount(threshold: int = 300) -> str:
    """Check whether the amount is finite and above the threshold."""
    return f"coalesce({finite_or_null('trx_amount')} > {threshold}, false)"


def member(key: str, dtype: str) -> str:
    """Extract ``key`` from ``doc`` if it is a JSON number that fits ``dtype``, else null."""
    json_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'" if dtype == "double" else "'BIGINT', 'UBIGINT'"
    )
    value = finite_or_null(f"try_cast(json_extract_string(doc, '$.{key}') AS {dtype})")
    return f"(CASE WHEN json_type(doc, '$.{key}') IN ({json_types}) THEN {value} END)"


DECODED_MESSAGES = f"""(
    SELECT msg_offset, doc IS NOT NULL AS readable,
        {", ".join(f"{member(field.upper(), dtype)} AS {field}" for field, dtype in RECORD_SCHEMA.items())},
        try_cast(json_extract_string(doc, '$."@timestamp"') AS TIMESTAMP) AS ingested_at
    FROM {MESSAGE_OBJECTS}
)"""


def split_csv_fields(line: str) -> str:
    """Split a CSV line into a list of fields, stripping enclosing quotes."""
    fields = f"""regexp_extract_all({line} || ',', '("[^"]*"|[^,]*),', 1)"""
    return (
        f"""list_transform({fields}, lambda f: regexp_replace(f, '^"(.*)"$', '\\1'))"""
    )


def parse_record_leniently(fields: str) -> str:
    """Parse the string list ``fields`` into the eight typed columns of a record."""

    def parse_number(text: str, dtype: str) -> str:
        value = finite_or_null(f"try_cast({text} AS DOUBLE)")
        if dtype != "double":
            value = f"try_cast(trunc(try_cast({text} AS DECIMAL(38, 18))) AS {dtype})"
        return f"CASE WHEN regexp_full_match({text}, ' *{DECIMAL_PATTERN} *') THEN {value} END"

    return ", ".join(
        f"{parse_number(f'{fields}[{position}]', dtype)} AS {field}"
        for position, (field, dtype) in enumerate(RECORD_SCHEMA.items(), start=1)
    )
