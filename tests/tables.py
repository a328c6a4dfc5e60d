"""Builders for small test input tables. All values, including malformed text, are synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwatch.schemas import (
    CURRENT_FIELD_NAMES,
    HISTORY_SCHEMA,
    LEGACY_FIELD_NAMES,
    MASKED_FIELD_NAMES,
    RECORD_SCHEMA,
    TABLES,
)

START = datetime(2024, 7, 2, tzinfo=UTC)

# External events have timestamps without a time zone.
TABLE_SCHEMAS = {**TABLES, "events": {**TABLES["events"], "ts": "timestamp_ntz"}}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def write_tables(data_dir: Path, **tables: Sequence[dict | tuple]) -> str:
    """Append one Parquet file to each named table in ``data_dir``. Missing columns are null."""
    for name, rows in tables.items():
        column_types = TABLE_SCHEMAS[name]
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        )
        records = [
            row if isinstance(row, dict) else dict(zip(column_types, row))
            for row in rows
        ]
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), part_file)
    return str(data_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate all tables with boundary values, nulls, duplicates and skewed keys.

    About a third of the rows share one hot key.
    """
    generator = _EdgeCaseRowGenerator(seed)
    tables = {name: getattr(generator, name)() for name in TABLE_SCHEMAS}
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _EdgeCaseRowGenerator(random.Random):
    def mostly(self, default, *alternatives, share=0.15):
        return self.choice(alternatives) if self.random() < share else default

    def client(self):
        client_id = self.mostly(self.randrange(-3, 40), 3, share=0.35)
        return self.mostly(client_id, None, 2**40, share=0.05)

    def terminal(self):
        return self.mostly(
            self.mostly(self.randrange(80), 17, share=0.35), None, -9, share=0.05
        )

    def amount(self):
        typical = round(self.expovariate(1 / 90), 2)
        edge_cases = [
            None,
            nan,
            inf,
            -inf,
            0.0,
            -0.0,
            -12.5,
            10.0,
            120.0,
            300.0,
            300.01,
            0.125,
            2.675,
        ]
        return self.mostly(typical, *edge_cases, share=0.25)

    def place(self):
        typical = (self.randrange(-12, 13) * 1.0, self.randrange(-8, 9) * 1.0)
        edge_cases = [(None, 1.0), (nan, 1.0), (2.0, inf), (0.0, -0.0), (3.0, 4.0)]
        edge_cases += [(1e9, -1e9), (60.5, 7.25)]
        return self.mostly(typical, *edge_cases, share=0.3)

    def purchase(self, trx_id):
        day = self.mostly(self.randrange(190), 150, 151, 152, 160, 189, -1, share=0.5)
        boundary_seconds = [0, 60, 60.5, 61, 600, 600.000001, 1800, 1801, 25199, 25200]
        second = self.mostly(self.randrange(86400), *boundary_seconds, share=0.6)
        elapsed = day * 86400 + second
        return {
            "trx_id": trx_id,
            "trx_datetime": self.mostly(at(elapsed), None, share=0.04),
            "client_id": self.client(),
            "terminal_id": self.terminal(),
            "trx_amount": self.mostly(self.amount(), 19.99, share=0.3),
            "trx_seconds": self.mostly(
                int(elapsed // 1), None, -(2**63), 5, share=0.05
            ),
            "trx_days": self.mostly(day, None, day - 1, -(2**31), share=0.05),
        }

    def cardholders(self):
        return [
            (
                client,
                *self.place(),
                self.amount(),
                self.mostly(20.0, 0.0, None, nan),
                1.5,
            )
            for client in range(-3, 36)
        ]

    def terminals(self):
        return [(terminal, *self.place()) for terminal in [*range(75), 2**62]]

    def card_transactions(self):
        ids = [*range(-5, 900), 2**63 - 1, -(2**63)]
        rows = [
            {**self.purchase(n), "posted_at": at(self.randrange(3) * 7e6 - 0.5)}
            for n in ids
        ]
        return rows + self.choices(rows, k=60) + [rows[7]] * 300

    def purchase_drafts(self):
        return [
            (
                draft_id,
                self.client(),
                self.mostly(self.randrange(190), None, -1, 2**31 - 1, -(2**31), 30000),
                self.mostly(
                    self.randrange(86400), None, 0, 1, -1, 86399, 86400, share=0.3
                ),
                self.mostly(self.amount(), 12.345, 12.355, 1e20, -0.001, 0.005),
            )
            for draft_id in range(-3, 300)
        ]

    def _watchlist(self, generate_id):
        edge_case_days = [None, 124, 138, 151, 152, 162, 180, -20, 2**31 - 1, -(2**31)]
        days = (
            self.mostly(self.randrange(190), *edge_case_days, share=0.5)
            for _ in range(70)
        )
        rows = [(day, generate_id()) for day in days]
        return rows + rows[:8]

    def terminal_watchlist(self):
        return self._watchlist(self.terminal)

    def client_watchlist(self):
        return self._watchlist(self.client)

    def labelled_history(self):
        rows = [self.purchase(trx_id) for trx_id in range(700)]
        for row in rows:
            is_fraud = self.random() < (0.5 if (row["trx_amount"] or 0) > 150 else 0.15)
            row["is_fraud"] = self.mostly(
                float(is_fraud), None, nan, 0.5, 2.0, -0.0, share=0.1
            )
            row["fraud_scenario"] = self.choice([None, 0, 1, 2, 3])
            row["on_night"] = self.choice([None, 0, 1])
        return rows

    def served_log(self):
        edge_case_times = [
            None,
            "",
            "2024-02-30 10:00:00",
            "2024-7-2 10:00:00",
            "2024-07-02 24:00:00",
        ]
        edge_case_times += [
            "2024-03-10 02:30:00",
            "2024-07-02T10:00:00",
            "2024-07-02 10:00:00.5",
        ]
        rows = []
        for i in range(800):
            timestamp = at(self.choice([0, 1, 40]) * 86400 + self.randrange(86400))
            is_duplicate = rows and self.random() < 0.2
            values = {
                "trx_id": self.mostly(
                    self.mostly(self.randrange(300, 800), 5, share=0.35), None
                ),
                "trx_datetime": self.mostly(
                    f"{timestamp:%Y-%m-%d %H:%M:%S}", *edge_case_times
                ),
                "client_id": self.client(),
                "terminal_id": self.terminal(),
                "trx_amount": self.amount(),
                "trx_seconds": self.mostly(i, None),
                "on_night": self.choice([0, 0, 1, None, 2]),
                "ingested_at": self.mostly(timestamp, None),
                "prediction": self.mostly(self.choice([0.0, 1.0]), None, nan, 0.5, inf),
            }
            write_metadata = {"write_seq": 2**60 + 3 * i, "batch_id": i // 199}
            rows.append({**(rows[-1] if is_duplicate else values), **write_metadata})
        return rows

    def events(self):
        edge_case_props = [
            None,
            "",
            "{",
            '{"k": "7"}',
            '{"k": 7.0}',
            '{"K": 7}',
            '{"k": 7} x',
            "[7]",
        ]
        edge_case_props += [
            '{"k": 9223372036854775808}',
            '{"k": -9223372036854775808}',
            "{'k': 7}",
        ]
        edge_case_times = [
            None,
            datetime(2023, 12, 31, 23, 59, 59, 999999),
            datetime(2024, 3, 10, 2, 30),
        ]
        return [
            (
                i % 90,
                self.mostly(
                    datetime(2024, 1, 2, i % 24, 59, 59, 5), *edge_case_times, share=0.3
                ),
                self.client(),
                self.amount(),
                self.mostly(f'{{"k": {i}}}', *edge_case_props, share=0.5),
            )
            for i in range(120)
        ]

    def _numbers(self):
        trx_id = self.mostly(self.randrange(200), 5, share=0.3)
        millis = self.mostly(
            1719878400000 + self.randrange(10**10), -1, 1710037800999, 2**62
        )
        amount = round(self.expovariate(1 / 90), 2)
        values = [trx_id, millis, self.randrange(40), self.randrange(80), amount, 7]
        return [
            str(value)
            for value in (*values, self.choice([0, 1, 0.0, 1.0]), self.randrange(2))
        ]

    def _object(self, *field_mappings, **extra_fields):
        edge_cases = [
            "null",
            "true",
            '"12"',
            '" -12.7 "',
            "12.7",
            "-0.5",
            "1e2",
            '"1E+2"',
            '"NaN"',
            '""',
        ]
        edge_cases += [
            '"1d"',
            '"0x10"',
            '"١٢"',
            "[1]",
            '{"a":1}',
            "9223372036854775808",
            "2147483648",
        ]
        members = [
            f'"{name}":{self.mostly(value, *edge_cases, share=0.08)}'
            for name, value in zip(
                self.choice(field_mappings).values(), self._numbers(), strict=True
            )
            if self.random() > 0.03
        ]
        members += [
            f"{json.dumps(name)}:{json.dumps(value)}"
            for name, value in extra_fields.items()
        ]
        self.shuffle(members)
        return "{" + ",".join([*members, '"v0":1,"note":"é,}"']) + "}"

    def _damaged(self, text):
        corrupted = [
            text[:-5],
            text + " ",
            text * 2,
            text + "]",
            text.replace('"', "'"),
            f"[{text}]",
        ]
        return self.mostly(
            text, *corrupted, None, "", "{}", "null", "plain words", share=0.25
        )

    def _csv(self, values):
        edge_cases = [
            "",
            " 12 ",
            '"12"',
            '"1,5"',
            "+3",
            "12.7",
            "-.5",
            "1e2",
            "7.",
            "1e400",
            "NaN",
            "x",
        ]
        fields = [
            self.mostly(value, *edge_cases, "9223372036854775808", share=0.06)
            for value in values
        ]
        line = ",".join(fields)
        return self.mostly(
            line, line + ",", line + ",9", ",".join(fields[:-1]), "", " ", "# note"
        )

    def wire_payloads(self):
        def generate_body():
            records = [
                self._object(MASKED_FIELD_NAMES) for _ in range(self.randrange(8))
            ]
            array = "[" + ",\n".join(records) + "]"
            mixed_array = (
                "[" + ",".join([*records, self.choice(["1", "null", "[]"])]) + "]"
            )
            return self._damaged(
                self.mostly(array, self._object(MASKED_FIELD_NAMES), mixed_array)
            )

        return [
            (delivery_id, at(delivery_id + 0.000123), generate_body())
            for delivery_id in range(120)
        ]

    def feed_lines(self):
        def generate_line():
            record = self._object(MASKED_FIELD_NAMES, CURRENT_FIELD_NAMES)
            mixed_name_record = self._object(
                {**MASKED_FIELD_NAMES, "trx_id": "TRX_ID"}, V0=None
            )
            return self.choice(
                [self._csv(self._numbers()), self._damaged(record), mixed_name_record]
            )

        sources = [self.mostly(self.randrange(8), 2, share=0.3) for _ in range(500)]
        lines = [(source, generate_line()) for source in sources]
        for _ in range(30):
            multiline_record = self._object(MASKED_FIELD_NAMES).replace(
                ',"V', ',\n  "V', self.randrange(4)
            )
            multiline_record += self.mostly("", "\n", "\n# note")
            lines += [(8, text) for text in multiline_record.split("\n")]
        return [
            (source, line_no, "file" if source % 2 else "http", at(source), text)
            for line_no, (source, text) in enumerate(lines, start=1)
        ]

    def sender_fixes(self):
        def generate_correction():
            record = self.choice(
                [",".join(self._numbers()), self._object(MASKED_FIELD_NAMES)]
            )
            return self.mostly(
                record, f" [{record}] ", record.replace(",", ";"), None, "", share=0.6
            )

        line_keys = [
            (self.choice([2, 2, 3, None]), self.randrange(1, 300)) for _ in range(600)
        ]
        return [
            (i, at(i), *key, generate_correction()) for i, key in enumerate(line_keys)
        ]

    def history_lines(self):
        def generate_line(line_no):
            fields = dict(zip(RECORD_SCHEMA, self._numbers(), strict=True))
            fields["trx_datetime"] = self.mostly(
                "2024-03-10 02:30:00", "2024-02-30 00:00:00"
            )
            header = ",".join(HISTORY_SCHEMA).upper()
            data_line = self._csv([fields.get(name, "1") for name in HISTORY_SCHEMA])
            return (
                header if line_no == 1 else self.mostly(data_line, header, share=0.02)
            )

        return [
            (file_id, line_no, generate_line(line_no))
            for file_id in range(3)
            for line_no in range(1, 120)
        ]

    def topic_messages(self):
        def generate_payload():
            timestamp = self.mostly("2024-07-02T23:59:00.123Z", "unknown", None, 5)
            field_mappings = [CURRENT_FIELD_NAMES] * 4 + [
                LEGACY_FIELD_NAMES,
                MASKED_FIELD_NAMES,
            ]
            text = self._damaged(
                self._object(*field_mappings, **{"@timestamp": timestamp})
            )
            if not text:
                return self.choice([None, b""])
            return self.mostly(
                text.encode(), text.encode("latin-1", "replace"), share=0.05
            )

        return [(7 * i, at(i), generate_payload()) for i in range(500)]
