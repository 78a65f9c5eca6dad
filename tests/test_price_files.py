"""Tests comparing delivered file parsing with Python's CSV reader. All data is synthetic."""

import random
from collections import namedtuple
from datetime import datetime

from graincast.operators.price_files import (
    audit_deliveries,
    rejects,
    split_records,
    parse_typed_records,
)
from graincast.sources.inputs import DELIVERY_COLUMNS, to_ddl_schema
from graincast.sources.literals import create_literal_df
from tests.support.brute_force import load_files
from tests.support.tables import assert_same_rows

Delivery = namedtuple("Delivery", DELIVERY_COLUMNS)

HEADERS = [
    "Date",
    "County",
    "Commodity_Classification",
    "Wholesale",
    "Remarks",
    "Market",
]
FIELD_FRAGMENTS = [
    "2025-01-06",
    "40",
    "a",
    "é",
    "\N{EAR OF MAIZE}",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\\",
]


def make_deliveries(spark, contents):
    files = [
        Delivery(file_id, "proxy", f"{file_id}.csv", content, datetime(2025, 1, 1))
        for file_id, content in enumerate(contents)
    ]
    return files, create_literal_df(spark, files, to_ddl_schema(DELIVERY_COLUMNS))


def generate_random_csv(rng):
    def random_value():
        return "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randint(0, 3)))

    def format_field(value):
        must_quote = any(char in value for char in ',"\n')
        return (
            '"' + value.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.2
            else value
        )

    header = rng.sample(HEADERS, rng.choice([5, 6, 6]))
    field_counts = rng.choices(
        [len(header), 0, 1, 7], weights=[9, 1, 1, 1], k=rng.randint(0, 12)
    )
    records = [[random_value() for _ in range(n_fields)] for n_fields in field_counts]
    line_ending = rng.choice(["\n", "\r\n"])
    lines = (",".join(map(format_field, record)) for record in [header, *records])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def test_parsing_random_well_formed_files_matches_csv_reader(spark):
    rng = random.Random(4)
    files, deliveries = make_deliveries(
        spark, [generate_random_csv(rng) for _ in range(400)]
    )
    expected_records, expected_audit = load_files(files)
    assert_same_rows(parse_typed_records(split_records(deliveries)), expected_records)
    assert_same_rows(audit_deliveries(deliveries), expected_audit)


def test_stray_quote_does_not_affect_subsequent_records(spark):
    header = ",".join(HEADERS[:4])
    valid_record = "2025-01-06,B,White_Maize,41"
    malformed = [
        '2025-01-06,5" bag,White_Maize,40',
        '2025-01-06,"never closed,White_Maize,40',
    ]
    _, deliveries = make_deliveries(
        spark, [f"{header}\n{record}\n{valid_record}\n" for record in malformed]
    )
    expected = [(0, '5" bag'), (0, "B"), (1, "B")]
    assert_same_rows(
        parse_typed_records(split_records(deliveries)).select("file_id", "county"),
        expected,
    )
    rejected_df = rejects(split_records(deliveries)).select(
        "file_id", "reason", "detail"
    )
    assert_same_rows(rejected_df, [(1, "broken_quoting", malformed[1])])
