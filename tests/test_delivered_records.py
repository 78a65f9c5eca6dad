"""Tests for whole-file, split and incremental reads of deliveries. All files are synthetic."""

import gzip
import os
import random

import pytest

from graincast.operators.price_files import (
    infer_column_types,
    split_records,
    union_deliveries,
)
from graincast.plans.ingest import run_ingest
from graincast.sources import delivered_records
from graincast.sources.inputs import read_counties, read_delivery_folder
from graincast.streaming.deliveries import start_folder_ingest
from graincast.streaming.runner import StreamRun
from tests.support.csv_records import (
    make_csv_with_remarks,
    generate_malformed_csv,
    parse_records_sequentially,
)
from tests.support.tables import assert_same_rows

HEADER = b"Date,County,Commodity_Classification,Wholesale\n"
RECORD = b"2025-01-06,A,White_Maize,40\n"
EDGE_CASE_FILES = {
    "no_bytes.csv": b"",
    "empty_lines.csv": b"\n\r\n\n",
    "header_only.csv": HEADER,
    "marked.csv": b"\xef\xbb\xbf\r\n" + (HEADER + RECORD * 3).replace(b"\n", b"\r\n"),
    "blanks.csv": HEADER + b"\n \n" + RECORD.replace(b"\n", b"\r\r\n") + RECORD.strip(),
    "ragged.csv": HEADER + b"1,2\n" + RECORD + b"1,2,3,4,5\n",
    "quoted.csv": HEADER + RECORD.replace(b"A", b'"A\r\n\n""B"","') * 9,
    "latin.csv": HEADER + RECORD.replace(b"A", b"B\xe9a") + RECORD,
    "other_price.csv": HEADER.replace(b"Wholesale", b"Retail") + RECORD * 2,
    "packed.csv.gz": gzip.compress(HEADER + RECORD * 50),
    "packed_nothing.csv.gz": gzip.compress(b""),
    "week=2/a b+%20[1]{x,y}*?.csv": HEADER + RECORD,
}


def deliver(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


@pytest.fixture
def large_above(monkeypatch, configure):
    """Return a function that sets the large-file threshold and the split size, in bytes."""

    def set_size_limits(threshold_bytes, split_bytes):
        monkeypatch.setattr(delivered_records, "MAX_WHOLE_BYTES", threshold_bytes)
        configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})

    return set_size_limits


@pytest.mark.parametrize("read", [split_records, infer_column_types])
def test_split_read_matches_whole_file_read(spark, tmp_path, large_above, read):
    deliveries = read_delivery_folder(
        spark, deliver(tmp_path, EDGE_CASE_FILES), "proxy"
    )
    whole_file_rows = read(deliveries).collect()
    n_headerless = 0 if read is split_records else 3
    assert (
        len({row.file_id for row in whole_file_rows})
        == len(EDGE_CASE_FILES) - n_headerless
    )
    large_above(0, split_bytes=64)
    assert_same_rows(read(deliveries), whole_file_rows)


def test_record_numbers_in_large_malformed_files_match_sequential_read(
    spark, tmp_path, large_above
):
    rng = random.Random(7)
    texts = [generate_malformed_csv(rng, rng.choice([20, 300])) for _ in range(12)]
    sizes = sorted(map(len, texts))
    large_above((sizes[0] + sizes[-1]) // 2, split_bytes=100)
    deliver(
        tmp_path,
        {f"{file_no}.csv": text.encode() for file_no, text in enumerate(texts)},
    )
    expected = [
        (record_no, record if fields is None or len(fields) > 3 else None)
        for text in texts
        for record_no, (record, fields) in list(
            enumerate(parse_records_sequentially(text))
        )[1:]
    ]
    records = union_deliveries(read_delivery_folder(spark, tmp_path, "proxy"))
    assert_same_rows(records.select("record_no", "detail"), expected)


def test_batch_and_streaming_ingest_load_large_and_small_files(
    spark, tmp_path, large_above
):
    large_above(1000, split_bytes=8000)
    large_csv = make_csv_with_remarks('"5 inch', '"two\nlines"').encode()
    folder = deliver(
        tmp_path / "in", {"large [1].csv": large_csv, "small [1].csv": HEADER + RECORD}
    )
    deliveries = read_delivery_folder(spark, folder, "proxy")
    records, quarantine = run_ingest(
        spark, deliveries=deliveries, output_dir=tmp_path / "out"
    )
    expected = [(1, 40.0), *((price + 1, float(price)) for price in range(1, 1003))]
    assert_same_rows(records.select("record_no", "price"), expected)
    assert_same_rows(quarantine.select("record_no", "reason"), [(1, "broken_quoting")])

    run = StreamRun(tmp_path / "run")
    weekly = start_folder_ingest(
        spark, folder, "proxy", read_counties(spark, ["A"]), run
    ).wait()
    assert weekly.first().n_rows == 1003


def test_does_not_reopen_ingested_file(spark, tmp_path):
    folder = deliver(tmp_path / "in", {"old.csv.gz": gzip.compress(HEADER + RECORD)})

    def ingest():
        deliveries = read_delivery_folder(spark, folder, "proxy")
        return run_ingest(
            spark, deliveries=deliveries, output_dir=tmp_path / "out"
        ).records

    assert ingest().count() == 1
    # Corrupt the file but restore its mtime, so it counts as the same delivery and fails if reread.
    original_stat = (folder / "old.csv.gz").stat()
    deliver(folder, {"old.csv.gz": b"not packed", "new.csv": HEADER + RECORD * 2})
    os.utime(
        folder / "old.csv.gz", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    assert ingest().count() == 3
