"""Tests for file discovery across all folder readers. All data is synthetic."""

import bz2
import gzip
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from graincast.errors import InputError
from graincast.plans.ingest import run_ingest, run_stack_folder
from graincast.sources.csv_files import read_csv
from graincast.sources.csv_folders import EmptyFileWatcher
from graincast.sources.filesystem import Location
from graincast.sources.inputs import read_counties, read_delivery_folder, read_feed
from graincast.streaming.deliveries import start_folder_ingest
from graincast.streaming.runner import StreamRun
from tests.support.tables import assert_same_rows


def make_price_csv(price):
    header = "Date,County,Commodity_Classification,Wholesale"
    return f"{header}\n2025-01-06,A,White_Maize,{price}\n".encode()


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


DATA_FILES = {
    "a.csv": make_price_csv(1),
    "2025/b.csv": make_price_csv(2),
    "2025/week 2/C.CSV.gz": gzip.compress(make_price_csv(3)),
    "year=2024/d.csv.bz2": bz2.compress(make_price_csv(4)),
    "export.csv/part-0.csv": make_price_csv(5),
}
NON_DATA_FILES = {
    "a.csv.bak": make_price_csv(10),
    "a.csv~": make_price_csv(11),
    "README.txt": b"Prices per kg\nAsk before changing them\n",
}
HIDDEN_FILES = {
    "_drafts/e.csv": make_price_csv(12),
    ".sync/f.csv": make_price_csv(13),
    "._a.csv": b"\0\5",
}

READERS = {
    "text": lambda spark, path, out: read_csv(spark, path),
    "dates": lambda spark, path, out: read_csv(spark, path, ["Date"]).filter(
        "year(Date) = 2025"
    ),
    "types": lambda spark, path, out: read_csv(spark, path, infer_types=True),
    "pattern": lambda spark, path, out: read_csv(spark, path / "[!_.]*"),
    "feed": lambda spark, path, out: read_feed(spark, path),
    "stack": lambda spark, path, out: run_stack_folder(
        spark, folder=path, output_dir=out
    ),
    "ingest": lambda spark, path, out: run_ingest(
        spark, deliveries=read_delivery_folder(spark, path, "proxy"), output_dir=out
    ).as_feed("proxy"),
}


@pytest.fixture
def inbox(tmp_path):
    return write_files(tmp_path / "in box", DATA_FILES | NON_DATA_FILES | HIDDEN_FILES)


def prices(rows):
    return sorted(float(price) for (price,) in rows.select("wholesale").collect())


@pytest.mark.parametrize("reader", READERS)
def test_readers_recursively_load_only_csv_files(spark, inbox, tmp_path, reader):
    df = READERS[reader](spark, inbox, tmp_path / "out")
    assert prices(df) == [1, 2, 3, 4, 5]
    assert "Prices per kg" not in df.columns


def test_stream_reads_same_files_as_batch(spark, inbox, tmp_path):
    counties = read_counties(spark, ["A"])
    run = StreamRun(tmp_path / "run")
    weekly = start_folder_ingest(spark, inbox, "proxy", counties, run).wait()
    assert weekly.select("n_rows", "price").collect() == [(5, 3.0)]


@pytest.mark.parametrize("reader", READERS)
def test_zip_archive_raises_instead_of_being_skipped(spark, inbox, tmp_path, reader):
    write_files(inbox, {"2025/late.csv.zip": b"PK"})
    with pytest.raises(InputError, match="late.csv.zip must be unpacked"):
        READERS[reader](spark, inbox, tmp_path / "out")


@pytest.mark.parametrize("codec", ["lz4", "snappy", "deflate"])
def test_reads_files_compressed_by_spark(spark, inbox, tmp_path, codec):
    read_csv(spark, inbox / "a.csv").write.csv(
        str(tmp_path / "t"), header=True, compression=codec
    )
    assert prices(read_feed(spark, tmp_path / "t")) == [1]


def test_reads_zstandard_files(spark, tmp_path):
    compressed = pytest.importorskip("zstandard").compress(make_price_csv(6))
    assert prices(
        read_feed(spark, write_files(tmp_path, {"a.csv.zst": compressed}))
    ) == [6]


def test_reads_explicitly_named_file_regardless_of_extension(spark, inbox):
    assert prices(read_csv(spark, inbox / "a.csv.bak")) == [10]
    assert prices(read_feed(spark, inbox / "*.bak")) == [10]
    assert prices(read_csv(spark, inbox / "a.csv*")) == [1]
    assert prices(read_feed(spark, inbox / "*.csv")) == [1, 5]


def test_feed_accepts_csv_or_parquet_but_rejects_mixed_formats(spark, tmp_path):
    csv_dir = write_files(
        tmp_path / "feed", {"2025/01/a.csv": make_price_csv(7), **NON_DATA_FILES}
    )
    read_feed(spark, csv_dir).write.partitionBy("county").parquet(
        str(tmp_path / "table")
    )
    assert prices(read_feed(spark, tmp_path / "table")) == [7]
    pq.write_table(read_feed(spark, csv_dir).toArrow(), tmp_path / "000000_0")
    assert prices(read_feed(spark, tmp_path / "000000_0")) == [7]
    with pytest.raises(InputError, match="mixes two formats"):
        read_feed(spark, tmp_path)


def test_rejects_folder_without_csv_files(spark, tmp_path):
    with pytest.raises(InputError, match=r"named \*\.csv"):
        read_csv(spark, write_files(tmp_path, NON_DATA_FILES))


def test_stack_job_reports_every_non_hidden_file(spark, tmp_path):
    files = {
        "a.csv": b'x,y\n1,2\n3\n4,5,6\n7,"8\n',
        "sub dir/b.csv": b'y,x\n1,"5 inch\n2,3\n4,6"\n',
        "head.csv": b"x,y\n",
        "notes.txt": b"x,y\n9,9\n",
    }
    out = tmp_path / "out"
    combined = run_stack_folder(
        spark, folder=write_files(tmp_path / "in", files), output_dir=out
    )
    assert combined.count() == 3
    report = spark.read.parquet(str(out / "files")).collect()
    expected = [
        ("a.csv", "csv", 21, 4, 2, 1, 0),
        ("b.csv", "csv", 23, 1, 0, 0, 1),
        ("head.csv", "csv", 4, 0, 0, 0, 0),
        ("notes.txt", "other", 8, 0, 0, 0, 0),
    ]
    assert_same_rows(
        [(row.file.rpartition("/")[2], *row[1:]) for row in report], expected
    )


def test_date_columns_use_per_column_formats_and_must_exist(spark, tmp_path):
    text = b"Sold,Paid\n2025-01-06 08:30:00,07/01/2025\n06/01/2025,2025-01-08\n"
    folder = write_files(tmp_path, {"2025/a.csv": text})
    df = read_csv(spark, folder, {"sold": (), "PAID": ["dd/MM/yyyy", "yyyy-MM-dd"]})
    assert df.columns == ["Sold", "Paid"]
    expected = [
        (datetime(2025, 1, 6, 8, 30), datetime(2025, 1, 7)),
        (None, datetime(2025, 1, 8)),
    ]
    assert_same_rows(df, expected)
    with pytest.raises(InputError, match=r"date columns \['Date'\]"):
        read_csv(spark, folder, ["Date"])


def test_empty_file_watcher_fetches_metadata_only_for_new_files(
    spark, inbox, monkeypatch
):
    calls, size_and_time = [], Location.size_and_time

    def size_and_time_spy(file):
        calls.append(file.name)
        return size_and_time(file)

    monkeypatch.setattr(Location, "size_and_time", size_and_time_spy)
    watcher = EmptyFileWatcher(
        spark, write_files(inbox, {"50% é.csv": b"", "_drafts/no.csv": b""})
    )
    assert (
        [row.file_name for row in watcher.take_new().collect()]
        == calls
        == ["50% é.csv"]
    )
    write_files(
        inbox,
        {"2026/full.csv": make_price_csv(6), "2026/none.csv": b"", "none.txt": b""},
    )
    assert [row.file_name for row in watcher.take_new().collect()] == ["none.csv"]
    assert watcher.take_new().isEmpty()
    assert calls == ["50% é.csv", "full.csv", "none.csv"]
    write_files(inbox, {"2026/late.csv.xz": b"packed"})
    with pytest.raises(InputError, match="late.csv.xz must be unpacked"):
        watcher.take_new()
