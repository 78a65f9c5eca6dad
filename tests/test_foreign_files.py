"""Files with bad encodings or missing columns alongside valid files. All data is synthetic."""

import pytest

from graincast.errors import InputError
from graincast.plans.ingest import run_ingest, run_stack_deliveries
from graincast.sources.csv_files import CsvFiles, read_csv
from graincast.sources.inputs import read_delivery_folder, read_feed
from tests.support.tables import assert_same_rows

HEADER = "Date,County,Commodity_Classification,Wholesale\n"
PLAIN = "2024-01-01,Ada,White_Maize,1\n"
ACCENTED = "2024-01-01,Béa,White_Maize,2\n"
GARBLED = ACCENTED.replace("é", "\N{REPLACEMENT CHARACTER}")


@pytest.fixture
def beside_a_sound_file(tmp_path):
    """Return a function that writes the given bytes to ``other.csv`` next to a valid feed file."""

    def write(content):
        folder = tmp_path / "feed"
        folder.mkdir()
        (folder / "sound.csv").write_bytes((HEADER + ACCENTED).encode())
        (folder / "other.csv").write_bytes(content)
        return folder

    return write


@pytest.mark.parametrize(
    "first", [PLAIN, PLAIN.replace("White_Maize", '"White\nMaize"')]
)
def test_invalid_utf8_rejects_and_reports_only_the_affected_record(
    spark, beside_a_sound_file, first
):
    folder = beside_a_sound_file((HEADER + first + ACCENTED + PLAIN).encode("latin-1"))
    with pytest.raises(InputError, match="Record 2 of .*other.csv has bad encoding"):
        read_feed(spark, folder)
    files = CsvFiles(spark, folder)
    assert_same_rows(files.rows().select("County"), [("Ada",), ("Ada",), ("Béa",)])
    assert_same_rows(
        files.rejects().drop("file"), [(2, "bad_encoding", GARBLED.strip())]
    )


def test_delivery_jobs_quarantine_invalid_utf8_records(
    spark, beside_a_sound_file, tmp_path
):
    folder = beside_a_sound_file((HEADER + PLAIN + ACCENTED).encode("latin-1"))
    deliveries = read_delivery_folder(spark, folder, "proxy")
    ingested = run_ingest(spark, deliveries=deliveries, output_dir=tmp_path / "typed")
    raw_df = run_stack_deliveries(
        spark, deliveries=deliveries, output_dir=tmp_path / "raw"
    )
    raw_quarantine_df = spark.read.parquet(
        str(tmp_path / "raw" / "quarantine" / "records")
    )
    for records_df, quarantine_df in (ingested, (raw_df, raw_quarantine_df)):
        assert_same_rows(records_df.select("county"), [("Ada",), ("Béa",)])
        assert_same_rows(
            quarantine_df.select("record_no", "reason"), [(2, "bad_encoding")]
        )


def test_accepts_replacement_character_in_valid_utf8(spark, beside_a_sound_file):
    assert (
        read_feed(spark, beside_a_sound_file((HEADER + GARBLED).encode())).count() == 2
    )


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-le"])
def test_rejects_file_with_non_utf8_header(spark, beside_a_sound_file, encoding):
    with pytest.raises(InputError, match="other.csv is not UTF-8"):
        read_csv(spark, beside_a_sound_file((HEADER + PLAIN).encode(encoding)))


@pytest.mark.parametrize(
    ("text", "missing"),
    [
        ((HEADER + PLAIN).replace(",", ";"), "'county', "),
        (HEADER.replace("Date", "Day") + PLAIN, "'price_date'"),
        (PLAIN + PLAIN, "'county', "),
        (PLAIN, "'county', "),
    ],
)
def test_validates_required_columns_per_file(spark, beside_a_sound_file, text, missing):
    with pytest.raises(
        InputError, match=rf"other.csv must have the columns \[{missing}"
    ):
        read_feed(spark, beside_a_sound_file(text.encode()))
