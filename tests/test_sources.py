"""Tests for input readers, output publishing, scratch space and stored tables."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from graincast.errors import InputError, OutputError
from graincast.operators.releases import conform_releases
from graincast.sources import inputs, scratch, stored_tables
from graincast.sources.csv_files import read_csv
from graincast.sources.filesystem import Location
from graincast.sources.literals import create_literal_df
from graincast.sources.publishing import (
    is_published,
    publish_csv,
    publish_csv_file,
    publish_table,
)
from graincast.sources.stored_tables import BatchTable, KeyedTable
from tests.support.builders import fail_once
from tests.support.tables import assert_same_rows

SCHEMA = "name string, price double"


@pytest.fixture
def prices(spark):
    return lambda **prices_by_name: create_literal_df(
        spark, prices_by_name.items(), SCHEMA
    )


def test_csv_feed_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "trades.csv"
    path.write_text(
        "\N{ZERO WIDTH NO-BREAK SPACE}WholeSale,Note,County,Date,Commodity_Classification\r\n"
        '41.5,"two\nlines, ""quoted""", Alder ,2025-01-06,White_Maize\r\n',
        encoding="utf-8",
    )
    assert inputs.read_feed(spark, path).first().asDict() == {
        "wholesale": "41.5",
        "Note": 'two\nlines, "quoted"',
        "county": " Alder ",
        "price_date": "2025-01-06",
        "commodity_classification": "White_Maize",
    }
    assert read_csv(spark, path, date_columns=["Date"]).first().Date == datetime(
        2025, 1, 6
    )


def test_error_identifies_missing_input_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="proxy feed cannot be found"):
        inputs.read_feed(spark, tmp_path / "absent.csv", "proxy")
    (tmp_path / "short.csv").write_text("Date,County,Commodity_Classification\n")
    with pytest.raises(InputError, match=r"columns \['wholesale'\]"):
        inputs.read_feed(spark, tmp_path / "short.csv")


def test_optional_column_names_are_case_insensitive(spark, tmp_path):
    (tmp_path / "releases.csv").write_text(
        "WEEK,County,AvgPricePerBag,BagSizeKg,AvgPricePerKg,Published_At\n"
        "2025-02,Alder,,,99,2025-01-14 08:00:00\n2025-02,Alder,,,38,2025-01-15 08:00:00\n"
    )
    releases = conform_releases(inputs.read_releases(spark, tmp_path / "releases.csv"))
    assert releases.select("price", "published_at").collect() == [
        (38, datetime(2025, 1, 15, 8))
    ]

    (tmp_path / "template.csv").write_text(
        "ID,Target_RMSE,Target_MAE,Row_Order\nb,0,0,10\na,0,0,9"
    )
    template = inputs.read_template(spark, tmp_path / "template.csv")
    assert [row.id for row in template.orderBy("row_order").collect()] == ["a", "b"]
    template.drop("row_order").write.parquet(str(tmp_path / "unnumbered"))
    file_order_df = inputs.read_template(spark, tmp_path / "unnumbered").orderBy(
        "row_order"
    )
    assert [row.id for row in file_order_df.collect()] == ["b", "a"]


def test_csv_output_round_trips_exactly(spark, tmp_path):
    names = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "back\\slash",
        "two\nlines",
        "#Évry",
    ]
    rows = list(
        zip(names, [0.1 + 0.2, None, 1e-300, -1e22, 1 / 3, 0.0, 40.0], strict=True)
    )
    assert_same_rows(
        publish_csv(create_literal_df(spark, rows, SCHEMA), tmp_path / "out"), rows
    )
    assert (
        publish_csv(create_literal_df(spark, [], SCHEMA), tmp_path / "out").collect()
        == []
    )


def test_publish_replaces_output_and_archives_previous_version(spark, tmp_path, prices):
    publish_table(prices(a=1, b=2), tmp_path / "out")
    assert publish_table(prices(c=3), tmp_path / "out").collect() == [("c", 3)]
    (archived_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(archived_path)).count() == 2


def test_failed_write_preserves_published_output(spark, tmp_path, prices):
    publish_table(prices(a=1), tmp_path / "out")
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('lost'), 'x') AS name"
    )
    with pytest.raises(Exception, match="lost"):
        publish_table(failing_df, tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [("a", 1)]


def is_move_into_place(source, destination):
    return "_drafts" in str(source) and "_drafts" not in str(destination)


def test_publish_recovers_from_crash_between_renames(
    spark, tmp_path, prices, monkeypatch
):
    publish_table(prices(a=1), tmp_path / "out")
    fail_once(monkeypatch, Location, "move_to", when=is_move_into_place)
    with pytest.raises(RuntimeError):
        publish_table(prices(b=2), tmp_path / "out")
    assert not (tmp_path / "out").exists()
    assert is_published(spark, tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [("b", 2)]


def test_single_csv_file_is_fully_replaced_on_retry_after_crash(
    tmp_path, prices, monkeypatch
):
    path = tmp_path / "prices.csv"
    assert publish_csv_file(prices(), path).collect() == []
    fail_once(monkeypatch, Location, "move_to", when=is_move_into_place)
    with pytest.raises(RuntimeError):
        publish_csv_file(prices(a=1, b=2), path)
    assert publish_csv_file(prices(a=1, b=2), path).count() == 2
    assert path.read_text() == "name,price\na,1.0\nb,2.0\n"
    with pytest.raises(OutputError, match="is a folder"):
        publish_csv_file(prices(), tmp_path)


def test_publish_does_not_overwrite_unmanaged_paths(tmp_path, prices):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(OutputError, match="not an earlier output"):
            publish_table(prices(a=1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_uses_shared_folder_and_scope_removes_only_its_own_folders(spark):
    def to_local_path(folder):
        return Path(folder.removeprefix("file:"))

    unscoped_path = to_local_path(scratch.scratch_folder(spark))
    with scratch.scratch_scope():
        scoped_path = to_local_path(scratch.scratch_folder(spark))
        assert scoped_path.exists()
    assert unscoped_path.parent == to_local_path(scratch.get_shared_folder(spark))
    assert unscoped_path.exists() and not scoped_path.exists()


def test_cluster_requires_configured_shared_folder():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(OutputError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_compaction_preserves_latest_upsert_per_key(
    spark, tmp_path, prices, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["name"])
    expected = {}
    batches = [{"a": 1, "b": 2}, {"b": 3, "c": 5}, {"b": None}, {"a": 6}, {}, {"c": 7}]
    for batch_id, changes in enumerate(batches):
        assert dict(table.read().collect()) == expected
        table.upsert(prices(**changes), batch=batch_id)
        expected |= changes

    reopened = KeyedTable(spark, tmp_path, SCHEMA, ["name"])
    assert sorted(reopened.read().collect()) == sorted(expected.items())
    assert len(reopened.live_folders()) == 3
    assert [reopened.has_batch(batch_id) for batch_id in (0, 4, 6)] == [
        True,
        True,
        False,
    ]


def test_compaction_rewrites_only_changed_partition(
    spark, tmp_path, prices, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["name"], partition="length(name)")
    table.upsert(prices(a=0, b=0, cold=9))
    for price in range(1, 6):
        table.upsert(prices(a=price))
    assert dict(table.read().collect()) == {"a": 5, "b": 0, "cold": 9}
    assert len(list(tmp_path.glob("data/*/part=4"))) == 1
    assert len(table.live_folders()) == 3


def test_crash_during_upsert_leaves_table_unchanged(
    spark, tmp_path, prices, monkeypatch
):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["name"])
    table.replace(prices(a=1))
    fail_once(monkeypatch, Location, "move_to")
    with pytest.raises(RuntimeError):
        table.upsert(prices(a=2, b=3), batch="second")
    assert (table.read().collect(), table.has_batch("second")) == ([("a", 1)], False)


def test_rewriting_batch_overwrites_only_its_rows(spark, tmp_path, prices):
    table = BatchTable(spark, tmp_path / "table", SCHEMA)
    assert table.read().collect() == []
    for batch_id, batch_df in [(0, prices(a=1)), (1, prices(b=2)), (1, prices(c=3))]:
        table.write(batch_df, batch_id)
    assert sorted(table.read().collect()) == [("a", 1), ("c", 3)]
    parquet_df = spark.read.parquet(str(tmp_path / "table"))
    assert sorted(parquet_df.collect()) == [("a", 1, 0), ("c", 3, 1)]
