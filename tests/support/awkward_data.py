"""Generate a small edge-case dataset. All names, prices and corrupted values are synthetic."""

import math
import random
import unicodedata
from datetime import date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
TIME = pa.timestamp("us")
REAL = pa.float64()
FEED_SCHEMA = pa.schema(
    {
        "county": TEXT,
        "market": TEXT,
        "commodity_classification": TEXT,
        "price_date": TEXT,
        "wholesale": TEXT,
        "received_at": TIME,
    }
)
RELEASE_SCHEMA = pa.schema(
    {
        "week_label": TEXT,
        "county": TEXT,
        "avg_price_per_bag": REAL,
        "bag_size_kg": pa.int32(),
        "avg_price_per_kg": REAL,
        "published_at": TIME,
    }
)
DELIVERY_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "feed": TEXT,
        "file_name": TEXT,
        "csv_text": TEXT,
        "received_at": TIME,
    }
)

HOT_KEY_COUNTY = "Svezokomayn"
REGULAR_COUNTIES = [
    HOT_KEY_COUNTY,
    "Alder",
    "alder",
    "Bré-Nal",
    'O\'Kar, "Upper"',
    "Zeta Ridge",
    "Évry",
    "A_Week_7",
]
EDGE_CASE_COUNTIES = [
    "Constant",
    "Unpriced",
    "One Week",
    "Two Weeks",
    "Stops Early",
    "Trades Only",
    "Silent",
]
REQUESTED_COUNTIES = REGULAR_COUNTIES + EDGE_CASE_COUNTIES
UNREQUESTED_COUNTIES = ["Outland", "Farside"]

BAD_DATES = [
    None,
    "",
    "2025-02-30",
    "2025-1-06",
    "45216",
    "2025-01-06T10:00:00",
    "2025-01-06\n",
]
BAD_DATES += ["2025-01-06 24:00:00", " 2025-01-06", "06/01/2025", "2025-01-06 10:00"]
EDGE_CASE_PRICES = [
    None,
    "",
    "-",
    "NaN",
    "Infinity",
    "1e999",
    "3,420",
    "40d",
    "0x1p5",
    "\t41",
    "41\n",
]
EDGE_CASE_PRICES += ["٤٠", "0", "-3.5", " 41.5 ", "+4e1", "42.", ".5e2", "410"]
OTHER_COMMODITIES = [
    None,
    "",
    "white_maize",
    "White Maize",
    "Yellow_Maize",
    "Dry_White_Maize_2",
]
PADDINGS = [
    "{} ",
    "\t{}",
    "\N{NO-BREAK SPACE}{}\N{IDEOGRAPHIC SPACE}",
    "{}\r\n",
    "{} County",
]

PROXY_DATE_RANGE = (date(2024, 6, 5), date(2025, 7, 31))
TARGET_DATE_RANGE = (date(2024, 7, 15), date(2025, 10, 3))


def write_table(path, rows, schema):
    """Write row tuples to a single Parquet file."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_edge_case_tables(output_dir):
    """Write all seven input tables to ``output_dir``."""
    rng = random.Random(11)
    target_schema = FEED_SCHEMA.remove(1)
    centroid_schema = pa.schema(
        {"county": TEXT, "latitude": REAL, "longitude": REAL, "territory": TEXT}
    )
    template_schema = pa.schema(
        {"id": TEXT, "target_rmse": REAL, "target_mae": REAL, "row_order": pa.int64()}
    )
    for name, rows, schema in [
        ("proxy_prices", _generate_quotes(rng), FEED_SCHEMA),
        (
            "target_prices",
            [(row[0], *row[2:]) for row in _generate_trades(rng)],
            target_schema,
        ),
        ("weekly_releases", _generate_releases(rng), RELEASE_SCHEMA),
        ("price_files", _generate_deliveries(), DELIVERY_SCHEMA),
        (
            "requested_counties",
            [(name,) for name in REQUESTED_COUNTIES],
            pa.schema({"county": TEXT}),
        ),
        ("county_centroids", _generate_centroids(rng), centroid_schema),
        ("forecast_template", _generate_template(), template_schema),
    ]:
        write_table(output_dir / f"{name}.parquet", rows, schema)


def _base_price(county, day):
    return 32 + sum(county.encode()) % 17 + 5 * math.sin(day.toordinal() / 45)


def _generate_feed_rows(rng, county, date_range, count, price=None, markup=0.0):
    def maybe_inject_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.07 else default

    county_variants = [padding.format(county) for padding in PADDINGS]
    county_variants += [
        county.upper(),
        unicodedata.normalize("NFD", county),
        "",
        " ",
        None,
    ]
    rows = []
    for _ in range(count):
        day = date_range[0] + timedelta(
            days=rng.randint(0, (date_range[1] - date_range[0]).days)
        )
        time_suffix = rng.choice(["", "", " 00:00:00", " 23:59:59", " 11:30:05"])
        price_text = f"{_base_price(county, day) + markup + rng.gauss(0, 1.5):.2f}"
        delay_days = maybe_inject_edge_case(rng.choice([0, 1, 2]), [-20, 8, 30, 200])
        row = (
            maybe_inject_edge_case(county, county_variants),
            maybe_inject_edge_case(
                rng.choice(["Gate", "Square"]), [None, "", " Gate\t", "gate"]
            ),
            maybe_inject_edge_case("White_Maize", OTHER_COMMODITIES),
            maybe_inject_edge_case(f"{day}{time_suffix}", BAD_DATES),
            price or maybe_inject_edge_case(price_text, EDGE_CASE_PRICES),
            datetime.combine(
                day + timedelta(days=delay_days), time(rng.choice([0, 9, 17]))
            ),
        )
        rows += [row] * maybe_inject_edge_case(1, [2, 3])
    return rows


def _generate_quotes(rng):
    rows = _generate_feed_rows(rng, HOT_KEY_COUNTY, PROXY_DATE_RANGE, 600)
    for county in REGULAR_COUNTIES + UNREQUESTED_COUNTIES:
        rows += _generate_feed_rows(rng, county, PROXY_DATE_RANGE, 70)
    rows += _generate_feed_rows(rng, "Constant", PROXY_DATE_RANGE, 120, price="40.1")
    rows += _generate_feed_rows(
        rng, "Unpriced", (date(2024, 5, 20), PROXY_DATE_RANGE[1]), 80, price="-"
    )
    rows += _generate_feed_rows(
        rng, "One Week", (date(2025, 3, 3), date(2025, 3, 9)), 4
    )
    rows += _generate_feed_rows(
        rng, "Two Weeks", (date(2024, 12, 23), date(2025, 1, 5)), 8
    )
    rows += _generate_feed_rows(
        rng, "Stops Early", (date(2024, 9, 1), date(2025, 1, 31)), 40
    )
    return rows + _generate_feed_rows(
        rng, "Outland", (date(2024, 1, 1), date(2025, 9, 1)), 20
    )


def _generate_trades(rng):
    rows = _generate_feed_rows(rng, HOT_KEY_COUNTY, TARGET_DATE_RANGE, 300)
    for county in [
        *REGULAR_COUNTIES,
        "Outland",
        "Constant",
        "Unpriced",
        "Stops Early",
        "Trades Only",
    ]:
        rows += _generate_feed_rows(
            rng, county, TARGET_DATE_RANGE, 70, markup=rng.uniform(-6, 6)
        )
    rows += _generate_feed_rows(
        rng, "One Week", (date(2025, 3, 3), date(2025, 3, 9)), 3
    )
    return rows + _generate_feed_rows(
        rng, "Alder", (date(2020, 11, 1), date(2021, 1, 10)), 8
    )


def _generate_releases(rng):
    rows = []
    for week_offset in range(16):
        week_start = date(2025, 9, 22) + timedelta(weeks=week_offset)
        week_label = f"{week_start:%G-%V}"
        published_at = datetime.combine(week_start + timedelta(days=8), time(9))
        for county in rng.sample(REQUESTED_COUNTIES[:-1] + UNREQUESTED_COUNTIES, 12):
            price_per_kg = round(_base_price(county, week_start) + rng.gauss(0, 1), 2)
            row = (
                week_label,
                county,
                price_per_kg * 90,
                90,
                price_per_kg,
                published_at,
            )
            revised_at = published_at + timedelta(weeks=1)
            variants = [
                row,
                (
                    week_label,
                    f"{county}\t",
                    price_per_kg * 90,
                    90,
                    price_per_kg - 2,
                    revised_at,
                ),
                (week_label, county, None, None, price_per_kg + 1, published_at),
                (
                    week_label,
                    county,
                    3000.0,
                    0,
                    rng.choice([None, math.nan, math.inf]),
                    revised_at,
                ),
                (
                    week_label,
                    rng.choice([None, "", " "]),
                    math.nan,
                    50,
                    price_per_kg,
                    published_at,
                ),
                (
                    rng.choice([None, "", "2025-53", "2025-00", "2025-7", "wk 44"]),
                    *row[1:],
                ),
            ]
            rows += [row, *rng.sample(variants, rng.choice([0, 0, 1, 2]))]
    return [*rows, ("2020-53", "Outland", 3600.0, 90, 40.0, datetime(2021, 1, 5))]


def _generate_deliveries():
    header = "Date,County,Commodity_Classification,Wholesale"
    record = "2025-01-06,Alder,White_Maize,40"
    long_remark = '"' + 'a ""quoted"", long\r\nremark ' * 4000 + '"'
    files = [
        (
            "proxy",
            "plain.csv",
            f"{header}\n{record}\n{record}\n2025-01-14,Évry,White_Maize,-",
        ),
        (
            "proxy",
            "marked.csv",
            f"\N{ZERO WIDTH NO-BREAK SPACE}{header}\r\n\r\n{record}\r\n\r\n",
        ),
        (
            "proxy",
            "late header.csv",
            f"\n\r\n{header}\n \n{record},extra\nshort\n,,,\n{record}\n",
        ),
        ("proxy", "empty.csv", ""),
        ("proxy", "blank.csv", "\N{ZERO WIDTH NO-BREAK SPACE}\r\n\n"),
        ("proxy", "header only.csv", f"{header}\n"),
        (
            "proxy",
            "lost columns.csv",
            "County,date,Wholesale\nAlder,2025-01-06,40\nAlder\n",
        ),
        ("target", "plain.csv", f"{header}\n{record}\n"),
        ("auction", "plain.csv", f"{header}\n{record}\n"),
        (
            "target",
            "quoted.csv",
            'Remarks,"WholeSale",Commodity_Classification,"County",Date\n'
            f'{long_remark}," 41.5 ",White_Maize,"O\'Kar, ""Upper""",2025-01-12 23:59:59\n'
            '"\n\n","3,420","", Alder ,"2025-02-30"\n'
            '"""",1e2,White_Maize,"Alder\t",2025-01-13\n'
            '""\n',
        ),
        (
            "proxy",
            "corrected.csv",
            f"{header}\n2025-03-03,Alder,White_Maize,30\n{record}\n",
        ),
        (
            "proxy",
            "withdrawn.csv",
            f"{header}\n2025-04-07,Alder,White_Maize,31\nnever,,,x\n",
        ),
        ("proxy", "corrected.csv", f"{header}\n2025-03-10,Alder,White_Maize,33\n"),
        ("proxy", "withdrawn.csv", "Date,County\n2025-04-07,Alder\n"),
    ]
    rows = [
        (100 - i, *file, datetime(2025, 5, 1) + timedelta(hours=i))
        for i, file in enumerate(files)
    ]
    for file_id, price in [(7, 35), (9, 36), (8, 37)]:
        csv_text = f"{header}\n2025-05-05,Alder,White_Maize,{price}\n"
        rows.append(
            (file_id, "proxy", "same moment.csv", csv_text, datetime(2025, 6, 1))
        )
    return rows


def _generate_centroids(rng):
    rows = []
    for county in REQUESTED_COUNTIES[:-2] + UNREQUESTED_COUNTIES + ["Silent"]:
        longitude = (rng.uniform(179, 181) + 180) % 360 - 180
        rows.append(
            (
                county,
                rng.uniform(-1, 1),
                longitude,
                rng.choice(["East", "east", "West"]),
            )
        )
    distant_centroids = [("Antipode", 0.0, 0.0, "Far"), ("Pole", 90.0, 0.0, "Far")]
    return [*rows, ("Twin", *rows[1][1:]), *distant_centroids]


def _generate_template():
    ids = [
        f"{county}_Week_{week}"
        for week in (48, 49, 50, 51, 52, 1, 2)
        for county in [*REQUESTED_COUNTIES[:2], *REQUESTED_COUNTIES[3:], "Outland"]
    ]
    ids += [
        "Alder_Week_01",
        "Alder_Week_123",
        "Alder_Week_48 ",
        "alder_week_48",
        "_Week_5",
        "",
    ]
    rows = [(row_id, i % 3 * 1.5, 0.0, i // 2 * 10) for i, row_id in enumerate(ids)]
    return rows[::-1]
