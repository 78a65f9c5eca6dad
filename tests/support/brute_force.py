"""Brute-force reference implementations of the models, neighbour search and CSV loader."""

import csv
import io
import math
import re
from collections import defaultdict, namedtuple
from datetime import datetime, timedelta
from functools import cache

import numpy as np

WEEK = timedelta(weeks=1)
LAG_INPUTS = ["proxy_smooth", "smooth_lag1", "smooth_lag2", "smooth_lag3"]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def compute_error_metrics(errors):
    """Return the count, MAE, RMSE and the mean of MAE and RMSE."""
    if not len(errors):
        return 0, None, None, None
    mae = float(np.abs(errors).mean())
    rmse = math.sqrt(np.square(errors).mean())
    return len(errors), mae, rmse, (mae + rmse) / 2


def proximal_gradient(gram, cross_cov, l1, l2):
    """Solve for the elastic net weights using accelerated proximal gradient descent."""
    lipschitz = np.linalg.eigvalsh(gram)[-1] + l2
    momentum = (1 - math.sqrt(l2 / lipschitz)) / (1 + math.sqrt(l2 / lipschitz))
    weights = lookahead = np.zeros(len(cross_cov))
    for _ in range(int(60 * math.sqrt(lipschitz / l2))):
        updated = (
            lookahead - (gram @ lookahead + l2 * lookahead - cross_cov) / lipschitz
        )
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - l1 / lipschitz, 0)
        weights, lookahead = thresholded, thresholded + momentum * (
            thresholded - weights
        )
    return weights


class DenseElasticNet:
    """An elastic net fitted on a dense design matrix with one-hot encoded counties."""

    def __init__(self, inputs, counties, labels, alpha=0.05, l1_ratio=0.2):
        features = np.array(inputs, dtype=float)
        labels = np.array(labels)
        self.used = ~np.isnan(features).all(axis=0)
        self.medians = np.nanmedian(features[:, self.used], axis=0)
        imputed = self._impute(features)
        self.means = imputed.mean(axis=0)
        self.scales = np.where(imputed.std(axis=0) < 1e-9, 1, imputed.std(axis=0))
        names = sorted(set(counties))
        indicators = [np.array(counties) == name for name in names]
        design = np.column_stack([(imputed - self.means) / self.scales, *indicators])
        centred = design - design.mean(axis=0)
        weights = proximal_gradient(
            centred.T @ centred / len(labels),
            centred.T @ (labels - labels.mean()) / len(labels),
            alpha * l1_ratio,
            alpha * (1 - l1_ratio),
        )
        self.intercept = float(labels.mean() - design.mean(axis=0) @ weights)
        self.weights = weights[: len(self.means)]
        self.county_weights = dict(
            zip(names, weights[len(self.means) :].tolist(), strict=True)
        )
        self.residuals = labels - self.intercept - design @ weights

    def predict(self, inputs, county=None):
        standardised = (
            self._impute(np.array([inputs], dtype=float))[0] - self.means
        ) / self.scales
        base_prediction = self.intercept + float(standardised @ self.weights)
        return base_prediction + self.county_weights.get(county, 0.0)

    def _impute(self, features):
        return np.where(
            np.isnan(features[:, self.used]), self.medians, features[:, self.used]
        )


def values(row, columns):
    return [getattr(row, column) for column in columns]


@cache
def lag_model(tables, profile="script", alpha=0.05, l1_ratio=0.2):
    """Fit the main model for a profile, or return None if it has no training rows."""
    rows = [row for row in tables.rows("training_rows") if row.profile == profile]
    if not rows:
        return None
    inputs = [values(row, LAG_INPUTS) for row in rows]
    counties = [row.county for row in rows]
    labels = [row.target_price for row in rows]
    return DenseElasticNet(inputs, counties, labels, alpha, l1_ratio)


def seeds(tables, profile="script"):
    return [seed for seed in tables.rows("seed_state") if seed.profile == profile]


def predict_recursively(model, seed):
    """Yield recursive predictions indefinitely from one county's seed state."""
    state = [seed.l1, seed.l2, seed.l3]
    while True:
        state = [model.predict([state[0], *state], seed.county), *state[:2]]
        yield state[0]


Step = namedtuple("Step", "county week_start step_no prediction")


def recursive_forecast(tables, last_week, profile="script", **penalty):
    model = lag_model(tables, profile, **penalty)
    steps = []
    for seed in seeds(tables, profile) if model else []:
        step_numbers = range(1, (last_week - seed.origin_week) // WEEK + 1)
        for step_no, price in zip(
            step_numbers, predict_recursively(model, seed), strict=False
        ):
            steps.append(
                Step(seed.county, seed.origin_week + step_no * WEEK, step_no, price)
            )
    return steps


def forecast_id(row):
    return f"{row.county}_Week_{row.week_start.isocalendar().week}"


def distance_km(a, b):
    """Return the haversine distance between two (county, latitude, longitude) rows."""
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point[1:3]) for point in (a, b))
    lat_term = math.sin((lat_b - lat_a) / 2)
    lon_term = math.sin((lon_b - lon_a) / 2)
    half_chord = math.sqrt(
        lat_term**2 + math.cos(lat_a) * math.cos(lat_b) * lon_term**2
    )
    return 2 * 6371 * math.asin(min(half_chord, 1))


def nearest(points, k=3):
    """Return each county's k nearest neighbours as (distance, name), comparing all pairs."""
    return {
        a[0]: sorted((distance_km(a, b), b[0]) for b in points if b[0] != a[0])[:k]
        for a in points
    }


def parse_date(text):
    if (
        not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII)
        or " 24" in text
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def parse_price(text):
    is_decimal = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


Record = namedtuple(
    "Record", "file_id record_no feed county commodity observed_at price"
)


def load_files(deliveries):
    """Parse deliveries with Python's csv module and return typed records and audit rows."""
    latest_ids = {
        max(versions, key=lambda file: (file.received_at, file.file_id)).file_id
        for versions in group_rows(
            deliveries, lambda file: (file.feed, file.file_name)
        ).values()
    }
    records, audit_rows = [], []
    for file in deliveries:
        text = file.csv_text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        header, *rows = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        price_column = "WholeSale" if file.feed == "target" else "Wholesale"
        required = ["Date", "County", "Commodity_Classification", price_column]
        missing = [name for name in required if name not in header]
        checks = {"superseded": file.file_id not in latest_ids, "empty": not header}
        checks |= {"missing_columns": missing, "loaded": True}
        status = next(name for name, applies in checks.items() if applies)

        file_records = []
        for record_no, row in enumerate(rows, start=1):
            if status == "loaded" and len(row) == len(header):
                day, county, commodity, price = (
                    row[header.index(name)] for name in required
                )
                fields = (
                    county or None,
                    commodity or None,
                    parse_date(day),
                    parse_price(price),
                )
                file_records.append(Record(file.file_id, record_no, file.feed, *fields))
        records += file_records
        counts = (
            len(rows),
            sum(len(row) != len(header) for row in rows),
            sum(record.observed_at is None for record in file_records),
            sum(record.price is None for record in file_records),
        )
        audit_rows.append((file.file_id, status, ",".join(missing), *counts))
    return records, audit_rows


def weekly_file_prices(deliveries, counties):
    """Aggregate dated white maize records into weekly prices for the requested counties."""
    prices_by_key = defaultdict(list)
    for record in load_files(deliveries)[0]:
        county = (record.county or "").strip()
        if (
            "White_Maize" in (record.commodity or "")
            and county in counties
            and record.observed_at
        ):
            day = record.observed_at.date()
            prices_by_key[
                record.feed, county, day - timedelta(days=day.weekday())
            ].append(record.price)
    rows = []
    for key, prices in prices_by_key.items():
        valid = [price for price in prices if price is not None]
        rows.append(
            (*key, sum(valid) / len(valid) if valid else None, len(prices), len(valid))
        )
    return rows
