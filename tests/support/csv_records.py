"""A reference parser built on Python's csv module, and generators for CSV with malformed quoting."""

import csv
import re

_CSV_FRAGMENTS = ["a", "bc", ",", ",", '"', '""', ',"', '",', "\n", "\n", "\r\n"]


def parse_records_sequentially(text):
    """Yield (raw text, fields) for each record; fields is None if the quoting is malformed."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    start = 0
    while start < len(lines):
        reader = csv.reader(lines[start:], strict=True)
        try:
            fields, n_lines = next(reader), reader.line_num
        except csv.Error:
            fields, n_lines = None, 1
        if fields != []:
            yield re.sub(
                r"\r?\n\Z", "", "".join(lines[start : start + n_lines])
            ), fields
        start += n_lines


def generate_malformed_csv(rng, n_fragments):
    """Generate a three-column header followed by random text with frequent or sparse quotes."""
    weights = [
        rng.choice([0.02, 1]) if '"' in fragment else 1 for fragment in _CSV_FRAGMENTS
    ]
    return "Date,County,Remarks\n" + "".join(
        rng.choices(_CSV_FRAGMENTS, weights, k=n_fragments)
    )


def make_csv_with_remarks(first_remark, second_remark, between=1000):
    """Build a price CSV with ``between`` plain records between two remarks, then a final record."""
    remarks = [first_remark, *[""] * between, second_remark, "done"]
    lines = (
        f"2025-01-06,A,White_Maize,{price},{text}" for price, text in enumerate(remarks)
    )
    return "\n".join(["Date,County,Commodity_Classification,Wholesale,Remarks", *lines])
