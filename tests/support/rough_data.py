"""Copy a data directory and inject synthetic duplicates, key skew, nulls and edge-case amounts."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EXTRACTS = ("spend_raw", "spend_bronze", "spend_history", "spend_revisions")
OTHER_TABLES = (
    "csv_records",
    "dictionary_lines",
    "catalog_responses",
    "landing_listing",
)

EDGE_CASE_AMOUNTS = (
    "9999999999999999.99",
    "-4000000000000000.01",
    "0.004",
    "-0.004",
    "2.675",
    "\t7 ",
    "1E-1",
    "",
    None,
    "x",
)


def write_dirty_copy(source: Path, target: Path) -> None:
    rng = random.Random(5)
    hot_key = (
        pq.read_table(source / "spend_history.parquet")["key_value"]
        .drop_null()[0]
        .as_py()
    )
    for name in (*EXTRACTS, *OTHER_TABLES):
        table = pq.read_table(source / f"{name}.parquet")
        if name in EXTRACTS:
            table = pa.Table.from_pylist(
                _inject_dirty_rows(table.to_pylist(), hot_key, rng), table.schema
            )
        pq.write_table(table, target / f"{name}.parquet")


def _inject_dirty_rows(
    rows: list[dict], hot_key: str, rng: random.Random
) -> list[dict]:
    amount_columns = [name for name in rows[0] if re.search(r"_\d{4}$", name)]
    descriptive_columns = [
        name
        for name in rows[0]
        if name not in (*amount_columns, "arrival_id", "landed_at")
    ]
    dirty_rows = [dict(rows[0]) for _ in range(len(rows) // 4)]
    dirty_rows += [
        {**row, "key_value": hot_key} for row in rng.sample(rows, len(rows) // 2)
    ]
    for row in rng.sample(rows, len(rows) // 3):
        dirty_rows.append(
            {
                **row,
                rng.choice(descriptive_columns): None,
                rng.choice(amount_columns): rng.choice(EDGE_CASE_AMOUNTS),
            }
        )
    if "arrival_id" in rows[0]:
        max_arrival_id = max(row["arrival_id"] for row in rows)
        dirty_rows = [
            {**row, "arrival_id": max_arrival_id + i}
            for i, row in enumerate(dirty_rows, 1)
        ]
    return rng.sample(rows + dirty_rows, len(rows) + len(dirty_rows))
