"""Helpers for copying the sample exports and injecting additional dirty data.

All injected values are synthetic and deliberately corrupted. The copies preserve the source
system guarantees: in marketing and finance, ids are non-null and rows sharing an id are exact duplicates.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    " n/a ",
    "Ná",
    "???",
    "999",
    "\tx  y\n",
    "É 🍕",
    "a@b@c",
]
EDGE_CASE_STRINGS += ["-", "-3", "0", "1,005", "9" * 20]
EDGE_CASE_DATES = [
    "2024-02-30",
    " 31/01/2024",
    "29-02-2024",
    "2026/03/31",
    "2025-12-31",
    "2025-12-31T23:59:59",
    "0000-01-01",
]
EDGE_CASE_VALUES = {
    pa.int32(): [0, 2**31 - 1],
    pa.int64(): [1, 2, 0, -1],
    pa.date32(): [date(2022, 6, 30), date(2026, 2, 1)],
    pa.decimal128(18, 2): [Decimal("0.00"), Decimal("999999999999.99")],
}


def copy_exports(
    source_dir: str, target_dir: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    """Write ``transform(name, table)`` to ``target_dir`` for every export that the jobs read."""
    target_dir.mkdir(exist_ok=True)
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem.startswith(("mkt_", "fin_", "rh_", "events")):
            pq.write_table(
                transform(path.stem, pq.read_table(path)), target_dir / path.name
            )
    return str(target_dir)


def spoil(name: str, table: pa.Table) -> pa.Table:
    """Corrupt one value per row in about 20% of the rows, and append some duplicate rows."""
    rng, rows = random.Random(name), table.to_pylist()
    if name == "fin_csv":
        for row in rows[::5]:
            fields = row["texto"].split(",")
            fields[rng.randrange(len(fields))] = rng.choice(
                [*EDGE_CASE_STRINGS, *EDGE_CASE_DATES, '"', '"a""b,"', "1", "a,b"]
            )
            row["texto"] = rng.choices(
                [",".join(fields).replace("\n", ""), "," * (len(fields) - 1)], [20, 1]
            )[0]
        redelivered_rows = [
            {**row, "arquivo": f"again/{row['arquivo']}"} for row in rows[::7]
        ]
        return pa.Table.from_pylist(rows + redelivered_rows, table.schema)
    fields = [field for field in table.schema if field.name != "tabela"]
    if not name.startswith("rh_"):
        rows = list(
            {(row[fields[0].name], row.get("tabela")): row for row in rows}.values()
        )
        fields = fields[1:]
    # An invalid reference data row invalidates every row that references it, so corrupt fewer of those.
    for row in rng.sample(rows, len(rows) // (30 if name == "rh_cadastro" else 5)):
        field = rng.choice(
            [field for field in fields if row[field.name] is not None] or fields
        )
        string_values = (
            EDGE_CASE_DATES if field.name.startswith("data_") else EDGE_CASE_STRINGS
        )
        edge_cases = (
            string_values
            if field.type == pa.string()
            else EDGE_CASE_VALUES.get(field.type, [])
        )
        row[field.name] = rng.choice([None, *edge_cases])
    return pa.Table.from_pylist(
        rows + rng.choices(rows, k=len(rows) // 50), table.schema
    )
