"""Reference SQL for the queries, written independently for DuckDB.

``_base.sql`` holds shared common table expressions (staging, settlement,
ledger, facts); each ``<query>.sql`` holds the final SELECT. :func:`load`
returns the complete statement. The statements read the raw feeds as views
named after them and state, in plain SQL, what each query returns; the test
suite compares the Spark results with them.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


# Raw feeds and the column that stamps each row's arrival, for cut inputs.
_ARRIVALS = {
    "payment_transactions": "loaded_at",
    "settlements": "loaded_at",
    "disputes": "loaded_at",
    "fx_rates": "published_at",
}

# Load time before which the previous ledger state was built.
PREVIOUS_CUTOFF = "2025-07-01 00:00:00"


def _outside_literals(sql: str, fn) -> str:
    parts = sql.split("'")
    return "'".join(fn(p) if i % 2 == 0 else p for i, p in enumerate(parts))


def cut_variant(prefix: str, before: str) -> str:
    """The base expressions renamed with ``prefix`` and reading only rows that arrived before ``before``."""
    base = (_DIR / "_base.sql").read_text().strip()
    assert base.upper().startswith("WITH")
    body = base[4:]
    names = re.findall(r"^(\w+) AS \(", body, flags=re.M)

    def rename(text: str) -> str:
        for n in names:
            text = re.sub(rf"\b{n}\b", prefix + n, text)
        for table, col in _ARRIVALS.items():
            text = re.sub(
                rf"\bFROM {table}\b",
                f"FROM (SELECT * FROM {table} WHERE {col} < TIMESTAMP '\x00{before}\x00') AS {table}",
                text,
            )
        return text

    return _outside_literals(body, rename).replace("\x00", "")


def load(name: str) -> str:
    body = (_DIR / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    prelude = (_DIR / "_base.sql").read_text().rstrip()
    if "-- uses previous state" in body:
        prelude += ",\n" + cut_variant("prev_", PREVIOUS_CUTOFF).rstrip()
    return prelude + "\n" + body
