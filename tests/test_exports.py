"""CSV exports come back as they were written, and files that don't fit stop the build."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from ledgerline.plans.exports import EXPORTED_FEEDS, merchant_metrics_from_csv
from ledgerline.sources.readers import load_csv
from ledgerline.sources.schemas import FEED_SCHEMAS, MERCHANTS
from ledgerline.sources.store import TableStore, new_run_root

# Names made up to hold everything that a CSV field can trip over.
NAMES = [" two  spaces ", 'say "hi"', '"', '""', "back\\slash\\", '\\"', "a,b;c\td", "two\nlines", "carriage\r\nreturn\r", "Zoë 東京  ", "", None, "#1", "NULL", "\\N"]


def _write(path, rows, header=None):
    """Writes texts in quotes and None as an empty field."""
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        file.write(",".join(header or MERCHANTS.names) + "\n")
        writer.writerows(rows)


def test_every_text_survives(spark, tmp_path):
    rows = [(f"m{i}", name, None, "retail", "DE", "2024-02-29", "active", "2024-03-01 00:00:00.000001") for i, name in enumerate(NAMES)]
    _write(tmp_path / "merchants.csv", rows + rows[:1])
    found = load_csv(spark, str(tmp_path / "merchants.csv"), MERCHANTS).collect()
    assert sorted((r.merchant_id, r.merchant_name) for r in found if r.merchant_name is not None) == sorted(
        [(r[0], r[1]) for r in rows if r[1] is not None] + [("m0", NAMES[0])])
    assert [r.merchant_id for r in found if r.merchant_name is None] == [f"m{NAMES.index(None)}"]
    assert {(r.signup_date, r.source_last_modified) for r in found} == {(dt.date(2024, 2, 29), dt.datetime(2024, 3, 1, 0, 0, 0, 1))}


@pytest.mark.parametrize("header, day", [(["wrong", *MERCHANTS.names[1:]], "2024-01-01"), (None, "soon")])
def test_a_file_that_does_not_fit_publishes_nothing(spark, tmp_path, header, day):
    for name in EXPORTED_FEEDS:
        _write(tmp_path / f"{name}.csv", [], FEED_SCHEMAS[name].names)
    store = TableStore(spark, new_run_root(spark, "exports"))
    assert merchant_metrics_from_csv(spark, str(tmp_path), store, "metrics_of_empty_feeds").count() == 0
    _write(tmp_path / "merchants.csv", [("m1", "One", None, None, None, day, None, None)], header)
    store = TableStore(spark, new_run_root(spark, "exports"))
    with pytest.raises(Exception):
        merchant_metrics_from_csv(spark, str(tmp_path), store, "metrics_of_a_bad_file")
    assert store.read("merchant_metrics") is None and not spark.catalog.tableExists("metrics_of_a_bad_file")
