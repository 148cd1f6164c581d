from __future__ import annotations

from ledgerline.sources.store import TableStore


def test_an_unfinished_manifest_leaves_the_last_state_readable(spark, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}/store")
    store.write("t", spark.range(3))
    folder = next(p for p in tmp_path.rglob("*.json") if not p.name.startswith(".")).parent
    (folder / "0123.draft").write_text("{")  # what a job leaves that stops while it writes a manifest
    assert store.read("t").count() == 3
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5 and store.versions("t") == [1, 2]
