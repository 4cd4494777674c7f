"""Streams resume without reprocessing or duplicating output."""

import tempfile

from pyspark.sql import functions as F
from tables import bag

from snaptrail.jobs.sync_jobs import exports_of, seeded_store, store_log
from snaptrail.streaming.exports import apply_export_stream


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_export_stream_restarts_without_reloading(spark, sf0001):
    store = seeded_store(spark, sf0001, "stream-restart")
    rows, headers, exports = exports_of(spark, sf0001)
    src = f"{sf0001}/sheet_rows.parque[t]"
    ck = store.path("ck")
    apply_export_stream(store, spark.readStream.schema(rows.schema).parquet(src), headers, exports, ck, complete=True)
    first = _rows(store_log(store))
    # Same checkpoint: the file is already consumed.
    apply_export_stream(store, spark.readStream.schema(rows.schema).parquet(src), headers, exports, ck, complete=True)
    # New checkpoint: every export is offered again, and the ledger skips them.
    apply_export_stream(store, spark.readStream.schema(rows.schema).parquet(src), headers, exports,
                        store.path("ck2"), complete=True)
    assert bag(_rows(store_log(store))) == bag(first)
    reasons = {r["export_id"]: r["reason"] for r in store.quarantine().collect()}
    assert "stale" in reasons.values()
    assert any(v in ("unknown_column", "repeated_key") for v in reasons.values())


def test_exports_spread_over_files_are_loaded_whole(spark, sf0001, tmp_path):
    """Each file ends in the middle of an export, and the job restarts after every file."""
    rows, headers, exports = exports_of(spark, sf0001)
    exports = exports.where("worksheet = 'services'").cache()
    ids = sorted(r["export_id"] for r in exports.collect())
    half = F.col("row_no") % 2 == 0
    stores = [seeded_store(spark, sf0001, "stream-split", ["services"]) for _ in range(2)]
    stream = spark.readStream.schema(rows.schema).parquet(str(tmp_path))
    for n, (last, new) in enumerate(zip([None, *ids], [*ids, None], strict=True)):
        part = rows.where((F.col("export_id") == F.lit(last)) & half | (F.col("export_id") == F.lit(new)) & ~half)
        part.toPandas().to_parquet(tmp_path / f"{n}.parquet")
        apply_export_stream(stores[0], stream, headers, exports, stores[0].path("ck"), complete=new is None)
        loaded = {r["export_id"] for r in stores[0].ledger().collect()}
        assert loaded <= set(ids[:n])
    apply_export_stream(stores[1], stream, headers, exports, stores[1].path("ck"), complete=True)
    assert bag(_rows(store_log(stores[0]))) == bag(_rows(store_log(stores[1])))
