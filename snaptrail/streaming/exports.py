"""Apply worksheet exports as they land.

``sheet_rows`` is read with Structured Streaming. An export's rows may arrive in
several files, so micro-batches only land them in the store. Once everything that
is available has landed, the stored sync (:mod:`snaptrail.plans.sync`) loads the
landed exports in order of arrival. Stale exports are skipped: one whose time is
not later than the last one loaded for its worksheet changes nothing and is
quarantined. The sync's ledger and the stream checkpoint together make a restart
resume without loading a finished export twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.sync import SyncOptions, SyncStore, sync_exports
from ..sources.store import exists, write_table


def apply_export_stream(store: SyncStore, rows_stream: DataFrame, headers: DataFrame, exports: DataFrame,
                        checkpoint: str, options: SyncOptions = SyncOptions(skip_stale=True), complete: bool = False):
    """Start the stream and process everything available now; returns the
    finished streaming query.

    Exports arrive in the order of their ids, but one may be spread over several files.
    So each worksheet's newest export waits until a later one has begun to arrive, or
    until the caller knows that all files are there (``complete``)."""
    options = SyncOptions(**{**options.__dict__, "skip_stale": True})

    landed = store.path("landed", hashlib.sha256(checkpoint.encode()).hexdigest()[:16])

    def land(batch: DataFrame, epoch_id: int) -> None:
        write_table(batch.withColumn("epoch", F.lit(epoch_id)), landed, partition_by=("epoch",), dynamic=True)

    q = (rows_stream.writeStream.foreachBatch(land)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if exists(store.spark, landed):
        rows = store.spark.read.schema(rows_stream.schema).parquet(landed)
        there = exports.join(rows.select("export_id").distinct(), "export_id", "left_semi")
        if not complete:
            newest = there.groupBy("worksheet").agg(F.max("export_id").alias("export_id"))
            there = there.join(newest, ["worksheet", "export_id"], "left_anti")
        sync_exports(store, rows, headers, there, options)
    return q
