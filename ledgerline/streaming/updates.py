"""Continuous merge of correction updates into the stored panel.

A keyed stateful operator holds the newest update of each (particulars, year). An update that is
older than the one held changes nothing, whichever arrives first; a newer one replaces it and is
passed on. Each micro-batch merges what was passed on into the stored panel and commits the result
as a new version, so readers always see a whole panel.

The state is kept in the checkpoint. If a run stops after a version was committed but before its
batch was, the restarted run passes on the same updates again, and merging them again gives the
same panel. A batch rewrites the panel once however few updates it has: for a large panel, choose a
longer ``processing_time``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ledgerline.operators import aggregates, enrich, panel
from ledgerline.session import materialize
from ledgerline.sources import writers

# Times are held in microseconds, which compare alike in every time zone.
_VALUES = "region string, row_type string, amount_millions double, received_us long, update_id long"
_NEWEST_SCHEMA = f"particulars string, year int, {_VALUES}"
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class NewestUpdate(StatefulProcessor):
    """Holds the newest update of one key: latest received_at, then largest update_id."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._newest = handle.getValueState("newest", _VALUES)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        values = [name.split()[0] for name in _VALUES.split(", ")]
        held = self._newest.get()
        best = max(rows, key=lambda row: (row["received_us"], row["update_id"]))
        if held is None or (best["received_us"], best["update_id"]) > (held[3], held[4]):
            newest = tuple(best[name] for name in values)
            self._newest.update(newest)
            yield Row(*(name.split()[0] for name in _NEWEST_SCHEMA.split(", ")))(*key, *newest)

    def close(self) -> None:
        """Nothing to release."""


def _merge_batch(winners: DataFrame, panel_dir: str, kpi_dir: str | None) -> None:
    spark = winners.sparkSession
    newest = materialize(winners, "panel-updates")  # read several times, while the state may run once
    if newest.isEmpty():
        return
    writers.commit_version(panel.merge_updates(writers.read_current(spark, panel_dir), newest), panel_dir)
    if kpi_dir:
        merged = writers.read_current(spark, panel_dir)
        writers.commit_version(aggregates.refresh_kpis(writers.read_current(spark, kpi_dir), merged, newest), kpi_dir)


def start_update_merge(updates_stream: DataFrame, loaded: DataFrame, panel_dir: str, checkpoint_dir: str, kpi_dir: str | None = None,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that keeps the merged panel in ``panel_dir`` up to date, and with ``kpi_dir`` the
    yearly KPI table there.

    A first run stores ``loaded``, the panel without corrections; later ones go on from what is stored."""
    spark = updates_stream.sparkSession
    if not writers.table_exists(spark, panel_dir):
        writers.commit_version(panel.as_merged(loaded), panel_dir)
    if kpi_dir and not writers.table_exists(spark, kpi_dir):
        writers.commit_version(aggregates.kpi_by_year(enrich.clean_measures(writers.read_current(spark, panel_dir))), kpi_dir)
    winners = (panel.trim_labels(updates_stream).withColumn("received_us", F.unix_micros("received_at"))
               .groupBy("particulars", "year")
               .transformWithState(NewestUpdate(), _NEWEST_SCHEMA, outputMode="Update", timeMode="None")
               .withColumn("received_at", F.timestamp_micros("received_us")))
    writer = (winners.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, _: _merge_batch(batch, panel_dir, kpi_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 minutes")
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)  # the store that keyed operators need; read when a query starts
    try:
        return writer.start()
    finally:
        spark.conf.set(_STORE, before)


def merged_panel(spark: SparkSession, panel_dir: str) -> DataFrame:
    """The stored panel with every update that has arrived."""
    return writers.read_current(spark, panel_dir)
