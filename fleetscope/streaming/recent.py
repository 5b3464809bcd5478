"""The last readings of every series, kept as the state of a stream.

A batch finds the readings that come before its own in the state store, so what it
reads depends on the series that report, and not on how long they have done so.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from fleetscope.schemas import METRICS, SERIES

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Times are microseconds here, which Python and Spark read alike in every time zone.
_TIMES = ("timestamp", "ingested_at")
_KEPT = "reading_id bigint, timestamp bigint, cpu_utilization double, memory_utilization double, network_utilization double, ingested_at bigint"
_COLUMNS = ("reading_id", "timestamp", *METRICS, "ingested_at")
_OUT = f"service_id string, cluster_id string, {_KEPT}, cost double, scale_event int, arrived boolean, late boolean"
_Kept, _Out = Row(*_COLUMNS), Row(*SERIES, *_COLUMNS, "cost", "scale_event", "arrived", "late")


def _version(row) -> tuple:
    """Later corrections of a reading compare as greater; one without a time of arrival is the oldest."""
    return row.ingested_at is not None, row.ingested_at, row.reading_id is not None, row.reading_id


class _LastReadings(StatefulProcessor):
    """Hands out what is kept of a series, then its new readings, and keeps the newest of both.

    Twice ``lookback`` readings are kept, so that one which arrives a little late still
    finds as many as it needs before it. Only readings with ``keep`` are remembered.
    """

    def __init__(self, lookback: int):
        self._lookback, self._size = lookback, 2 * lookback

    def init(self, handle) -> None:
        self._state = handle.getListState("last_readings", _KEPT)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self._state.appendValue(tuple(initialState[c] for c in _COLUMNS))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = {r.timestamp: r for r in (_Kept(*values) for values in self._state.get())}
        reach = sorted(known)[self._lookback - 1] if len(known) >= self._size else None
        for r in known.values():
            yield _Out(*key, *r, None, None, False, False)
        for r in rows:
            yield _Out(*key, *(r[c] for c in _COLUMNS), r.cost, r.scale_event, True, reach is not None and r.timestamp <= reach)
            old = known.get(r.timestamp)
            if r.keep and (old is None or _version(r) >= _version(old)):
                known[r.timestamp] = r
            if len(known) > 4 * self._size:
                known = self._newest(known)
        if known:
            self._state.put([tuple(r[c] for c in _COLUMNS) for r in self._newest(known).values()])

    def _newest(self, known: dict) -> dict:
        return {t: known[t] for t in sorted(known)[-self._size:]}


def with_last_readings(stream: DataFrame, keep: Column, lookback: int, before: DataFrame | None = None) -> DataFrame:
    """A stream of readings, with those that the stream had before for the same series.

    New rows have ``arrived``; the others are up to ``2 * lookback`` of the latest
    readings of each series in the batch, one per time. ``late`` marks new rows so old
    that fewer than ``lookback`` readings before them are still kept. ``before`` has
    readings from before the stream's first batch, one per key and at most
    ``2 * lookback`` of each series. New rows with ``keep`` are remembered. The
    readings of one series in a batch pass through one task, a few at a time.
    """
    columns, micros = [*SERIES, *_COLUMNS], {c: F.unix_micros(c) for c in _TIMES}
    start = None if before is None else before.select(*columns).withColumns(micros).groupBy(*SERIES)
    rows = stream.select(*columns, "cost", "scale_event", F.coalesce(keep, F.lit(False)).alias("keep")).withColumns(micros)
    found = rows.groupBy(*SERIES).transformWithState(_LastReadings(lookback), _OUT, "append", "none", start)
    return found.withColumns({c: F.timestamp_micros(c) for c in _TIMES})
