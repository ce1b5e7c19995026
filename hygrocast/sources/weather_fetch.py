"""Fetch weather for many coordinates in parallel.

The distinct coordinates of all homes are spread over the cluster and
each task calls a caller-supplied ``fetch`` function once per coordinate
(network-bound, so a row-wise Python call is the natural unit).  The
result has the layout of the ``weather_responses`` table and is meant to
be stored; every later step reads the stored rows.

``fetch(latitude, longitude, past_days, forecast_days)`` returns a dict
with ``start_epoch``, ``end_epoch`` (epoch seconds, end exclusive) and
the lists ``temperature_2m``, ``relative_humidity_2m``,
``direct_radiation`` (one value per 15 minutes), or None on failure.  A
fetch that fails or raises is tried again; a coordinate that keeps failing
has no row and never stops the others.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrocast.sources.tables import WEATHER_RESPONSES

log = logging.getLogger(__name__)

FetchFn = Callable[[float, float, int, int], "dict | None"]

# Range of each request: 90 past days and 2 forecast days, as the original job asked for.
DEFAULT_PAST_DAYS = 90
DEFAULT_FORECAST_DAYS = 2


#: Locations that one task asks about, one after another.
LOCATIONS_A_TASK = 8


def spread(locations: DataFrame) -> DataFrame:
    """Deal locations over tasks, in proportion to their number: asking is waiting, not work."""
    tasks = -(-locations.count() // LOCATIONS_A_TASK) or 1
    # A stated number keeps adaptive execution from merging these small partitions.
    return locations.repartition(tasks, "latitude", "longitude")


def response(got: dict, lat: float, lon: float, past_days: int) -> dict:
    """A row of ``weather_responses`` from an answer; raises if a part is missing or of the wrong kind."""
    values = {c: [None if v is None else float(v) for v in got[c]] for c in ("temperature_2m", "relative_humidity_2m", "direct_radiation")}
    fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return {"fetch_id": None, "latitude": lat, "longitude": lon, "fetched_at": fetched_at, "past_days": past_days,
            "start_epoch": int(got["start_epoch"]), "end_epoch": int(got["end_epoch"]), **values}


def persistent(ask: Callable[[], object], place: str, retries: int = 5, pause: float = 0.2):
    """What ``ask`` returns, tried again after ``pause`` seconds and then twice as long each time; None if it never succeeds."""
    for k in range(retries + 1):
        if k:
            time.sleep(pause * 2 ** (k - 1))
        try:
            if got := ask():
                return got
        except Exception as error:
            log.warning("weather for %s failed: %s", place, error)
    return None


def fetch_weather(locations: DataFrame, fetch: FetchFn, past_days: int = DEFAULT_PAST_DAYS,
                  forecast_days: int = DEFAULT_FORECAST_DAYS, retries: int = 5, pause: float = 0.2) -> DataFrame:
    """One ``weather_responses`` row per coordinate of ``locations`` that could be fetched.

    ``fetch_id`` is derived from the coordinate and the fetch time, so it
    is unique per request.  An answer that cannot be read counts as failed.
    """
    columns = [f.name for f in WEATHER_RESPONSES.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lat, lon in zip(batch["latitude"].astype(float), batch["longitude"].astype(float)):
                def ask(lat=lat, lon=lon):
                    got = fetch(lat, lon, past_days, forecast_days)
                    return response(got, lat, lon, past_days) if got else None

                if row := persistent(ask, f"{lat}, {lon}", retries, pause):
                    rows.append(row)
            yield pd.DataFrame(rows, columns=columns)

    raw = spread(locations.select("latitude", "longitude").distinct()).mapInPandas(run, WEATHER_RESPONSES)
    return raw.withColumn("fetch_id", F.xxhash64("latitude", "longitude", "fetched_at")).select(columns)


_SOURCES = "run_time timestamp, latitude double, longitude double, source string, fetch_id bigint"


def answers_of_runs(locations: DataFrame, runs: Sequence[dt.datetime], ask: Callable[[dict, dt.datetime], int | None],
                    keep: dt.timedelta = dt.timedelta(hours=1), retries: int = 5, pause: float = 0.2) -> DataFrame:
    """Where each run has a location's weather from: ``asked``, ``reused`` or ``failed``, and the answer's ``fetch_id``.

    ``ask`` gets a row of ``locations`` and the run's UTC time, and returns
    the id of the answer that it got, or None.  An answer is reused until
    ``keep`` after it came.  ``locations`` may have one from before, as
    ``received_at`` and ``fetch_id``.  Locations depend on no other, so all
    runs of one are followed in a task.
    """
    runs = sorted(runs)
    if "fetch_id" in locations.columns:
        # As text, for pandas keeps large ids exactly only in columns without gaps.
        locations = locations.withColumn("fetch_id", F.col("fetch_id").cast("string"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for place in batch.to_dict("records"):
                received, held = place.get("received_at"), place.get("fetch_id")
                received = None if pd.isna(received) else pd.Timestamp(received).tz_localize(None).to_pydatetime()
                for at in runs:
                    source = "reused"
                    if received is None or not dt.timedelta(0) <= at - received < keep:
                        got = persistent(lambda place=place, at=at: ask(place, at), f"{place['latitude']}, {place['longitude']}", retries, pause)
                        source = "failed" if got is None else "asked"
                        if got is not None:
                            received, held = at, got
                    out.append((at, place["latitude"], place["longitude"], source, None if source == "failed" else int(held)))
            frame = pd.DataFrame([row[:4] for row in out], columns=["run_time", "latitude", "longitude", "source"])
            yield frame.assign(fetch_id=pd.array([row[4] for row in out], dtype="Int64"))

    return spread(locations).mapInPandas(run, _SOURCES)
