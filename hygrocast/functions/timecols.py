"""Time helpers.  All of them assume a UTC session (see ``session.use_utc``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_SECONDS = 900


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(c) -> Column:
    """A UTC instant as a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return _col(c).cast("timestamp_ntz")


def utc_literal(moment: dt.datetime | str) -> Column:
    """A moment as a TIMESTAMP; without a zone it is UTC, whatever the zone of this Python process."""
    if isinstance(moment, str):
        return F.lit(moment).cast("timestamp")
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    since = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)))


def epoch_to_wall_clock(c) -> Column:
    """Epoch seconds to UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_seconds(_col(c)).cast("timestamp_ntz")


def bucket_start(c, seconds: int = BUCKET_SECONDS) -> Column:
    """Start of the half-open bucket [start, start + seconds) holding instant ``c``."""
    micros = F.unix_micros(_col(c).cast("timestamp"))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def slot(c, seconds: int = BUCKET_SECONDS) -> Column:
    """Index of the ``seconds``-wide bucket holding ``c`` (integer, epoch based)."""
    return F.floor(F.unix_micros(_col(c).cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("long")
