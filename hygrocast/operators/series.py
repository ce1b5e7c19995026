"""Ordered per-series operations that stay parallel under a hot key.

A plain ``Window.partitionBy(site_id).orderBy(timestamp)`` sends a whole
series to one task; one busy home (or sensor) holding a third of all rows
would then run on a single core.  These helpers instead split every
series into time segments (one day by default):

* the heavy work runs in windows over ``(keys, segment)``, which hash
  across all shuffle partitions however skewed the keys are;
* what must cross segment boundaries (carried values, row offsets) is
  summarised to one row per segment, scanned per key over segments only
  (rows per key = time span / segment width, independent of volume), and
  joined back on ``(keys, segment)``.

The result is identical to the single-window formulation.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
MONTH_SECONDS = 30 * DAY_SECONDS
SEG = "_seg"
POS = "_pos"
COUNT = "_n"


def segment_of(ts: str, seconds: int = DAY_SECONDS) -> Column:
    """Segment number of a timestamp column (epoch based, UTC)."""
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    return F.floor(micros / F.lit(seconds * 1_000_000)).cast("long")


def _seg_window(keys: Sequence[str], ts: str) -> Window:
    return Window.partitionBy(*keys, SEG).orderBy(ts)


def fill_and_position(df: DataFrame, keys: Sequence[str], ts: str,
                      fill_cols: Sequence[str] = (), position: bool = False,
                      segment_seconds: int = DAY_SECONDS, backward: bool = True) -> DataFrame:
    """Forward- then backward-fill ``fill_cols`` per series; optionally add positions.

    A null cell takes the nearest earlier non-null value of its column in
    the same series (no age limit); cells before the first value take the
    first value, unless ``backward`` is off.  Columns that are entirely null
    in a series stay null.
    With ``position=True`` the output also holds ``_pos`` (0-based row
    number in timestamp order within ``keys``) and ``_n`` (series length).
    ``ts`` must be unique within ``keys``.
    """
    keys = list(keys)
    fill_cols = list(fill_cols)
    d = df.withColumn(SEG, segment_of(ts, segment_seconds))

    aggs = [F.count(F.lit(1)).alias("_segn")]
    for c in fill_cols:
        present_ts = F.when(F.col(c).isNotNull(), F.col(ts))
        aggs.append(F.max_by(F.col(c), present_ts).alias(f"_last_{c}"))
        aggs.append(F.min_by(F.col(c), present_ts).alias(f"_first_{c}"))
    summary = d.groupBy(*keys, SEG).agg(*aggs)

    over_segs = Window.partitionBy(*keys).orderBy(SEG)
    before = over_segs.rowsBetween(Window.unboundedPreceding, -1)
    whole = over_segs.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = [*keys, SEG]
    if position:
        cols.append(F.coalesce(F.sum("_segn").over(before), F.lit(0)).alias("_off"))
        cols.append(F.sum("_segn").over(whole).alias(COUNT))
    for c in fill_cols:
        cols.append(F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}"))
        cols.append(F.first(f"_first_{c}", ignorenulls=True).over(whole).alias(f"_head_{c}"))
    summary = summary.select(*cols)

    d = d.join(summary, [*keys, SEG])
    w = _seg_window(keys, ts)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    out = {}
    for c in fill_cols:
        out[c] = F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(running),
                            F.col(f"_carry_{c}"), *([F.col(f"_head_{c}")] if backward else []))
    if position:
        out[POS] = (F.col("_off") + F.row_number().over(w) - 1).cast("long")
    d = d.withColumns(out) if out else d
    drop = [SEG] + [f"_carry_{c}" for c in fill_cols] + [f"_head_{c}" for c in fill_cols]
    if position:
        drop.append("_off")
    return d.drop(*drop)


def forward_backward_fill(df: DataFrame, keys: Sequence[str], ts: str,
                          cols: Sequence[str], segment_seconds: int = DAY_SECONDS) -> DataFrame:
    """``fill_and_position`` without positions."""
    return fill_and_position(df, keys, ts, cols, False, segment_seconds)


def fill_wide(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
              segment_seconds: int = MONTH_SECONDS, latest: str | None = None) -> DataFrame:
    """``forward_backward_fill`` for frames with very many columns, of which it returns ``keys``, ``ts`` and ``cols``.

    If ``latest`` names a further column, it tells the last time of each series.

    Windows and aggregates cost Spark more with every column they have, so
    segments are filled as Arrow tables.  Each gets a row ahead of its own
    with what it starts from: the last values before it or, where there are
    none, the first of the series.
    """
    keys, cols = list(keys), list(cols)
    d = df.select(*keys, ts, *cols, *([F.col(ts).alias(latest)] if latest else [])).dropna(subset=[*keys, ts]).withColumn(SEG, segment_of(ts, segment_seconds))

    def ends(rows: pa.Table) -> pa.Table:
        """The first and the last value of every column, as two rows."""
        rows = rows.sort_by(ts)
        two = rows.take([0, rows.num_rows - 1])
        for c in cols:
            known = rows[c].drop_null()
            values = known.take([0, len(known) - 1]) if len(known) else pa.nulls(2, rows[c].type)
            two = two.set_column(two.column_names.index(c), two.schema.field(c), values)
        return two

    def starts(rows: pa.Table) -> pa.Table:
        """What each segment of a series starts from, as a row without a time."""
        rows = rows.sort_by([(SEG, "ascending"), (ts, "ascending")])
        firsts = list(range(0, rows.num_rows, 2))
        out = {c: rows[c].take(firsts) for c in [*keys, SEG]} | {ts: pa.nulls(len(firsts), rows[ts].type)}
        if latest:
            out[latest] = pa.repeat(rows[ts][-1], len(firsts))
        for c in cols:
            before = pa.chunked_array([pa.nulls(1, rows[c].type), *rows[c].slice(0, rows.num_rows - 1).chunks])
            out[c] = pc.coalesce(pc.fill_null_forward(before), pc.fill_null_backward(rows[c])).take(firsts)
        return pa.table([out[c] for c in rows.column_names], schema=rows.schema)

    def filled(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, [(ts, "ascending")], null_placement="at_start"))
        out = {c: pc.fill_null_forward(rows[c]) if c in cols else rows[c] for c in rows.column_names}
        if latest:
            out[latest] = pa.repeat(rows[latest][0], rows.num_rows)
        return pa.table(list(out.values()), schema=rows.schema).slice(1)

    carried = d.groupBy(*keys, SEG).applyInArrow(ends, d.schema).groupBy(*keys).applyInArrow(starts, d.schema)
    return d.unionByName(carried).groupBy(*keys, SEG).applyInArrow(filled, d.schema).drop(SEG)


def last_known(asked: DataFrame, facts: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str]) -> DataFrame:
    """The last value of each of ``cols`` at or before every time asked for (an as-of join).

    ``asked`` and ``facts`` have ``keys`` and ``ts``, each combination once.
    A time before the first value gives null.
    """
    both = facts.withColumn("_asked", F.lit(False)).unionByName(asked.select(*keys, ts, F.lit(True).alias("_asked")), allowMissingColumns=True)
    moments = both.groupBy(*keys, ts).agg(F.max("_asked").alias("_asked"), *[F.max(c).alias(c) for c in cols])
    return fill_and_position(moments, keys, ts, cols, backward=False).filter("_asked").drop("_asked")


def with_position(df: DataFrame, keys: Sequence[str], ts: str,
                  segment_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``_pos`` and ``_n`` (see ``fill_and_position``)."""
    return fill_and_position(df, keys, ts, (), True, segment_seconds)


def add_row_offsets(df: DataFrame, keys: Sequence[str],
                    specs: Sequence[tuple[str, str, int]], chunk_rows: int = 8192) -> DataFrame:
    """Row-offset features on a frame that already has ``_pos``.

    ``specs`` holds ``(output, column, offset)``: offset > 0 looks back
    (lag), offset < 0 looks ahead (lead); offsets count rows, not time.
    Rows are grouped into chunks of ``chunk_rows`` consecutive positions;
    each chunk also receives copies of the few neighbouring rows it needs
    (a halo), so one window over ``(keys, chunk)`` computes every offset
    with a single shuffle and bounded work per chunk.
    """
    keys = list(keys)
    halo = max(abs(o) for _, _, o in specs)
    if chunk_rows <= halo:
        raise ValueError("chunk_rows must exceed the largest offset")
    pos = F.col(POS)
    chunk = F.floor(pos / F.lit(chunk_rows)).cast("long")
    within = F.pmod(pos, F.lit(chunk_rows))
    homes = F.array(
        F.struct(chunk.alias("c"), F.lit(True).alias("home")),
        F.when(within >= chunk_rows - halo, F.struct((chunk + 1).alias("c"), F.lit(False).alias("home"))),
        F.when(within < halo, F.struct((chunk - 1).alias("c"), F.lit(False).alias("home"))),
    )
    d = (df.withColumn("_copy", F.explode(F.filter(homes, lambda x: x.isNotNull())))
           .withColumn("_chunk", F.col("_copy.c")).withColumn("_home", F.col("_copy.home"))
           .drop("_copy"))
    w = Window.partitionBy(*keys, "_chunk").orderBy(POS)
    feats = {}
    for out, col, off in specs:
        feats[out] = F.lag(col, off).over(w) if off > 0 else F.lead(col, -off).over(w)
    return d.withColumns(feats).filter(F.col("_home")).drop("_chunk", "_home")


def add_previous(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
                 prefix: str = "prev_", segment_seconds: int = DAY_SECONDS) -> DataFrame:
    """Values of the previous row (by ``ts``) of the same series, as ``prev_<col>``.

    The first row of each series gets nulls.  Inside a segment this is a
    plain ``lag``; the first row of a segment takes the last row of the
    nearest earlier non-empty segment, found on per-segment summaries.
    """
    keys = list(keys)
    cols = list(cols)
    d = df.withColumn(SEG, segment_of(ts, segment_seconds))
    last_row = F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]), F.col(ts))
    summary = d.groupBy(*keys, SEG).agg(last_row.alias("_lastrow"))
    summary = summary.select(
        *keys, SEG, F.lag("_lastrow", 1).over(Window.partitionBy(*keys).orderBy(SEG)).alias("_carry"))
    d = d.join(summary, [*keys, SEG])
    w = _seg_window(keys, ts)
    first_in_seg = F.row_number().over(w) == 1
    d = d.withColumns({
        f"{prefix}{c}": F.when(first_in_seg, F.col(f"_carry.{c}")).otherwise(F.lag(c, 1).over(w))
        for c in cols
    })
    return d.drop(SEG, "_carry")
