"""Ordered per-device scans that stay parallel when one device is huge.

A plain ``Window.partitionBy("device_id")`` sorts each device's whole history
in one task, so a device holding a large share of the fleet's rows becomes a
straggler that no cluster size can fix.  The scans here split every device's
order into *chunks* (ranges of time or of ``seq``), run the window functions
inside each ``(device_id, chunk)`` partition, and stitch the chunks together
with a small per-chunk boundary table:

* previous-row values come from the last row of the nearest earlier chunk,
* running sums add the totals of all earlier chunks,
* running maxima take the maximum of all earlier chunks,
* carried values (last non-null so far) fall back to the last non-null value
  of the earlier chunks.

The boundary table has one row per non-empty ``(device_id, chunk)``; per
device it is bounded by the number of chunks, not by the device's row count,
and it is joined back on ``(device_id, chunk)``, the partitioning the data
already has, so only the small side moves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.session import checkpoint_root

DEVICE = "device_id"
CHUNK = "_chunk"
UNBOUNDED = Window.unboundedPreceding
_TEMP_PREFIXES = ("_p_", "_s_", "_m_", "_l_", "_ip_", "_is_", "_im_", "_il_", "_bp_", "_bs_", "_bm_", "_bl_", "_first", "_end")


def time_chunk(ts: str = "ts", seconds: int = 600) -> Column:
    """Chunk id for event order: fixed ranges of ``seconds`` of sample time."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(float(seconds) * 1e6)).cast("long")


def seq_chunk(seq: str = "seq", size: int = 65536) -> Column:
    """Chunk id for arrival order: fixed ranges of ``size`` sequence numbers."""
    return F.expr(f"`{seq}` div {int(size)}")


def event_place(ts: str = "ts", seq: str = "seq") -> Column:
    """One number that sorts like (``ts``, ``seq``), a null counting as oldest.

    Spark finds the row with the largest number in a hash table. For the largest pair it would sort all rows.
    """
    oldest = F.lit(-(2**62))
    micros = F.coalesce(F.unix_micros(ts), oldest).cast("decimal(38,0)")
    return micros * F.lit(str(2 * 10**19)).cast("decimal(20,0)") + F.coalesce(F.col(seq), oldest).cast("decimal(20,0)")


def reuse(df: DataFrame) -> DataFrame:
    """Compute an intermediate once, into the shared checkpoint folder, for the several branches that read it.

    Without it every branch would recompute the upstream windows.  The result
    keeps its ``(device_id, chunk)`` partitioning, so downstream windows and
    aggregates on those keys need no new exchange.  It holds no executor
    memory, survives lost executors, and Spark's cleaner removes its files
    once nothing refers to it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def ordered_scan(
    df: DataFrame,
    order: list[str],
    chunk: Column | None,
    *,
    key: str = DEVICE,
    by_value: bool = False,
    prev: Mapping[str, Column] | None = None,
    running_sum: Mapping[str, Column] | None = None,
    max_before: Mapping[str, Column] | None = None,
    last_valid: Mapping[str, Column] | None = None,
    repartition: bool = True,
    keep_chunk: bool = False,
    backwards: bool = False,
    store: bool = False,
) -> DataFrame:
    """Add running, per-device ordered columns to ``df``.

    ``order`` lists the sort columns (ties must be exact copies of a row).
    ``chunk`` is the chunk-id expression, or None when ``df`` already carries
    a ``_chunk`` column and is partitioned by ``(key, _chunk)``.

    With ``by_value=False`` "earlier" means earlier rows in ``order``; with
    ``by_value=True`` (one integer order column) it means rows with a smaller
    order value, so copies sharing a value see the same earlier rows.

    * ``prev``: value of the previous (earlier) row, NULL for the first.
    * ``running_sum``: sum over earlier rows and the row itself (and, by
      value, its copies); NULL inputs count as 0.
    * ``max_before``: maximum over strictly earlier rows.
    * ``last_valid``: the last non-null value up to and including the row.

    With ``backwards`` the scan runs from the latest row to the earliest, so that
    "earlier" means later in ``order``: ``last_valid`` then gives the next non-null
    value at or after each row, and ``prev`` the row after it.

    With ``store`` (for ``prev`` and ``running_sum`` by rows) the scanned chunks are stored, and what a chunk hands on is
    read off its last row. Use it where ``df`` is costly to compute, as it is then computed once.
    """
    prev = dict(prev or {})
    running_sum = dict(running_sum or {})
    max_before = dict(max_before or {})
    last_valid = dict(last_valid or {})
    if by_value and len(order) != 1:
        raise ValueError("by_value scans take exactly one order column")
    if by_value and backwards:
        raise ValueError("by_value scans run forwards only")
    if store and (by_value or max_before or last_valid):
        raise ValueError("only previous rows and running sums by rows can be stored")
    along = F.desc if backwards else F.asc
    newest = F.min if backwards else F.max

    inputs = {}
    for kind, spec in (("p", prev), ("s", running_sum), ("m", max_before), ("l", last_valid)):
        for out, expr in spec.items():
            inputs[f"_{kind}_{out}"] = expr
    base = df.withColumns(inputs) if chunk is None else df.withColumns({CHUNK: chunk, **inputs})
    # Chunk ends are looked for before the rows move, so that only what each task found of them is shuffled.
    unmoved = base
    if repartition:
        base = base.repartition(key, CHUNK)

    w = Window.partitionBy(key, CHUNK).orderBy(*[along(c) for c in order])
    if by_value:
        before = w.rangeBetween(UNBOUNDED, -1)
        upto = w.rangeBetween(UNBOUNDED, 0)
    else:
        before = w.rowsBetween(UNBOUNDED, -1)
        # Looking back from the end, what a copy of the row carries is found too.
        upto = w.rangeBetween(UNBOUNDED, Window.currentRow) if backwards else w.rowsBetween(UNBOUNDED, 0)
    ordfields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]

    scanned_cols = {}
    aggs = []
    if prev:
        scanned_cols["_first"] = F.count(F.lit(1)).over(before) == 0
        if [df.schema[c].dataType for c in order] == [T.TimestampType(), T.LongType()]:
            newest_by = F.min_by if backwards else F.max_by
            aggs += [newest_by(f"_p_{o}", event_place(*order)).alias(f"_bp_{o}") for o in prev]
        else:
            last = newest(F.struct(*ordfields, *[F.col(f"_p_{o}") for o in prev]))
            aggs += [last[f"_p_{o}"].alias(f"_bp_{o}") for o in prev]
    for o in prev:
        v = F.col(f"_p_{o}")
        scanned_cols[f"_ip_{o}"] = F.last(v).over(before) if by_value else F.lag(v).over(w)
    for o in running_sum:
        scanned_cols[f"_is_{o}"] = F.sum(F.col(f"_s_{o}")).over(upto)
        aggs.append(F.sum(F.col(f"_s_{o}")).alias(f"_bs_{o}"))
    for o in max_before:
        scanned_cols[f"_im_{o}"] = F.max(F.col(f"_m_{o}")).over(before)
        aggs.append(F.max(F.col(f"_m_{o}")).alias(f"_bm_{o}"))
    for o in last_valid:
        v = F.col(f"_l_{o}")
        scanned_cols[f"_il_{o}"] = F.last(v, ignorenulls=True).over(upto)
        aggs.append(newest(F.when(v.isNotNull(), F.struct(*ordfields, v.alias("v")))).alias(f"_bl_{o}"))

    wc = Window.partitionBy(key).orderBy(along(CHUNK))
    earlier = wc.rowsBetween(UNBOUNDED, -1)
    bound_cols = [F.col(key), F.col(CHUNK)]
    for o in prev:
        bound_cols.append(F.lag(f"_bp_{o}").over(wc).alias(f"_bp_{o}"))
    for o in running_sum:
        bound_cols.append(F.sum(f"_bs_{o}").over(earlier).alias(f"_bs_{o}"))
    for o in max_before:
        bound_cols.append(F.max(f"_bm_{o}").over(earlier).alias(f"_bm_{o}"))
    for o in last_valid:
        bound_cols.append(F.last(F.col(f"_bl_{o}.v"), ignorenulls=True).over(earlier).alias(f"_bl_{o}"))
    scanned = base.withColumns(scanned_cols)
    if store:
        scanned = reuse(scanned.withColumn("_end", F.lead(F.lit(1)).over(w).isNull()))
        handed_on = [F.col(f"_p_{o}").alias(f"_bp_{o}") for o in prev] + [F.col(f"_is_{o}").alias(f"_bs_{o}") for o in running_sum]
        ends = scanned.filter("_end").select(key, CHUNK, *handed_on)
    else:
        ends = unmoved.groupBy(key, CHUNK).agg(*aggs)
    joined = scanned.join(ends.select(*bound_cols), [key, CHUNK], "left")
    finals = {}
    for o in prev:
        finals[o] = F.when(F.col("_first"), F.col(f"_bp_{o}")).otherwise(F.col(f"_ip_{o}"))
    for o in running_sum:
        finals[o] = F.coalesce(F.col(f"_is_{o}"), F.lit(0)) + F.coalesce(F.col(f"_bs_{o}"), F.lit(0))
    for o in max_before:
        finals[o] = F.greatest(F.col(f"_im_{o}"), F.col(f"_bm_{o}"))
    for o in last_valid:
        finals[o] = F.coalesce(F.col(f"_il_{o}"), F.col(f"_bl_{o}"))
    out = joined.withColumns(finals)
    temp = [c for c in out.columns if c.startswith(_TEMP_PREFIXES)]
    if not keep_chunk:
        temp.append(CHUNK)
    return out.drop(*temp)
