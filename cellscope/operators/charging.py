"""The server's charging indicator, over arrival order, without a per-device task.

For a reading ``r`` the rows already stored are the device's rows with a
smaller ``seq`` (a multiset: exact copies count separately).  Among them,
ordered by ``(ts, seq)``, the second newest is the reference; ``r`` counts as
charging when its voltage is at least ``threshold`` above the reference, and
always when fewer than two rows are stored.

The second newest of an arrival-ordered prefix is a running "top two".  For
row ``j`` let ``N_j`` be the newest earlier row; the second newest of all rows
up to ``i`` is the maximum over ``j <= i`` of ``least(r_j, N_j)`` (plus
``r_j`` itself when ``seq_j`` has copies).  The same identity merges per-chunk
top-two pairs, so the computation runs on ``(device_id, seq chunk)``
partitions stitched by a small boundary table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.operators.sequence import CHUNK, DEVICE, UNBOUNDED, reuse, seq_chunk
from cellscope.operators.status import latest

BROADCAST_DEVICES = 1_000_000


def _both(a: Column, b: Column, fn) -> Column:
    return F.when(a.isNotNull() & b.isNotNull(), fn(a, b))


def _merge_second(a1: Column, a2: Column, b1: Column, b2: Column) -> Column:
    """Second largest of the union of two top-two pairs (NULLs mean "absent")."""
    return F.greatest(_both(a1, b1, F.least), a2, b2)


def charging_flag(
    df: DataFrame,
    *,
    threshold: float = 0.05,
    voltage: str = "voltage",
    out: str = "is_charging",
    seq_chunk_size: int = 65536,
    keep_reference: bool = False,
) -> DataFrame:
    """Add ``out``: the server rule applied to each row against earlier-arrived rows.

    ``df`` needs ``device_id``, ``seq``, ``ts`` and the voltage column.  With
    ``keep_reference`` the reference row's voltage is kept as ``reference_voltage``.
    """
    r = F.struct(F.col("ts").alias("t"), F.col("seq").alias("s"), F.col(voltage).alias("v"))
    base = df.withColumns({CHUNK: seq_chunk("seq", seq_chunk_size), "_r": r}).repartition(DEVICE, CHUNK)

    w = Window.partitionBy(DEVICE, CHUNK).orderBy("seq")
    before = w.rangeBetween(UNBOUNDED, -1)
    upto = w.rangeBetween(UNBOUNDED, 0)
    same = w.rangeBetween(0, 0)
    step1 = base.withColumns(
        {
            "_n_ex": F.max("_r").over(before),
            "_copies": F.count(F.lit(1)).over(same),
        }
    )
    cand = F.greatest(_both(F.col("_r"), F.col("_n_ex"), F.least), F.when(F.col("_copies") >= 2, F.col("_r")))
    step2 = step1.withColumn("_cand", cand).withColumns(
        {
            "_s_ex": F.max("_cand").over(before),
            "_n_in": F.max("_r").over(upto),
            "_s_in": F.max("_cand").over(upto),
        }
    )

    # One row per chunk: its top two, then the top two of all earlier chunks.
    wc = Window.partitionBy(DEVICE).orderBy(CHUNK)
    earlier = wc.rowsBetween(UNBOUNDED, -1)
    chunks = step2.groupBy(DEVICE, CHUNK).agg(F.max("_n_in").alias("_c1"), F.max("_s_in").alias("_c2"))
    chunks = chunks.withColumn("_p1_ex", F.max("_c1").over(earlier))
    chunks = chunks.withColumn(
        "_ccand", F.greatest(F.col("_c2"), _both(F.col("_c1"), F.col("_p1_ex"), F.least))
    ).select(
        DEVICE,
        CHUNK,
        F.col("_p1_ex").alias("_p1"),
        F.max("_ccand").over(earlier).alias("_p2"),
    )

    joined = step2.join(chunks, [DEVICE, CHUNK], "left")
    second = _merge_second(F.col("_p1"), F.col("_p2"), F.col("_n_ex"), F.col("_s_ex"))
    ref_v = second.getField("v")
    flag = F.when(second.isNull(), F.lit(True)).otherwise(
        F.coalesce(F.col(voltage) - ref_v >= F.lit(threshold), F.lit(False))
    )
    result = joined.withColumn(out, flag)
    if keep_reference:
        result = result.withColumn("reference_voltage", ref_v)
    return result.drop(CHUNK, "_r", "_n_ex", "_copies", "_cand", "_s_ex", "_n_in", "_s_in", "_p1", "_p2")


def rows_for_later_flags(df: DataFrame) -> DataFrame:
    """The few rows of each device that flags of rows arriving later can depend on, with copies.

    A flag refers to the second newest of the rows with a smaller ``seq``. More than two copies of a row never matter. So the
    four newest rows hold the reference of every later row, and also that of further copies of the last one.
    """
    one = F.lit(1)
    # Spark keeps the newest rows of each device and task before it shuffles them; only those are searched for copies.
    times = Window.partitionBy(DEVICE).orderBy(F.desc("ts"), F.desc("seq"))
    df = df.withColumn("_rank", F.dense_rank().over(times)).filter(F.col("_rank") <= 4).drop("_rank")
    copies = df.groupBy(DEVICE, "seq", "ts", "voltage").agg(F.count(one).alias("_copies"))
    copies = copies.withColumn("_copy", F.explode(F.sequence(one, F.least("_copies", F.lit(2)).cast("int")))).drop("_copies")
    newest = Window.partitionBy(DEVICE).orderBy(F.desc("ts"), F.desc("seq"), "_copy")
    return copies.withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") <= 4).drop("_rank", "_copy")


def latest_charging_flag(df: DataFrame, *, threshold: float = 0.05) -> DataFrame:
    """Each device's latest row with ``is_charging``, without flagging the rows before it.

    The reference is the second newest of the rows that arrived before the latest one. Spark
    keeps two candidates per device and task before it shuffles them. The latest rows, one
    small row per device, are broadcast up to ``BROADCAST_DEVICES`` devices and joined by a shuffle beyond.
    """
    last = reuse(latest(df))
    arrived = last.select(DEVICE, F.col("seq").alias("_last_seq"))
    if last.count() <= BROADCAST_DEVICES:
        arrived = F.broadcast(arrived)
    newest = Window.partitionBy(DEVICE).orderBy(F.col("ts").desc(), F.col("seq").desc())
    second = (
        df.select(DEVICE, "seq", "ts", F.col("voltage").alias("_reference"))
        .join(arrived, DEVICE)
        .filter(F.col("seq") < F.col("_last_seq"))
        .withColumn("_rank", F.row_number().over(newest))
        .filter(F.col("_rank") == 2)
        .select(DEVICE, "_reference", F.lit(True).alias("_stored"))
    )
    rises = F.coalesce(F.col("voltage") - F.col("_reference") >= F.lit(threshold), F.lit(False))
    flagged = last.join(second, DEVICE, "left").withColumn("is_charging", F.col("_stored").isNull() | rises)
    return flagged.drop("_reference", "_stored")
