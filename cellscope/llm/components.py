"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.session import job_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (``a``, ``b``), as ``node, component``.

    Alternates "large star" and "small star" steps (Kiveris et al., 2014): every node's
    neighbours are tied to the smallest among them until only stars are left. Each step is an aggregation
    and a join, and is written, so that a lost executor costs one step.
    """
    spark, folder = links.sparkSession, job_dir(links.sparkSession, "components")
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    step, before = 0, None
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.col("n")).alias("m"))
        large = both.join(least, both["a"] == least["n"]).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        small = large.join(least, large["a"] == least["n"]).select("a", "b", "m")
        edges = (
            small.select("a", F.col("m").alias("b"))
            .union(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
            .filter("a <> b")
            .distinct()
        )
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
