"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resinflow.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared scratch folder and read it back, which cuts its lineage."""
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _stars(links: DataFrame, both_ways: DataFrame) -> DataFrame:
    """Link every node's neighbours in ``links`` to the smallest node around it."""
    least = both_ways.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    return (links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node of ``links`` (longs ``a``, ``b``).

    Alternates between linking each node's larger and smaller neighbours to the
    smallest one near it until all links point at roots. Each round is a few
    joins on node keys, which pre-aggregate and may be split, so a node with
    very many links is no burden. Links of a node to itself and nulls are ignored.
    """
    state = None
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links = stored(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(around.where("b > a"), around)
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = down.groupBy("a").agg(F.min("b").alias("root"))
        links = down.join(small, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("root").alias("b")),
            F.struct("a", F.col("root").alias("b")))).alias("link")).select("link.*").where("a <> b").distinct()
