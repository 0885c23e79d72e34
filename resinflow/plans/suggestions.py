"""Registered plants that an unknown plant name in the reports may stand for.

Names are compared by edit distance. Only pairs that can be among the answers
are compared: a pair's distance is at least the longer length less the number
of characters both have, so its similarity cannot exceed their shared part. A
first look at the pairs that share a rare character gives each name a
similarity that its answers must reach; to reach it, a candidate must hold one
of the name's rarest characters, few of them where the bar is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resinflow.plans import plants
from resinflow.session import scratch_path
from resinflow.sources.tables import read_table

ANSWERS = 3
NAME, CANDIDATE = ["po_type", "raw_name"], ["po_type", "candidate"]


def characters(text: str) -> Column:
    """The characters (code points) of a text, the second and later ones of a kind numbered, so that they differ."""
    return F.expr(f"""transform(sequence(1, length({text})), i -> concat(substring({text}, i, 1),
        length(substring({text}, 1, i)) - length(replace(substring({text}, 1, i), substring({text}, i, 1), ''))))""")


def best_answers(pairs: DataFrame) -> DataFrame:
    """The most similar candidates of each name, with their ``rank``."""
    longer = F.greatest(F.length("raw_name"), F.length("candidate"))
    distance = F.levenshtein("raw_name", "candidate")
    scored = pairs.withColumn("distance", distance).withColumn("similarity", 1 - F.col("distance") / longer).where("similarity > 0")
    order = Window.partitionBy(*NAME).orderBy(F.desc("similarity"), "candidate")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ANSWERS)


def similar_names(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Up to ``ANSWERS`` most similar candidates (``po_type``, ``candidate``) of
    each name (``po_type``, ``raw_name``), the same as from comparing all pairs."""
    held = candidates.withColumn("_own", characters("candidate"))
    kinds = held.select("po_type", "candidate", F.explode("_own").alias("_kind"))
    rarity = kinds.groupBy("po_type", "_kind").agg(F.count("*").alias("_n"))
    parts = names.select(*NAME, F.explode(characters("raw_name")).alias("_kind")).join(rarity, ["po_type", "_kind"])
    parts = parts.withColumn("_place", F.row_number().over(Window.partitionBy(*NAME).orderBy("_n", "_kind")))

    first = parts.where("_place = 1").join(kinds, ["po_type", "_kind"]).select(*NAME, "candidate")
    bars = best_answers(first).where(F.col("rank") == ANSWERS).select(*NAME, F.col("similarity").alias("_bar"))
    # A candidate that reaches the bar shares at least bar * length characters, so it holds one of the others' number plus one.
    length = F.length("raw_name")
    kept = parts.join(bars, NAME, "left").withColumn("_bar", F.coalesce("_bar", F.lit(0.0))) \
        .withColumn("_known", F.count("*").over(Window.partitionBy(*NAME))) \
        .where(F.col("_place") <= F.col("_known") - F.greatest(F.ceil(F.col("_bar") * length - 1e-9), F.lit(1)) + 1)
    pairs = kept.join(kinds, ["po_type", "_kind"]).select(*NAME, "candidate").distinct()
    return best_answers(pairs).select(*NAME, "rank", "candidate", "distance", "similarity")


def plant_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registered names most similar to each reported plant name that no
    registered plant matches; a name without any has one row of nulls."""
    path = scratch_path(spark, "plant-names")
    plants.plant_name_canonical(spark, tables_dir).write.parquet(path)
    registered = read_table(spark, tables_dir, "plant_lines").select("po_type", F.col("prod_factory").alias("candidate")).distinct()
    names = spark.read.parquet(path).join(registered.withColumnRenamed("candidate", "prod_factory"), ["po_type", "prod_factory"], "left_anti") \
        .select(*NAME, "n_rows")
    found = names.join(similar_names(names, registered), NAME, "left")
    return found.select(*NAME, F.coalesce("rank", F.lit(1)).alias("rank"), "candidate", "distance", "similarity", "n_rows")
