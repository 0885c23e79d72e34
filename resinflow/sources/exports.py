"""Report collections as the crawler exports them: text files with one JSON document per line.

An export may hold broken lines, for instance where the crawler stopped while
writing. A line counts as a document only if all of it can be read with the
article schema; others are kept as they are, in a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resinflow.sources import articles as A

BROKEN = "_broken"


def read_export(spark: SparkSession, path: str, polymer: str) -> DataFrame:
    """One row per line of an export: the article's columns with ``polymer``,
    ``published`` and ``report_day``, the text ``line`` and ``corrupt`` (1 or
    0). Broken lines have no other values, not even those before the break.
    Empty lines are skipped."""
    schema = T.StructType([*A.ARTICLE_SCHEMA.fields, T.StructField(BROKEN, T.StringType())])
    lines = spark.read.text(path).where(F.trim("value") != "")
    parsed = lines.select(F.col("value").alias("line"), F.from_json("value", schema, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}).alias("doc"))
    whole = F.col("doc").isNotNull() & F.col(f"doc.{BROKEN}").isNull()
    rows = parsed.select("line", F.when(whole, 0).otherwise(1).alias("corrupt"),
                         *[F.when(whole, F.col(f"doc.{name}")).alias(name) for name in A.ARTICLE_SCHEMA.names])
    return A.with_published(rows).withColumn("polymer", F.lit(polymer))
