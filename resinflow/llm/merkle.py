"""A Merkle manifest of a dataset: one digest that changes when any row does,
and for every row the proof that it belongs to that digest.

Each source's rows, in id order, are the leaves of a tree whose nodes hash up
to ``FANOUT`` consecutive nodes below them; the sources' top nodes are joined
the same way into one root. Every node is labelled with the interval of leaf
ranks it covers. A node's parent is then the node one level up whose interval
contains its own, looked up by the bucket of ranks both fall into, and its
siblings are what remains of the parent's interval without its own.

All work is done by SQL functions on rows of digests. No source is gathered in
one task: ranks come from a range-partitioned sort, and each bucket holds at
most ``FANOUT`` nodes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resinflow.llm.components import stored
from resinflow.sources.tables import read_table

FANOUT = 16
STEPS = "array<struct<before string, after string>>"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def record_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: every field as its byte count, a colon and its text, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def ranked(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``low`` = ``high``: the row's rank (from 0) within its ``tree`` by ``order``, nulls first, and ``size``: the tree's rows.

    The rows are sorted over all tasks and numbered within each; only the
    counts of each task's part of a tree are added up over the tree.
    """
    by = [F.col(name).asc_nulls_first() for name in (tree, *order)]
    placed = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                    .withColumn("_place", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    parts = placed.groupBy(tree, "_part").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    parts = parts.selectExpr(f"`{tree}`", "_part", f"sum(_n) over (partition by `{tree}` order by _part) - _n - _first as _shift",
                             f"sum(_n) over (partition by `{tree}`) as size")
    return placed.join(parts, [tree, "_part"]).withColumns(
        {"low": F.col("_place") + F.col("_shift"), "high": F.col("_place") + F.col("_shift")}).drop("_place", "_part", "_shift")


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level, from the leaves up: ``tree``, ``low``, ``high``, ``size``, ``digest`` and ``parts``, the nodes below."""
    levels, width = [leaves], 1
    most = leaves.agg(F.max("size")).first()[0] or 0
    while width < most:
        below, width = levels[-1].where(F.col("size") > width), width * FANOUT
        runs = below.groupBy("tree", "size", F.expr(f"low div {width}")).agg(
            F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("parts"))
        levels.append(stored(runs.selectExpr("tree", "parts[0].low as low", "parts[size(parts) - 1].high as high", "size", "parts",
                                             "sha2(array_join(parts.digest, ''), 256) as digest"), "nodes"))
    return levels


def top_nodes(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every tree's top node."""
    tops = [nodes.where(F.col("size") <= FANOUT ** level).select("tree", "digest") for level, nodes in enumerate(levels)]
    found = tops[0]
    for nodes in tops[1:]:
        found = found.unionByName(nodes)
    return found


def with_paths(levels: list[DataFrame], starts: DataFrame) -> DataFrame:
    """The leaves with ``path``, the siblings before and after on every level upwards.

    ``starts`` holds each ``tree``'s ``path`` above its top node; its other columns are handed down to the leaves.
    """
    handed = [name for name in starts.columns if name not in ("tree", "path")]
    parents = None
    for level in range(len(levels) - 1, -1, -1):
        width = FANOUT ** level
        found = levels[level].where(F.col("size") <= width).join(starts, "tree")
        if parents is not None:
            above = parents.select(F.col("tree").alias("_tree"), F.col("low").alias("_low"), F.col("high").alias("_high"),
                                   F.col("parts").alias("_parts"), F.col("path").alias("_path"), *handed)
            below = levels[level].where(F.col("size") > width).join(above, F.expr(
                f"tree = _tree and low div {width * FANOUT} = _low div {width * FANOUT} and low >= _low and high <= _high"))
            step = F.expr("""array(struct(array_join(filter(_parts, p -> p.high < low).digest, '') as before,
                                          array_join(filter(_parts, p -> p.low > high).digest, '') as after))""")
            found = found.unionByName(below.withColumn("path", F.concat(step.cast(STEPS), "_path"))
                                      .drop("_tree", "_low", "_high", "_parts", "_path"))
        parents = found
    return parents


def folded(leaf: str, path: str) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.expr(f"aggregate({path}, {leaf}, (digest, step) -> sha2(concat(step.before, digest, step.after), 256))")


def proof_digest(path: str) -> Column:
    """SHA-256 of all siblings on a path, level by level and from left to right."""
    return F.expr(f"sha2(array_join(transform({path}, step -> concat(step.before, step.after)), ''), 256)")


def manifest(records: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to records with ``doc_id``, ``source`` and ``leaf``, their digest.

    Sources are ordered with null first; ids too, and repeated ids by their
    digest. Further columns are kept, but for those named like a new one. An empty table gives no rows.
    """
    used = {"tree", "digest", "low", "high", "size", "parts", "path", "subroot", "root"}
    kept = records.select([name for name in records.columns if name not in used])
    leaves = ranked(stored(kept.withColumns({"tree": F.coalesce(F.concat(F.lit("/"), "source"), F.lit("")), "digest": F.col("leaf")}),
                           "leaves"), "tree", ["doc_id", "leaf"])
    levels = tree_levels(leaves)
    subroots = top_nodes(levels).selectExpr("'' as tree", "tree as name", "digest")
    over = tree_levels(ranked(subroots, "tree", ["name"]))
    starts = top_nodes(over).select("tree", F.col("digest").alias("root"), F.array().cast(STEPS).alias("path"))
    starts = stored(with_paths(over, starts).selectExpr("name as tree", "digest as subroot", "root", "path"), "starts")
    return with_paths(levels, starts).select(*kept.columns, "subroot", "root", "path")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest, subroot, root and proof of every document, and whether a copy passes the check.

    In the copy, the capital letters A-Z of every fifth document (where 5
    divides the crc32 of its id) are small; those documents are found by the root that follows from their changed leaf.
    """
    docs = read_table(spark, tables_dir, "documents")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    records = docs.select("doc_id", "source", record_digest([F.col(name) for name in FIELDS]).alias("leaf"), F.when(
        changed, record_digest([small if name == "text" else F.col(name) for name in FIELDS])).alias("copy"))
    rows = manifest(records).withColumn("copy", F.coalesce("copy", "leaf"))
    rows = rows.select("doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"),
                       folded("copy", "path").alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
