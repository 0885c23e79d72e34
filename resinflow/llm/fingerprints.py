"""Document fingerprints from closed syncmers, built from SQL functions alone.

Of all runs of ``RUN`` words, those are anchors whose smallest word code is that
of their first or last word. Whether a run is an anchor depends on its own words
only, so an edit changes no anchor that it does not touch. All anchors are kept
in text order. The likeness of two texts is the share of their anchors that can
be matched in the same order. A fingerprint lists the anchors' codes as text, so
stored fingerprints can be compared without their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from resinflow.llm.components import stored
from resinflow.sources.tables import read_table

RUN = 5
LOW = "4294967295L"  # the lower 32 bits
NO_ID = -(1 << 63)


def anchors(text: str) -> Column:
    """All anchor codes of a text column in text order, each once: an anchor that comes again gets a code of its own.

    A text of fewer than ``RUN`` words, or whose runs are no anchors, has its
    whole word sequence as its only anchor; one without words, or null, has none.
    """
    # transform(array(x), x -> ...)[0] names an intermediate value, so that it is computed once per row.
    return F.expr(f"""
        transform(array(transform(filter(split(coalesce({text}, ''), '[ \\\\t-\\\\r]+'), w -> w <> ''), w -> hash(w))), words ->
            transform(array(
                CASE WHEN size(words) >= {RUN} THEN
                    transform(filter(transform(sequence(1, size(words) - {RUN - 1}), i -> slice(words, i, {RUN})),
                                     run -> array_min(run) IN (run[0], run[{RUN - 1}])), run -> hash(run))
                ELSE cast(array() AS array<int>) END), found ->
                {_numbered("IF(size(found) > 0 OR size(words) = 0, found, array(hash(words)))")})[0])[0]""")


def _numbered(codes: str) -> str:
    """SQL that gives each repetition of a code in an array another code, made from how often it came before.

    Equal codes stand together once sorted, so their number is the distance from the first of them.
    """
    return f"""transform(array({codes}), codes -> IF(size(array_distinct(codes)) = size(codes), codes,
        transform(array(sort_array(transform(codes, (c, i) -> shiftleft(cast(c AS bigint), 32) | i))), placed ->
            transform(array(filter(sequence(0, size(placed) - 1),
                                   k -> k = 0 OR shiftright(placed[k], 32) <> shiftright(placed[greatest(k - 1, 0)], 32))), firsts ->
                transform(sort_array(flatten(transform(firsts, (first, r) ->
                    transform(sequence(first, coalesce(get(firsts, r + 1), size(placed)) - 1), i ->
                        shiftleft(placed[i] & {LOW}, 32) | ({LOW} & cast(IF(i > first, hash(cast(shiftright(placed[i], 32) AS int), i - first),
                                                                            cast(shiftright(placed[i], 32) AS int)) AS bigint)))))),
                    x -> cast(shiftright(shiftleft(x, 32), 32) AS int)))[0])[0]))[0]"""


def fingerprint(codes: str) -> Column:
    """All anchor codes in order as text, which ``anchors_of`` reads again; empty for a text without any."""
    return F.expr(f"array_join(transform({codes}, c -> cast(c AS string)), ' ')")


def anchors_of(fingerprint: str) -> Column:
    """The anchor codes that a fingerprint lists."""
    return F.expr(f"transform(filter(split({fingerprint}, ' '), c -> c <> ''), c -> cast(c AS int))")


def likeness(left: str, right: str) -> Column:
    """Share of anchors matched in order, 0 to 1; two texts without anchors are alike, one without is like no other.

    The common anchors are cut into runs that follow each other in both texts.
    The heaviest chain of runs that keeps their order is the longest common subsequence.
    """
    placed = "sort_array(transform({0}, (c, i) -> shiftleft(cast(c AS bigint), 32) | i))"
    return F.expr(f"""
        transform(array(struct(array_intersect({left}, {right}) AS l, array_intersect({right}, {left}) AS r)), common ->
            transform(array(IF(common.l = common.r, size(common.l),
                transform(array(struct({placed.format("common.l")} AS l, {placed.format("common.r")} AS r)), by_code ->
                    transform(array(transform(
                        sort_array(transform(by_code.l, (x, k) -> shiftleft(x & {LOW}, 32) | (by_code.r[k] & {LOW}))),
                        x -> cast(x & {LOW} AS int))), places ->
                        transform(array(filter(sequence(0, size(places) - 1),
                                               k -> k = 0 OR places[greatest(k - 1, 0)] + 1 <> places[k])), starts ->
                            aggregate(
                                transform(starts, (k, i) -> struct(places[k] AS at, coalesce(get(starts, i + 1), size(places)) - k AS n)),
                                cast(array() AS array<struct<at: int, n: int>>),
                                (best, run) -> transform(
                                    array(run.n + coalesce(array_max(transform(filter(best, b -> b.at < run.at), b -> b.n)), 0)),
                                    n -> concat(filter(best, b -> b.at < run.at OR b.n > n), array(struct(run.at AS at, n AS n))))[0],
                                best -> array_max(transform(best, b -> b.n))))[0])[0])[0])), matched ->
                IF(size({left}) + size({right}) = 0, 1D,
                   matched / cast(size({left}) + size({right}) - matched AS double)))[0])[0]""")


def successors(keys: DataFrame) -> DataFrame:
    """Each key (``doc_id``, ``code``) with the next one in descending order; after the last comes the first.

    Keys are sorted in ranges, so no task sees them all; only one key per range is compared across ranges.
    """
    ranged = stored(keys.repartitionByRange("doc_id", "code").withColumn("part", F.spark_partition_id()), "ranges")
    down = [F.desc("doc_id"), F.desc("code")]
    within = ranged.withColumn("next", F.lead(F.struct("doc_id", "code")).over(Window.partitionBy("part").orderBy(*down)))
    tops = ranged.groupBy("part").agg(F.max(F.struct("doc_id", "code")).alias("top"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("part"))
    ends = tops.select("part", F.coalesce(F.lead("top").over(order), F.first("top").over(order)).alias("after"))
    return within.join(F.broadcast(ends), "part").withColumn("next", F.coalesce("next", "after")).drop("part", "after")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited ones, whose later half gives way to the next document's beginning.

    Null text counts as empty. Rows that repeat an id and its text are one document in the order.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("code", F.xxhash64("text"))
    order = successors(texts.select("doc_id", "code", F.length("text").alias("n")).distinct())
    texts = texts.repartition("doc_id", "code")  # both sides of the last join read this one shuffle of whole texts
    copy = F.row_number().over(Window.partitionBy("doc_id", "code").orderBy("doc_id"))  # sorts as the joins do
    pieces = (texts.withColumn("copy", copy).where("copy = 1").withColumn("anchors", anchors("text")).join(
        order.select(F.col("next.doc_id").alias("doc_id"), F.col("next.code").alias("code"), F.col("doc_id").alias("for_id"),
                     F.col("code").alias("for_code"), "n"), ["doc_id", "code"])
        .select(F.col("for_id").alias("doc_id"), F.col("for_code").alias("code"),
                F.expr("left(text, n div 2)").alias("piece"), F.col("anchors").alias("next_anchors")))
    edited = (texts.join(pieces, ["doc_id", "code"]).withColumn("anchors", anchors("text")).withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.expr("concat(left(text, n_chars - n_chars div 2), piece)"))
              .withColumn("edited_anchors", anchors("edited")))
    return edited.select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("anchors").alias("fingerprint"), fingerprint("edited_anchors").alias("edited_fingerprint"),
        likeness("anchors", "edited_anchors").alias("near_edited"), likeness("anchors", "next_anchors").alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))
