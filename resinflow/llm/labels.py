"""Choosing labelled documents to learn from, within a stated bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 30


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to: crc32 of its id's text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def drawn(rows: DataFrame, bound: int) -> DataFrame:
    """About ``bound`` rows at most, drawn evenly by a hash of ``doc_id``, and never more than twice as many."""
    share = min(1.0, bound / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE)) < int(share * HASH_RANGE)).limit(2 * bound)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``bound`` labelled documents at most.

    Ids whose labels are null or contradict each other are left out. Only the
    drawn ids are broadcast, so document texts are not shuffled.
    """
    clean = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
             .where("label = _most").select("doc_id", "label"))
    return docs.select("doc_id", "text").join(F.broadcast(drawn(clean, bound)), "doc_id").select("text", "label")
