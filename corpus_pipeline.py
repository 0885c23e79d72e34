"""Raw documents to token ids: filter by quality, keep one document of each
near-duplicate group, mask personal data, mix languages and encode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from resinflow.llm import bpe, labels, mixing, near_duplicates, personal_data, quality
from resinflow.llm.components import stored
from resinflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier rejects; it learns from at most ``quality.TRAINING_ROWS`` labelled ones."""
    model = quality.fit(labels.labelled_texts(docs, read_table(spark, sf_dir, "labels"), "quality", quality.TRAINING_ROWS))
    return quality.filtered(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, words=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return personal_data.with_masked_text(docs, personal_data.fit(docs)).selectExpr(
        *("cast(coalesce(length(text), n_chars) as bigint) as n_chars" if name == "n_chars" else f"`{name}`"
          for name in docs.columns))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lift the smaller languages' share of all tokens."""
    return mixing.mixed(docs, mixing.fit_languages(docs, read_table(spark, sf_dir, "labels")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the tokenizer file in ``TOKENIZER_DIR``."""
    return bpe.with_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                              ["doc_id", "lang", "source"])


STAGES = [("quality", keep_good_quality), ("near_duplicates", drop_near_duplicates),
          ("personal_data", mask_personal_data), ("mixing", mix_languages), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
