"""Each stage of the corpus pipeline on small made-up documents, odd ones among them."""

import os
import random

import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("dan", "fel", "gor", "hin", "jup")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, rate string"  # the last two clash


def prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def document(number: int | None, text: str | None, lang: str | None = "en") -> tuple:
    return number, text, lang, "web", None if text is None else len(text), "s", "r"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of labels: shouted texts with even ids are bad, plain ones with odd ids good."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, k % 2, 0) for k in range(160)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    rows = [document(k, prose(k) if k % 2 else prose(k).upper().replace(" ", "!! "), ("en", "de")[k // 2 % 2]) for k in range(160)]
    odd = [document(200, None), document(201, ""), document(202, prose(1)), document(203, prose(1) + " more"),
           document(None, prose(300)), document(204, prose(301, 20000), None), document(205, "write to a.b@c.example.org")]
    return spark.createDataFrame([*rows, *odd, rows[3]], SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, docs, tables, stage):
    assert stage(spark, docs.limit(0), tables).count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_return_the_columns_of_the_documents(spark, docs, tables, stage):
    assert stage(spark, docs, tables).schema.names == docs.columns


def test_bad_quality_goes_and_good_documents_stay(spark, docs, tables):
    left = {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, tables).collect()}
    assert {k for k in left if k is not None and k < 160} == set(range(1, 160, 2))
    assert {202, 203, 204} <= left


def test_one_document_of_each_group_stays(spark, docs, tables):
    left = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, tables).collect()]
    assert sorted(k for k in left if k is not None) == [*range(160), 200, 201, 204, 205]  # 202 and 203 copy 1, and 3 came twice
    assert left.count(None) == 1


def test_masking_keeps_rows_and_counts_characters_anew(spark, docs, tables):
    rows = corpus_pipeline.mask_personal_data(spark, docs, tables).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count()
    assert (found[205].text, found[205].n_chars) == ("write to <EMAIL>", 16)
    assert found[200].text is None and found[201].text == "" and found[1].text == prose(1)


def test_encoding_keeps_every_document(spark, docs, tables):
    rows = corpus_pipeline.encode(spark, docs, tables).collect()
    assert len(rows) == docs.count()
    assert all((len(r.ids) == 0) == (r.doc_id in (200, 201)) for r in rows)
