"""The filters that take documents and return those they keep: whole rows, whatever their columns are called."""

from __future__ import annotations

import pytest

from conftest import data_dir
from tidewater.llm import decontamination, near_duplicates, passages, quality

# Names that the filters use inside, or might.
NAMES = ("row", "_row", "key", "_key", "_spans", "spans", "n_words", "hits", "ids", "text_key", "kept", "contaminated",
         "begin", "component_id", "set_key", "_")
STAGES = (quality.good_documents, near_duplicates.one_of_each_group, passages.without_repeats,
          decontamination.without_contaminated)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up labels and benchmark items."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (9, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", "what is the tallest mountain")], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage", STAGES)
def test_columns_of_any_name_survive(spark, tables, stage):
    rows = [(i, text, *(f"{name} {i}" for name in NAMES)) for i, text in enumerate(
        [None, "a quiet harbour at dawn", "", "ferries leave every hour from the northern pier", "!!!"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in NAMES))
    out = stage(spark, docs, tables)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == rows
    assert stage(spark, docs.where("false"), tables).count() == 0


def test_contaminated_documents_go(spark, tables):
    docs = spark.createDataFrame([(1, "Quiz: what is the tallest mountain?", 7), (2, "what is the tallest", 8)],
                                 "doc_id long, text string, n_words int")
    assert [tuple(r) for r in decontamination.without_contaminated(spark, docs, tables).collect()] == [
        (2, "what is the tallest", 8)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_good_documents_of_every_language_stay(spark, size):
    raw = data_dir(size)
    labels = spark.read.parquet(f"{raw}/labels.parquet")
    langs = spark.read.parquet(f"{raw}/documents.parquet").select("doc_id", "lang")
    judged = quality.document_quality(spark, raw).join(labels, "doc_id").join(langs, "doc_id").toPandas()
    good = judged[judged.quality == 1].groupby("lang").kept.mean()
    assert (good >= 0.9).all(), good
    assert judged[judged.quality == 0].kept.mean() <= 0.1
