"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept. All
but the last return the columns of ``documents``; ``sf_dir`` holds the labels and the
benchmark. Every stage is written as Parquet and read again, so a lost executor costs the
work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.decontamination import without_contaminated
from tidewater.llm.near_duplicates import one_of_each_group
from tidewater.llm.packing import pack_documents
from tidewater.llm.passages import without_repeats
from tidewater.llm.quality import good_documents
from tidewater.llm.text import scratch_table, table, tokenizer_file


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of the model's length.

    A missing text counts as an empty one, repeated rows are placed each on its own, and columns
    other than doc_id and text are left out.
    """
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark contamination", without_contaminated),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_table(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
