"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as Parquet, and all but the last return documents
in the columns of the input: quality rules cut boilerplate lines and drop failing documents, the
classifier drops low quality, one document of each group of near copies stays, sources are mixed
to their weights, and the rest is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll import runtime
from tillroll.llm.line_rules import cleaned_documents
from tillroll.llm.mixing import mixed_documents
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import good_documents
from tillroll.llm.simhash import without_near_duplicates
from tillroll.llm.text import read_documents


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return cleaned_documents(docs)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return good_documents(docs, read_documents(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed_documents(docs, tokenizer_file())


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the session's shared folder."""
    folder = runtime.new_work_dir(spark, "corpus")
    docs = read_documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
