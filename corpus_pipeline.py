"""Turns raw documents into token ids for language-model training, stage by stage.

Toxic documents go, then near-duplicates but for one of each group, then documents that hold benchmark passages. Personal
data is masked in what is left, and the texts are encoded. Every stage is written as Parquet before the next one reads it,
so a lost executor costs a part of one stage only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.bpe import encode_texts, read_vocabulary
from churnlens.llm.decontamination import find_contamination
from churnlens.llm.near_duplicates import link_near_duplicates
from churnlens.llm.pii import mask_personal_data
from churnlens.llm.toxicity import score_texts, train_toxicity
from churnlens.sources.tables import table_path
from churnlens.sources.workspace import output_path, write_and_read

#: Toxicity score from which a document is rejected.
REJECT_AT = 0.7


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not among the rejected ones; documents without a key stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Trains on the labels in the folder `source` and drops documents that score `REJECT_AT` or more."""
    model = train_toxicity(docs, spark.read.parquet(table_path(source, "labels")))
    return _without(docs, score_texts(docs, model).where(F.col("score") >= REJECT_AT))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps the document with the smallest key of each group that shares 80 % of its shingles of five words."""
    return _without(docs, link_near_duplicates(docs, shingle_words=5, percent=80).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents that hold most of an item of the benchmark in the folder `source`, in whatever order."""
    return _without(docs, find_contamination(docs, spark.read.parquet(table_path(source, "benchmark"))))


def mask_private(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """`doc_id` and token `ids` of every text, by the byte-level BPE vocabulary in `$TOKENIZER_DIR`."""
    return encode_texts(docs, read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private),
    ("encoding", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Applies all stages to the documents in the folder `source`.

    The result of each stage stays in a folder of this run under the session's shared checkpoint folder.
    """
    folder = output_path(spark, source, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(source, "documents"))
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, source), f"{folder}/{name}")
    return docs
