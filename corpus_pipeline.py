"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, written as Parquet and read again, so that a
lost executor or a stopped run repeats one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from loadlens.llm import decontaminate, jaccard_join, packing, secrets, toxicity
from loadlens.operators.dims import ensure_checkpoint_dir
from loadlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out toxic documents."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies (80 % of five-word runs in common)."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blot out secrets in the texts."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokenized documents in sequences of fixed length."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder. Their results stay in a new part of the checkpoint folder."""
    ensure_checkpoint_dir(spark)
    kept = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{kept}/{number}")
        docs = spark.read.parquet(f"{kept}/{number}")
    return docs
