"""From raw documents to token ids, in stages that each store what they keep.

1. language: documents in no known language go.
2. copies: one document of each group of near copies stays.
3. benchmark: documents that hold passages of the benchmark go.
4. private: personal data is masked in the texts.
5. tokens: texts become token ids, and the text is what these ids decode to.

Each stage takes (spark, docs, folder of the tables) and works on all that the
stage before it kept. All but the last return the columns of their input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, language, private, similar
from strata.llm.components import stored
from strata.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.keep_known(spark, docs, language.train(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return similar.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.remove_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return private.mask(spark, docs, private.train())


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ids (packed), the number of ids, and the text decoded from them."""
    vocabulary = bpe.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    encoded = bpe.encode(docs, vocabulary).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
    # stored, since a task that both encodes and decodes holds two Python workers with a vocabulary each
    return bpe.decode(stored(encoded).withColumn("text", F.col("ids")), vocabulary, ids="text")


STAGES = [
    ("language", known_language),
    ("copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("private", without_private_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored as Parquet and read by the next."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
