"""A text corpus from raw documents to token ids.

Each stage takes what the one before kept and returns documents again; the
last returns token ids.  ``run`` writes the result of every stage to the shared
folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm import bytebpe, fmindex, language, neardup, personal
from macroseries.llm.columns import unused_name
from macroseries.session import run_folder

#: Documents that share at least this much of their five-word shingles are near duplicates.
NEAR_PERCENT = 80


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; set ``lang`` to the language of the text.

    The stated language stays only if no labels teach one.  The token ids carry
    ``lang``, so that training data can be mixed by it.
    """
    name = unused_name(docs, "language")
    found = language.with_language(docs.where(F.col("text").rlike(r"\p{L}")), language.learn_languages(docs), name)
    return found.withColumn("lang", F.coalesce(F.nullif(f"{name}.lang", F.lit(language.UNKNOWN)), "lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id and a text are one document, of which one row stays;
    rows that share only the id are different documents.
    """
    key = ["doc_id", unused_name(docs, "text_hash")]
    groups = neardup.grouped_documents(spark, docs, percent=NEAR_PERCENT)
    copies = groups.where(F.struct("doc_id", "text_hash") != F.col("first")).select("doc_id", "text_hash").toDF(*key)
    single = docs.withColumn(key[1], neardup.text_hash()).dropDuplicates(key)
    return single.join(copies, key, "left_anti").select(*docs.columns)


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """Documents with another text and its length."""
    return docs.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    name = unused_name(docs, "found")
    found = fmindex.with_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), column=name)
    return _with_text(found, f"{name}.clean", docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    name = unused_name(docs, "personal")
    return _with_text(personal.with_personal_data(docs, column=name), f"{name}.redacted", docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and language of every text, with digests of the ids and of the bytes they decode to."""
    return bytebpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], bytebpe.RANKS_FILE), "lang")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", redact_personal_data),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
