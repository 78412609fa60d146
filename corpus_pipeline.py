"""Corpus preparation: from raw documents to packed training sequences, in stages that keep their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import language, mixing, near_duplicates, packing, personal_data
from cardwatch.llm.tokens import default_tokenizer
from cardwatch.session import new_work_dir
from cardwatch.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least half in one language, and set ``lang`` to it.

    If there are no labels to learn languages from, every document with a letter stays as it is.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(language.has_letter(F.col("text"))).select(*COLUMNS)
    found = language.identify_languages(docs.select(*COLUMNS), model)
    told = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)
    return found.where(told).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    redacted = personal_data.redact_personal_data(docs.select(*COLUMNS))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources meet their weights, none above two epochs."""
    return mixing.mix_documents(docs.select(*COLUMNS), mixing.cycled_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1,024 token ids with the documents in them."""
    return packing.sequences(packing.pack_documents(docs, default_tokenizer()))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's output is written and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{work}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
