"""Corpus jobs over the tables below a base folder; each returns one row per document, piece or neighbour."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    byte_pairs,
    language,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    token_files,
    whitening,
)
from cardwatch.llm.tokens import default_tokenizer
from cardwatch.session import new_work_dir, saved
from cardwatch.sources.tables import read_table


def _fold(folds: int):
    """A document's fold, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's ids lie in the packed sequences, with a checksum of each piece."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as compressed token files and list the documents as read back from them."""
    path = new_work_dir(spark, "corpus-tokens")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path, default_tokenizer())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by three-word shingles at 85 percent."""
    return near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"), words=3, percent=85)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 percent takes, with no source above two epochs."""
    docs = read_table(spark, sf_dir, "documents")
    sized = saved(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    plan = mixing.plan_mix(sized, mixing.cycled_weights(sized))
    return mixing.with_copies(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    labels = read_table(spark, sf_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_quality(read_table(spark, sf_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.3).cast("int")
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", predicted.alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of every document, learnt from three quarters of those with a known one."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.fit_languages(docs.where(_fold(4) != 2))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans; the basic kinds also as a digest."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    basic = F.filter("spans", lambda span: span["basic"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(basic, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(basic), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def license_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License statements in every document: exact ones with their places, and the labels of all rules."""
    found = licenses.scan_licenses(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    exact = F.filter("finds", lambda find: find["rank"] == 0)
    labels = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f["label"]))), ",")
    starts = F.transform(exact, lambda find: find["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("finds")).alias("labels"),
        F.coalesce(F.array_max(F.transform("finds", lambda find: find["weight"])), F.lit(0.0)).alias("score"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return neighbours.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document by token ranks and decode it again, with digests of the ids and of the decoded text."""
    ranks = byte_pairs.default_ranks()
    encoded = byte_pairs.encode_texts(read_table(spark, sf_dir, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = byte_pairs.decode_ids(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the 16 leading principal components, one row per component."""
    whole = whitening.whole_vectors(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    model = whitening.fit_whitening(whole)
    if model is None:
        model = whitening.Whitening(0, np.zeros(0, int), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    found = whitening.apply_whitening(whole, model, "vec_id")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
