"""Packing documents into training sequences: concatenate, then cut at fixed windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tokens import encode_documents, part_offsets
from cardwatch.session import saved


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the joined ids of all documents into windows of ``window`` ids.

    Documents are encoded once and keep the order of their partitions.  A
    prefix sum in two passes (inside each partition, then over the partition
    totals) gives every document its place in the joined stream, and a
    document that crosses the end of a window is cut there.  Every window is
    full but the last, so at most ``window - 1`` places stay empty in all.

    One row per piece: ``doc_id``, ``start`` (the document's ids before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` (the
    piece's place in its sequence).  Documents without text are one end id;
    repeated rows are packed as often as they occur; an empty table gives no
    pieces.  Other columns of ``docs`` are not read.
    """
    encoded = saved(encode_documents(docs, tokenizer, end_id), "packing")
    first = F.col("part_offset") + F.col("part_start")
    cuts = encoded.join(part_offsets(encoded, "n_tokens"), "part").select(
        "doc_id",
        "ids",
        "n_tokens",
        first.alias("first"),
        F.explode(
            F.sequence(F.floor(first / window), F.floor((first + F.col("n_tokens") - 1) / window))
        ).alias("sequence_id"),
    )
    begin = F.greatest(F.col("sequence_id") * window, F.col("first"))
    end = F.least((F.col("sequence_id") + 1) * window, F.col("first") + F.col("n_tokens"))
    pieces = cuts.select("*", (begin - F.col("first")).alias("start"), (end - begin).alias("length"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.col("ids").substr((F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (begin - F.col("sequence_id") * window).alias("offset"),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences from their pieces: ``sequence_id``, ``doc_ids`` and ``ids``, both in order.

    A sequence has at most as many pieces as ids, so no group outgrows the
    window, however long or frequent a document is.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate(F.col("parts.ids"), F.lit(b""), lambda done, ids: F.concat(done, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))
    )
