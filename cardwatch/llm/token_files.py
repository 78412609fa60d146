"""Compressed token files: documents in ascending id order, in blocks that decode on their own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm import rans
from cardwatch.llm.tokens import ENCODED, ID_TYPE, encode_documents, part_offsets
from cardwatch.session import saved

# Ids of a block; a longer document makes its block longer.
BLOCK_IDS = 1 << 20

BLOCKS = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("part_start", T.LongType()),
        T.StructField("n_ids", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("doc_sizes", T.ArrayType(T.LongType())),
        T.StructField("words", T.BinaryType()),
        T.StructField("checkpoint_positions", T.ArrayType(T.LongType())),
        T.StructField("checkpoint_states", T.BinaryType()),
        T.StructField("checksum", T.LongType()),
    ]
)
_ARROW_BLOCKS = pa.schema(
    [
        ("part", pa.int32()),
        ("part_start", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_sizes", pa.list_(pa.int64())),
        ("words", pa.binary()),
        ("checkpoint_positions", pa.list_(pa.int64())),
        ("checkpoint_states", pa.binary()),
        ("checksum", pa.int64()),
    ]
)


def id_counts(encoded: DataFrame) -> DataFrame:
    """How often each id occurs in all documents: ``id``, ``count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            _, places, data = batch.column(0).buffers()
            ends = np.frombuffer(places, np.int32)[batch.column(0).offset :][[0, batch.num_rows]]
            found = np.bincount(np.frombuffer(data, np.uint8)[ends[0] : ends[1]].view(ID_TYPE))
            if len(found) > len(counts):
                counts = np.pad(counts, (0, len(found) - len(counts)))
            counts[: len(found)] += found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    found = encoded.select("ids").mapInArrow(count, "id long, n long")
    return found.groupBy("id").agg(F.sum("n").alias("count"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every text and write its ids, ended by ``end_id``, below ``path``.

    ``path/frequencies`` holds the table that all blocks share, counted over
    all documents; ``path/blocks`` the blocks.  Documents are sorted by
    ``doc_id`` over ranges (null first, then by text).  A block holds whole
    documents, the states at its checkpoints and a checksum, so blocks
    decode in parallel.  Null texts count as empty; repeated rows are
    written as often as they occur; an empty table writes no blocks.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = saved(encode_documents(ordered, tokenizer, end_id), "token-files")
    id_counts(encoded).coalesce(1).write.parquet(f"{path}/frequencies")
    table = _read_table(docs.sparkSession, path)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = rans.FrequencyTable(table)
        waiting: list[tuple[int | None, np.ndarray]] = []
        begin, size = (0, 0), 0
        for batch in batches:
            parts, starts = batch.column("part").to_pylist(), batch.column("part_start").to_pylist()
            for doc_id, ids, part, start in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), parts, starts):
                # A task may read several files: a block only joins documents that follow each other.
                if waiting and (size >= BLOCK_IDS or (part, start) != (begin[0], begin[1] + size)):
                    yield _block(waiting, begin, shared)
                    waiting, size = [], 0
                if not waiting:
                    begin = (part, start)
                waiting.append((doc_id, np.frombuffer(ids.as_buffer(), ID_TYPE)))
                size += len(waiting[-1][1])
        if waiting:
            yield _block(waiting, begin, shared)

    encoded.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")


def _block(documents: list[tuple[int | None, np.ndarray]], begin: tuple[int, int], table: rans.FrequencyTable):
    block = rans.encode(np.concatenate([ids for _, ids in documents]), table)
    values = [
        begin[0],
        begin[1],
        block.n_ids,
        [doc_id for doc_id, _ in documents],
        [len(ids) for _, ids in documents],
        block.words.astype("<u4").tobytes(),
        block.positions.tolist(),
        block.states.astype("<u8").tobytes(),
        block.checksum,
    ]
    return pa.RecordBatch.from_pylist([dict(zip(BLOCKS.names, values))], schema=_ARROW_BLOCKS)


def _read_table(spark: SparkSession, path: str) -> np.ndarray:
    """Counts by id; a table no longer than the tokenizer's vocabulary."""
    rows = spark.read.schema("id long, count long").parquet(f"{path}/frequencies").toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["count"].to_numpy(np.int64)
    return counts


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents from token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    Each block is decoded by itself and checked against its checksum.
    """
    table = _read_table(spark, path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = rans.FrequencyTable(table)
        for batch in batches:
            for row in range(batch.num_rows):
                stored = {name: batch.column(name)[row] for name in BLOCKS.names}
                states = np.frombuffer(stored["checkpoint_states"].as_buffer(), "<u8").reshape(-1, rans.LANES)
                ids = rans.decode(
                    rans.Block(
                        stored["n_ids"].as_py(),
                        np.frombuffer(stored["words"].as_buffer(), "<u4"),
                        np.array(stored["checkpoint_positions"].as_py(), np.int64),
                        states,
                        stored["checksum"].as_py(),
                    ),
                    shared,
                ).astype(ID_TYPE)
                sizes = np.array(stored["doc_sizes"].as_py(), np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        stored["doc_ids"].values,
                        pa.array([ids[end - n : end].tobytes() for n, end in zip(sizes, ends)], pa.binary()),
                        pa.array(sizes),
                        pa.array(np.full(len(sizes), stored["part"].as_py(), np.int32)),
                        pa.array(stored["part_start"].as_py() + ends - sizes),
                    ],
                    names=ENCODED.names,
                )

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    offsets = part_offsets(blocks, "n_ids")
    return (
        blocks.mapInArrow(documents, ENCODED)
        .join(offsets, "part")
        .select("doc_id", (F.col("part_offset") + F.col("part_start")).alias("start"), "n_tokens", "ids")
    )
