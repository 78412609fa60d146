"""Token ids of whole texts, made in Spark tasks with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_TYPE = np.dtype("<u4")
# Unicode white space. A byte-level vocabulary never joins a character before a run of it to the run,
# nor a letter to a sign, digit or space after it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = " ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+(?![^\x00-@\\[-`{-\x7f])"
_CHUNK = re.compile(f"{_WORD}|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Distinct chunks that a worker process remembers before it forgets the rare ones.
_REMEMBERED = 600_000
# Longer chunks hardly repeat, so they are not kept.
_LONGEST = 60
# New words that are encoded as one text.
_TOGETHER = 1000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ChunkMemory:
    """Ids of texts, chunk by chunk (mostly a word with the space before it), each distinct chunk once.

    Byte-level vocabularies split a text at all places where it is cut here,
    so the ids of the chunks, joined, are the ids of the whole text.  ``learn``
    gives the ids of chunks that are not known yet.  Words repeat, so these are
    few; when the memory is full, words that came up only once are forgotten.
    """

    def __init__(self, learn: Callable[[set[str]], Mapping[str, bytes]]):
        self._learn = learn
        self._known: dict[str, bytes] = {}
        self._repeated: set[str] = set()

    def __call__(self, texts: Sequence[str | None]) -> list[bytes]:
        chunks = [_CHUNK.findall(text) if text else [] for text in texts]
        every = set().union(*chunks)
        new = every.difference(self._known)
        self._repeated.update(every.difference(new))
        if len(self._known) + len(new) > _REMEMBERED:
            common = self._repeated if len(self._repeated) < _REMEMBERED // 2 else every.difference(new)
            self._known = {chunk: self._known[chunk] for chunk in common | every.difference(new)}
            self._repeated = set()
        self._known.update(self._learn(new))
        ids = [b"".join(map(self._known.__getitem__, own)) for own in chunks]
        for chunk in new:
            if len(chunk) > _LONGEST:
                del self._known[chunk]
        return ids


class TextEncoder:
    """Encodes texts with a tokenizer file; few chunks reach the tokenizer."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # The strings of special tokens are ordinary text inside a document.
        self._tokenizer.encode_special_tokens = True
        # A byte-level vocabulary writes a token with one sign for each of its bytes.
        vocabulary = self._tokenizer.get_vocab()
        self._bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes_of[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._ids = ChunkMemory(self._learn)

    def __call__(self, texts: Sequence[str | None], end_id: int) -> list[bytes]:
        end = np.array([end_id], ID_TYPE).tobytes()
        return [ids + end for ids in self._ids(texts)]

    def _learn(self, new: set[str]) -> dict[str, bytes]:
        """Encode new chunks; words that begin with a space never join each other, so many make one text."""
        known = {}
        words = [chunk for chunk in new if chunk[0] == " " and chunk[1:].isalpha()]
        groups = [words[at : at + _TOGETHER] for at in range(0, len(words), _TOGETHER)]
        for group, ids in zip(groups, self._encode(["".join(group) for group in groups])):
            token_ends = np.cumsum(self._bytes_of[ids])
            word_ends = np.cumsum([len(word.encode()) for word in group])
            cuts = (np.searchsorted(token_ends, word_ends) + 1) * ID_TYPE.itemsize
            joined, begin = ids.tobytes(), 0
            for word, end in zip(group, cuts.tolist()):
                known[word] = joined[begin:end]
                begin = end
        others = list(new.difference(words))
        known.update(zip(others, (ids.tobytes() for ids in self._encode(others))))
        return known

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        # The fast form leaves out the places of tokens in the text.
        for encoded in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(encoded.ids, ID_TYPE)


_ENCODERS: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process, kept between tasks."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


ENCODED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("part_start", T.LongType()),
    ]
)


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """One row per document: its ids as little-endian unsigned 32-bit integers, ended by ``end_id``.

    ``part`` is the partition that held the document and ``part_start`` the
    number of ids of that partition's documents before it: the first pass of
    a distributed prefix sum.  Save the result before using these two, as
    another run may deal the documents differently.  A null text counts as
    an empty one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            # Few documents at a time keep long texts from piling up.
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = encoder(rows.column(1).to_pylist(), end_id)
                sizes = np.fromiter((len(x) // ID_TYPE.itemsize for x in ids), np.int64, len(ids))
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(ids, pa.binary()),
                        pa.array(sizes),
                        pa.array(np.full(len(ids), part, np.int32)),
                        pa.array(starts),
                    ],
                    names=ENCODED.names,
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, ENCODED)


def part_offsets(rows: DataFrame, size: str) -> DataFrame:
    """Second pass of the prefix sum: for each ``part`` the total of ``size`` over all earlier parts.

    The table has one row per partition, so one task can order it and every
    task can hold it: joining it moves no ids.
    """
    totals = rows.groupBy("part").agg(F.sum(size).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_offset")))
