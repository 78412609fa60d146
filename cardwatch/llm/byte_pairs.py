"""Byte-pair encoding and decoding from a table of token ranks, by replaying its merges over many words at once."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.tokens import ID_TYPE, ChunkMemory

# How texts are split before merging; no token crosses the end of a match.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Documents whose words are merged together.
_TOGETHER = 500


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (a token in base 64 and its rank on each line), in order of rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in ranked]


class MergeReplay:
    """Applies the merges of a vocabulary to all words of a set, in the order of their ranks.

    An index leads from each merge that is possible somewhere to the places
    of its pairs in all words.  The lowest rank is taken from it, its pairs
    are joined from left to right, and only the pairs with the two neighbours
    of a joined one are looked up anew.  Tokens of a trained vocabulary are
    made from tokens of lower rank, so no merge has to be taken up again.
    The work grows with the bytes of the words, also within one long word.
    """

    def __init__(self, tokens: list[bytes]):
        rank_of = {token: rank for rank, token in enumerate(tokens)}
        self._size = len(tokens)
        self._rank_of_byte = np.array([rank_of[bytes([value])] for value in range(256)])
        self._merges = {
            rank_of[token[:cut]] * self._size + rank_of[token[cut:]]: rank
            for rank, token in enumerate(tokens)
            for cut in range(1, len(token))
            if token[:cut] in rank_of and token[cut:] in rank_of
        }
        self._first = np.array(
            [[self._merges.get(left * self._size + right, -1) for right in self._rank_of_byte] for left in self._rank_of_byte]
        )

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers; no word may be empty."""
        if not words:
            return []
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(word) for word in words])
        starts = np.concatenate([[0], ends[:-1]])
        after, before = np.arange(1, len(text) + 1), np.arange(-1, len(text) - 1)
        after[ends - 1] = before[starts] = -1
        possible = np.append(self._first[text[:-1], text[1:]], -1)
        possible[ends - 1] = -1
        by_rank = np.argsort(possible, kind="stable")
        ranks, firsts = np.unique(possible[by_rank], return_index=True)
        places = {rank: own.tolist() for rank, own in zip(ranks.tolist(), np.split(by_rank, firsts[1:])) if rank >= 0}
        tokens = np.array(self._merge(self._rank_of_byte[text].tolist(), possible.tolist(), after.tolist(), before.tolist(), places))
        left = tokens >= 0
        cuts = np.concatenate([[0], np.cumsum(left)[ends - 1]]) * ID_TYPE.itemsize
        ids, cuts = tokens[left].astype(ID_TYPE).tobytes(), cuts.tolist()
        return [ids[begin:end] for begin, end in zip(cuts, cuts[1:])]

    def _merge(self, tokens: list, possible: list, after: list, before: list, places: dict[int, list]) -> list:
        """Join pairs until none is left; places that went into the token before them become -1."""
        merges, size = self._merges, self._size
        waiting = list(places)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            for at in sorted(places.pop(rank)):
                if possible[at] != rank:
                    continue  # one of the two was joined with its other neighbour
                gone = after[at]
                tokens[at], tokens[gone] = rank, -1
                possible[at] = possible[gone] = -1
                after[at] = follower = after[gone]
                changed = []
                if follower >= 0:
                    before[follower] = at
                    changed.append((at, merges.get(rank * size + tokens[follower])))
                if (leader := before[at]) >= 0:
                    changed.append((leader, merges.get(tokens[leader] * size + rank)))
                for place, merged in changed:
                    if merged is None:
                        possible[place] = -1
                        continue
                    possible[place] = merged
                    if merged in places:
                        places[merged].append(place)
                    else:
                        places[merged] = [place]
                        heappush(waiting, merged)
        return tokens


class _Encoder(ChunkMemory):
    def __init__(self, path: str):
        import regex

        self._split = regex.compile(SPLIT)
        self._replay = MergeReplay(read_ranks(path))
        super().__init__(self._merge_new)

    def _merge_new(self, new: set[str]) -> dict[str, bytes]:
        matches = {chunk: self._split.findall(chunk) for chunk in new}
        words = list(set().union(*matches.values()))
        ids = dict(zip(words, self._replay([word.encode() for word in words])))
        return {chunk: b"".join(map(ids.__getitem__, own)) for chunk, own in matches.items()}


# One per worker process and rank file, kept between tasks.
_ENCODERS: dict[str, _Encoder] = {}


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for each row of ``docs``.

    Each task takes the distinct words of a few hundred documents at a time
    and replays the merges over all of them; words that repeat are remembered.
    A null or empty text has no ids.  Repeated rows and ids are kept, and other
    columns are not read.  There are no special tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks not in _ENCODERS:
            _ENCODERS[ranks] = _Encoder(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                rows = batch.slice(at, _TOGETHER)
                ids = _ENCODERS[ranks](rows.column(1).to_pylist())
                ends = np.cumsum([0] + [len(own) // ID_TYPE.itemsize for own in ids], dtype=np.int32)
                flat = np.frombuffer(b"".join(ids), ID_TYPE).astype(np.int32)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(ends, flat)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids", name: str = "bytes") -> DataFrame:
    """Replace the column ``ids`` by ``name``, the bytes that the ids stand for; null stays null.

    The bytes of a whole text are its UTF-8 form; a cut list of ids may end within a character.
    """
    others = [column for column in encoded.columns if column != ids]
    schema = T.StructType([*encoded.select(*others).schema.fields, T.StructField(name, T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = read_ranks(ranks).__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                rows = batch.slice(at, _TOGETHER)
                texts = [None if own is None else b"".join(map(token, own)) for own in rows.column(len(others)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(texts, pa.binary())], names=schema.names)

    return encoded.select(*others, ids).mapInArrow(decode, schema)
