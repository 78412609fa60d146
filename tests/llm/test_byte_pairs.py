"""Byte-pair encoding by replayed merges, held against a library that merges each word on its own."""

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.llm import byte_pairs

TEXTS = ["one two  three\n\n four", None, "", " ", "aé ² x y 's don't", "one two  three\n\n four", "word, " * 3000, "x" * 5000,
         "\x1c\x85 　a", "<|endoftext|>", "aaaaaaa aaa", "ж" * 3001 + "漢字" * 500, "0123456789" * 300]


@pytest.fixture(scope="module")
def library():
    ranks = {token: rank for rank, token in enumerate(byte_pairs.read_ranks(byte_pairs.default_ranks()))}
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


ENCODER = byte_pairs._Encoder(byte_pairs.default_ranks())


def _ids(text):
    return byte_pairs.np.frombuffer(ENCODER([text])[0], byte_pairs.ID_TYPE).tolist()


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("aeinrtZé²ж5 \n\t\x1c　.,'!s<|>") | st.characters(codec="utf-8"), max_size=60))
def test_ids_equal_the_library(library, text):
    assert _ids(text) == library.encode_ordinary(text)


def test_every_token_is_one_id():
    tokens = byte_pairs.read_ranks(byte_pairs.default_ranks())
    found = byte_pairs.MergeReplay(tokens)(tokens)
    assert [int.from_bytes(ids, "little") for ids in found] == list(range(len(tokens)))


def test_round_trip_of_odd_texts(spark, library):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)] + [(None, "no id", None), (3, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = byte_pairs.encode_texts(docs, byte_pairs.default_ranks())
    found = {(r["doc_id"], tuple(r["ids"])) for r in encoded.collect()}
    assert found == {(i, tuple(library.encode_ordinary(text or ""))) for i, text, _ in rows}
    decoded = byte_pairs.decode_ids(encoded, byte_pairs.default_ranks()).collect()
    assert {(r["doc_id"], bytes(r["bytes"])) for r in decoded} == {(i, (text or "").encode()) for i, text, _ in rows}
    assert byte_pairs.encode_texts(docs.where("doc_id < -1"), byte_pairs.default_ranks()).isEmpty()


def test_job_gives_digests_of_ids_and_text(spark, odd, library):
    from cardwatch.llm.jobs import byte_pair_round_trip
    from cardwatch.sources.tables import read_table

    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for row in read_table(spark, odd, "documents").collect():
        text = row["text"] or ""
        ids = library.encode_ordinary(text)
        expected.append((row["doc_id"], len(ids), sha(" ".join(map(str, ids)).encode()), sha(text.encode())))
    assert sorted(map(tuple, byte_pair_round_trip(spark, odd).collect()), key=str) == sorted(expected, key=str)
