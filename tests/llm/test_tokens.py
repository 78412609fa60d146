"""Encoding, packing and token files, held against direct encoding of whole texts."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardwatch.llm import packing, rans, token_files
from cardwatch.llm.tokens import ID_TYPE, TextEncoder, default_tokenizer

TEXTS = ["one two  three\n\n four", None, "", "aé ² x y 's don't", "one two  three\n\n four", "word, " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, text) for i, text in enumerate(TEXTS)] + [(None, "no id", None), (3, TEXTS[3], "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


ENCODER = TextEncoder(default_tokenizer())


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aZé²ж5 \n\t\x1c 　.,'!s<|>") | st.characters(codec="utf-8"), max_size=40))
def test_chunks_give_the_ids_of_the_whole_text(plain, text):
    assert np.frombuffer(ENCODER([text], 0)[0], ID_TYPE).tolist() == [*plain(text), 0]


def test_every_id_is_packed_once_without_gaps(docs, plain):
    pieces = packing.pack_documents(docs, default_tokenizer(), window=64).toPandas()
    whole = pieces.groupby("sequence_id")["length"].sum()
    assert (whole.iloc[:-1] == 64).all() and whole.sum() == sum(len(plain(r["text"])) + 1 for r in docs.collect())
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
    long = pieces[pieces["doc_id"] == 5].sort_values("start")
    assert np.frombuffer(b"".join(long["ids"]), ID_TYPE).tolist() == [*plain(TEXTS[5]), 0]
    sequences = packing.sequences(packing.pack_documents(docs, default_tokenizer(), window=64)).toPandas()
    assert len(sequences) == len(whole) and (sequences["ids"].str.len().sort_values().iloc[1:] == 256).all()


def test_token_files_round_trip(spark, docs, plain, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), default_tokenizer())
    read = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r["start"])
    expected = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    at = 0
    for row, doc in zip(read, expected, strict=True):
        ids = [*plain(doc["text"]), 2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc["doc_id"], at, len(ids))
        assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(ids, ID_TYPE).tobytes())
        at += len(ids)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("doc_id < -1")
    assert packing.pack_documents(none, default_tokenizer()).isEmpty()
    token_files.write_token_files(none, str(tmp_path / "t"), default_tokenizer())
    assert token_files.read_token_files(spark, str(tmp_path / "t")).isEmpty()


@pytest.mark.parametrize("n", [0, 1, rans.LANES, 3 * rans.STRIDE * rans.LANES + 17])
def test_codec_decodes_whole_and_from_checkpoints(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 50_000).astype(np.uint32)
    table = rans.FrequencyTable(np.bincount(ids, minlength=10))
    block = rans.encode(ids, table)
    assert (rans.decode(block, table) == ids).all()
    for at in range(len(block.positions)):
        size = rans.STRIDE * rans.LANES
        assert (rans.decode(block, table, at, 1) == ids[at * size : (at + 1) * size]).all()


def test_a_damaged_block_is_noticed():
    ids = np.arange(200_000, dtype=np.uint32) % 300
    table = rans.FrequencyTable(np.bincount(ids))
    block = rans.encode(ids, table)
    block.words = block.words.copy()
    block.words[5] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        rans.decode(block, table)
