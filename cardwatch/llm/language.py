"""Language identification: proportions of languages in a text from n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shingles import utf8_bytes

UNKNOWN = "und"
_BUCKETS = 1 << 16
_BYTES = np.arange(256)
# Letters in lower case and all bytes beyond ASCII; everything else separates words.
_LETTER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_LETTER = np.where(((_LETTER >= 97) & (_LETTER <= 122)) | (_BYTES >= 128), _LETTER, 0).astype(np.uint32)
_STEPS = 12
_SLICE = 200


def _grams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed four-byte grams inside words, each word's first gram, and each text's first word."""
    data, offsets = utf8_bytes(texts)
    letters = _LETTER[data]
    before = np.append(np.uint32(0), letters)[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = 0
    padded = np.append(letters, [0, 0]).astype(np.uint32)
    second, third = padded[1:-1], padded[2:]
    third = np.where(second == 0, 0, third)
    grams = (before << 24 | letters << 16 | second << 8 | third) * np.uint32(2654435761) >> np.uint32(16)
    inside = letters > 0
    starts = np.flatnonzero(inside & (before == 0))
    place = np.append(0, np.cumsum(inside))
    return grams[inside], place[starts], np.searchsorted(starts, offsets)


@dataclass
class LanguageModel:
    """Log likelihoods of hashed grams, one column per language."""

    languages: list[str]
    likelihood: np.ndarray


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count the grams of all documents by their ``lang``; rows without text or ``lang`` teach nothing.

    The model has a fixed number of values for each language, so it stays
    small whatever the corpus holds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in set(langs):
                own = batch.column(1).filter(pa.array(langs == lang))
                for at in range(0, len(own), _SLICE):
                    found = np.bincount(_grams(own.slice(at, _SLICE))[0], minlength=_BUCKETS)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                names=["lang", "gram", "n"],
            )

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    found = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = found.toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((_BUCKETS, len(languages)), 0.5)
    counts[rows["gram"].to_numpy(int), np.searchsorted(languages, rows["lang"])] += rows["n"].to_numpy(float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _proportions(words: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of every text's language shares over its allowed languages.

    ``words`` holds the words' log likelihoods.  Returns the shares and the
    log likelihood of each text; every text has a word.
    """
    highest = words.max(axis=1, keepdims=True)
    likelihood = np.exp(words - highest)
    sizes = np.diff(np.append(first, len(words)))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(_STEPS):
        joint = likelihood * np.repeat(share, sizes, axis=0) + 1e-30
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, first, axis=0) / sizes[:, None] * allowed
        share /= share.sum(axis=1, keepdims=True)
    total = np.log((likelihood * np.repeat(share, sizes, axis=0)).sum(axis=1) + 1e-30) + highest[:, 0]
    return share, np.add.reduceat(total, first)


def language_shares(model: LanguageModel, texts: pa.StringArray) -> np.ndarray:
    """Each text's share of every language, with as many languages as its likelihood justifies.

    Sets of one language up to all of them compete; each language beyond
    the first costs the logarithm of the number of words.  A text without
    letters has no shares.
    """
    grams, word_starts, first = _grams(texts)
    shares = np.zeros((len(texts), len(model.languages)))
    some = np.flatnonzero(np.diff(first))
    if not len(some) or not model.languages:
        return shares
    words = np.add.reduceat(model.likelihood[grams], word_starts, axis=0)
    first, sizes = first[:-1][some], np.diff(first)[some]
    full, _ = _proportions(words, first, np.ones((len(some), words.shape[1]), np.float32))
    order = np.argsort(-full, axis=1, kind="stable")
    best = np.full(len(some), -np.inf)
    chosen = np.zeros_like(full)
    for n in range(1, words.shape[1] + 1):
        allowed = np.zeros_like(full, dtype=np.float32)
        np.put_along_axis(allowed, order[:, :n], 1, axis=1)
        share, likelihood = _proportions(words, first, allowed)
        worth = likelihood - (n - 1) * np.log(sizes + 1)
        better = worth > best
        best[better], chosen[better] = worth[better], share[better]
    shares[some] = chosen
    return shares


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, the language of the largest share, and ``score``, that share.

    A null text, or one without a letter, is ``und`` with score 0, as is
    every text if the model knows no language.  Texts of any length count
    whole.  All columns of ``docs`` are kept but for two of these names.
    """
    rest = docs.drop("lang_pred", "score", "has_letter")
    names = rest.columns
    wanted = rest.withColumn("has_letter", has_letter(F.col("text")))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                rows = batch.slice(at, _SLICE)
                shares = language_shares(model, rows.column("text"))
                known = rows.column("has_letter").to_numpy(zero_copy_only=False) & (shares.sum(axis=1) > 0)
                top = shares.argmax(axis=1) if shares.shape[1] else np.zeros(len(shares), int)
                labels = [model.languages[k] if yes else UNKNOWN for k, yes in zip(top, known)]
                score = np.where(known, shares.max(axis=1, initial=0), 0).clip(0, 1)
                columns = [rows.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(labels), pa.array(score)], names=[*names, "lang_pred", "score"]
                )

    schema = rest.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return wanted.mapInArrow(identify, schema)
