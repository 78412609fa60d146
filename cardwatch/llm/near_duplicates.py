"""Near-duplicate documents: circulant MinHash, banding, and exact similarity of whole shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.components import connected_components
from cardwatch.llm.shingles import mixed, shingle_sets
from cardwatch.session import saved

# With 36 bands of 7 a pair of similarity 0.8 shares no band once in 4,000 cases, at 0.85 once in a million.
BANDS, ROWS = 36, 7
UNIVERSE = 1 << 20
# Documents of one Arrow batch handled at a time.
_SLICE = 1000
# Members of a bucket that one task compares with as many others.
_BLOCK = 1000

SIGNED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("node", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
)


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and all circular shifts of the second as overlapping windows."""
    random = np.random.default_rng(20)
    first, second = random.permutation(UNIVERSE), random.permutation(UNIVERSE).astype(np.uint32)
    around = np.concatenate([second, second[: BANDS * ROWS]])
    return first, np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values from two permutations: value k is the minimum under the second, shifted by k."""
    first, shifted = _permutations()
    places = first[(shingles & np.uint64(UNIVERSE - 1)).astype(np.int64)]
    lowest = np.full(BANDS * ROWS, UNIVERSE, np.uint32)
    for at in range(0, len(places), 4096):
        np.minimum(lowest, shifted[places[at : at + 4096]].min(axis=0), out=lowest)
    return lowest


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    weights = np.random.default_rng(21).integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)
    bands = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    return mixed(mixed((bands * weights).sum(axis=2)) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _row_key() -> Column:
    """Digest of a row's ``doc_id`` and text: tells texts under one id, or under none, apart."""
    return F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"))


def sign_documents(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its row key, size of its shingle set, the set's 128-bit digest as ``node``, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                rows = batch.slice(at, _SLICE)
                sizes, nodes, signatures = [], [], []
                for shingles in shingle_sets(rows.column(2), words):
                    sizes.append(len(shingles))
                    nodes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    signatures.append(signature(shingles))
                keys = pa.array(_band_keys(np.array(signatures)).ravel())
                bands = pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, BANDS, dtype=np.int32), keys)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), bands],
                    names=SIGNED.names,
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row_key().alias("row_key"), "text").mapInArrow(sign, SIGNED)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Whole shingle sets: ``doc_id``, ``node``, ``shingles``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                rows = batch.slice(at, _SLICE)
                found = list(shingle_sets(rows.column(1), words))
                nodes = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.binary()), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))],
                    names=["node", "shingles"],
                )

    return docs.select("doc_id", "text").mapInArrow(sets, "node binary, shingles array<long>")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets with ``100 * intersection >= percent * union``.

    Words are runs without white space, A-Z in lower case.  Documents with
    equal sets become one node first, so exact copies cost one row however
    many there are.  Nodes that share a band are candidates.  Every bucket
    first compares its members with a few of them.  Where that leaves members
    of one bucket in different components, the bucket is compared whole, in
    blocks of bounded size.  Similarity is always computed on the whole sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (the document is that
    one).  Documents without words are linked with nothing.  Repeated rows
    are repeated in the result; a null ``doc_id`` names no component unless
    nothing else is in it, and such rows are not kept.
    """
    labelled = _labelled(docs, words, percent)
    smallest = labelled.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return labelled.join(smallest, "root", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def _labelled(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The signatures with ``root``, the same for all rows of a group and null for texts without words."""
    signed = saved(sign_documents(docs, words), "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    members = nodes.select("node", "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    members = saved(members.join(shared, "band"), "buckets")
    wanted = signed.join(members.select("node").distinct(), "node", "left_semi")
    one_each = wanted.groupBy("node").agg(F.min("row_key").alias("row_key")).select("row_key")
    chosen = docs.select("doc_id", "text", _row_key().alias("row_key")).join(one_each, "row_key", "left_semi")
    sets = saved(_sets(chosen, words).dropDuplicates(["node"]), "sets")

    near = saved(_verified(_with_pivots(members, percent), sets, percent), "near")
    roots = connected_components(near)
    roots = connected_components(near.union(_links_across(members, roots, sets, percent)))

    root = F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))
    return signed.join(roots, "node", "left").withColumn("root", root)


def _alike_in_size(percent: int):
    """Sets whose sizes differ more cannot be similar enough."""
    return F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent


def _with_pivots(members: DataFrame, percent: int, pivots: int = 3) -> DataFrame:
    """Each member of a bucket beside a few members, picked by seeded hashes."""
    picks = [F.min(F.struct(F.xxhash64("node", F.lit(k)), "node", "n")).alias(f"p{k}") for k in range(pivots)]
    chosen = members.groupBy("band").agg(*picks)
    pairs = members.join(chosen, "band").select(
        F.col("node").alias("a"),
        F.col("n").alias("a_n"),
        F.explode(F.array_distinct(F.array(*[F.struct(f"p{k}.node", f"p{k}.n") for k in range(pivots)]))).alias("p"),
    )
    pairs = pairs.select("a", "a_n", F.col("p.node").alias("b"), F.col("p.n").alias("b_n"))
    return pairs.where("a != b").where(_alike_in_size(percent)).select("a", "b").distinct()


def _links_across(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links in buckets whose members lie in different components, enough to join all that are linked.

    A bucket is dealt into blocks of about ``_BLOCK`` members and every two
    blocks meet in one task, which returns a spanning forest of their links
    instead of pairs.
    """
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = placed.groupBy("band").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.count("*") / _BLOCK).alias("blocks")
    )
    several = several.where("low != high").select("band", "blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = members.join(several, "band").select(
        "band", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    met = met.select("band", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def links(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        found = _forest(_similar(table.column("shingles").combine_chunks(), percent))
        ends = [pa.array([nodes[pair[k]] for pair in found], pa.binary()) for k in (0, 1)]
        return pa.Table.from_arrays(ends, names=["a", "b"])

    return met.join(sets, "node").groupBy("band", "i", "j").applyInArrow(links, "a binary, b binary")


def _similar(sets: pa.ListArray, percent: int) -> np.ndarray:
    """Which sets are similar enough, as a square table of booleans."""
    sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # A shingle of one set is in no intersection; the others get columns of their own.
    useful = times > 1
    column, owner = (np.cumsum(useful) - 1)[column[useful[column]]], owner[useful[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for begin in range(0, int(useful.sum()), 4096):
        lo, hi = np.searchsorted(column, [begin, begin + 4096])
        present = np.zeros((len(sizes), 4096), np.float32)
        present[owner[lo:hi], column[lo:hi] - begin] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    return common * 100 >= (sizes[:, None] + sizes[None, :] - common) * percent


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same members as all links together."""
    found, new = [], np.ones(len(linked), bool)
    for start in range(len(linked)):
        waiting = [start] if new[start] else []
        new[start] = False
        while waiting:
            at = waiting.pop()
            reached = np.flatnonzero(linked[at] & new)
            new[reached] = False
            found += [(at, int(x)) for x in reached]
            waiting += reached.tolist()
    return found


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    sized = pairs.join(a, "a").join(b, "b").select(
        "a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("sizes")
    )
    return sized.where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent).select("a", "b")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with one left of every group of near duplicates and of repeated rows.

    The one with the smallest ``doc_id`` stays.  Rows are repeated if id and
    text are equal; different texts under one id, or under none, all count.
    """
    group = F.coalesce("root", F.col("row_key").cast("binary"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = _labelled(docs, words, percent).groupBy(group).agg(first.alias("first")).select(F.col("first.row_key").alias("__row_key"))
    keyed = docs.withColumn("__row_key", _row_key())
    return keyed.join(kept, "__row_key", "left_semi").dropDuplicates(["__row_key"]).drop("__row_key")
