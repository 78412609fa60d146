"""Document fingerprints from terms of medium frequency, hashed over random subsets of the lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.rows import evaluate_once
from cardwatch.session import saved

SUBSETS = 32


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct terms (runs of letters and digits, in lower case)."""
    words = F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def build_lexicon(docs: DataFrame, least: int = 2, most: float = 0.1) -> DataFrame:
    """Terms whose inverse document frequency lies in a band, counted over all documents: ``term``.

    A term must occur in at least ``least`` documents and in at most the
    share ``most`` of them, so neither slips of the pen nor common words
    shape a fingerprint.
    """
    total = docs.select(F.count("*").alias("documents"))
    terms = docs.select(F.explode(term_hashes(F.col("text"))).alias("term"))
    counted = terms.groupBy("term").agg(F.count("*").alias("documents"))
    highest = F.greatest(F.lit(least), total.scalar() * most)
    return counted.where(F.col("documents").between(F.lit(least), highest)).select("term")


def _sampled(hashes: str, level: str | Column) -> Column:
    """Terms of a subset of the lexicon that keeps one in ``2 ** level``."""
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(level) if isinstance(level, str) else level) - 1
    return F.filter(hashes, lambda term: F.shiftrightunsigned(term, 8).bitwiseAND(mask) == 0)


def fingerprint(docs: DataFrame, lexicon: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps a new column to the text column it is made of.

    The lexicon is dealt into ``SUBSETS`` random subsets, and each is thinned
    until a text of this length has about one term in it; all thinner subsets
    count too, so that texts of any two lengths can be compared.  A fingerprint lists, for each subset, the hash of the sorted
    distinct terms that the text has there.  Equal texts have equal
    fingerprints.  A text without any term of the lexicon gets a digest of
    its characters instead; null counts as empty.  Other columns stay, and
    repeated rows keep a row each.
    """
    kept = [c for c in docs.columns if c not in {*columns, *columns.values()}]
    rows = docs.select(*kept, *[F.coalesce(F.col(text), F.lit("")).alias(f"__t{i}") for i, text in enumerate(columns.values())])
    numbers = range(len(columns))
    rows = evaluate_once(
        rows.select(
            *kept,
            *[F.md5(f"__t{i}").alias(f"__digest{i}") for i in numbers],
            *[term_hashes(F.col(f"__t{i}")).alias(f"__hashes{i}") for i in numbers],
        )
    )
    level = lambda i: F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.size(f"__hashes{i}"), F.lit(1)) / SUBSETS))).cast("int")
    rows = rows.withColumns({f"__level{i}": level(i) for i in numbers})
    rows = rows.withColumns({f"__terms{i}": _sampled(f"__hashes{i}", f"__level{i}") for i in numbers})
    rows = rows.drop(*[f"__hashes{i}" for i in numbers]).withColumn("__row", F.monotonically_increasing_id())
    rows = saved(rows, "terms")

    numbered = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"__terms{i}").alias("terms")) for i in numbers])
    used = rows.select("__row", F.inline(numbered)).select("__row", "i", F.explode("terms").alias("term"))
    used = used.join(lexicon, "term")
    found = used.groupBy("__row").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("i") == i, F.col("term")))).alias(f"__found{i}") for i in numbers]
    )
    whole = rows.join(found, "__row", "left")
    return whole.select(
        *kept,
        *[
            F.when(F.size(F.coalesce(f"__found{i}", F.array().cast("array<bigint>"))) > 0, _entries(f"__found{i}", f"__level{i}"))
            .otherwise(F.concat(F.lit("text-"), F.col(f"__digest{i}")))
            .alias(name)
            for i, name in enumerate(columns)
        ],
    )


def _entries(terms: str, level: str) -> Column:
    """``level.subset.hash`` for each subset that has terms, at this level and all thinner ones."""
    subset = lambda term: F.pmod(term, F.lit(SUBSETS))
    bits = lambda term: F.shiftrightunsigned(term, 8).bitwiseOR(F.lit(1 << 55))
    # A term is in the subsets of every level up to the number of zeros that its bits end with.
    thinnest = F.array_max(F.transform(terms, lambda term: F.bit_count(bits(term).bitwiseAND(-bits(term)) - 1)))

    def listed(level: Column) -> Column:
        sampled = _sampled(terms, level)
        return F.transform(
            F.array_sort(F.array_distinct(F.transform(sampled, subset))),
            lambda s: F.format_string(
                "%02d.%02d.%08x", level, s, F.xxhash64(F.filter(sampled, lambda term: subset(term) == s)).bitwiseAND(0xFFFFFFFF)
            ),
        )

    return F.array_join(F.flatten(F.transform(F.sequence(F.col(level), thinnest), listed)), " ")


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes among the subsets that either text has terms in, from the thinner text's first level on."""
    first, second = F.split(a, " "), F.split(b, " ")
    start = F.greatest(F.substring(a, 1, 2), F.substring(b, 1, 2))
    subsets = lambda entries: F.transform(F.filter(entries, lambda e: F.substring(e, 1, 2) >= start), lambda e: F.substring(e, 1, 5))
    equal, either = F.size(F.array_intersect(first, second)), F.size(F.array_union(subsets(first), subsets(second)))
    compared = F.coalesce(F.try_divide(equal, either), F.lit(0.0))
    digest = F.startswith(F.col(a), F.lit("text-")) | F.startswith(F.col(b), F.lit("text-"))
    return F.when(F.col(a) == F.col(b), 1.0).when(digest, 0.0).otherwise(compared)
