"""License statements in texts: ordered rules behind a keyword filter, with overlapping finds resolved."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.rows import evaluate_once
from cardwatch.llm.spans import find_all

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched on words joined by single spaces; lower ``rank`` wins over higher."""

    rank: int
    label: str
    keyword: str
    pattern: str
    weight: float


# Exact statements, found wherever their words stand in a row.
STATEMENTS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Passages that license texts and notices consist of: label, keyword and pattern.
WORDINGS = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("boost-1", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", r"neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products derived from this software"),
    ("zlib", "held liable", r"in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("mpl-2", "source code form", r"this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2(?: 0)?"),
    ("gpl-2", "free software foundation", r"gnu general public license as published by the free software foundation (?:either )?version 2"),
    ("gpl-3", "free software foundation", r"gnu general public license as published by the free software foundation (?:either )?version 3"),
    ("lgpl-2", "free software foundation", r"gnu (?:lesser|library) general public license as published by the free software foundation (?:either )?version 2(?: 1)?"),
    ("lgpl-3", "free software foundation", r"gnu lesser general public license as published by the free software foundation (?:either )?version 3"),
    ("agpl-3", "free software foundation", r"gnu affero general public license as published by the free software foundation (?:either )?version 3"),
]

# Labels and how texts name the license, as patterns over lower-case words.
NAMES = {
    "mit": r"(?:mit|expat|x11)",
    "apache-1": r"apache(?: software)?(?: license)?(?: version)? 1(?: [01])?",
    "apache-2": r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?",
    "bsd-2-clause": r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)",
    "bsd-3-clause": r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)",
    "bsd-4-clause": r"(?:original bsd|bsd 4 clause|4 clause bsd)",
    "isc": r"(?:isc|internet systems consortium)",
    "zlib": r"(?:zlib|zlib libpng)",
    "boost-1": r"boost(?: software)?(?: license)?(?: version)?(?: 1(?: 0)?)?",
    "gpl-2": r"(?:gpl ?v?2|gnu (?:gpl|general public license)(?: version)? v?2)(?: 0)?",
    "gpl-3": r"(?:gpl ?v?3|gnu (?:gpl|general public license)(?: version)? v?3)(?: 0)?",
    "lgpl-2": r"(?:lgpl ?v?2|gnu (?:lgpl|(?:lesser|library) general public license)(?: version)? v?2)(?: [01])?",
    "lgpl-3": r"(?:lgpl ?v?3|gnu (?:lgpl|lesser general public license)(?: version)? v?3)(?: 0)?",
    "agpl-3": r"(?:agpl ?v?3|gnu (?:agpl|affero general public license)(?: version)? v?3)(?: 0)?",
    "fdl-1": r"(?:gfdl|gnu free documentation license)(?: version)?(?: 1(?: [0-3])?)?",
    "mpl-1": r"(?:mpl|mozilla public license)(?: version)? 1(?: [01])?",
    "mpl-2": r"(?:mpl|mozilla public license)(?: version)? 2(?: 0)?",
    "epl-1": r"(?:epl|eclipse public license)(?: version)? 1(?: 0)?",
    "epl-2": r"(?:epl|eclipse public license)(?: version)? 2(?: 0)?",
    "cddl-1": r"(?:cddl|common development and distribution license)(?: version)?(?: 1(?: [01])?)?",
    "eupl-1": r"(?:eupl|european union public licen[cs]e)(?: version)?(?: v?1(?: [012])?)?",
    "artistic-2": r"(?:perl )?artistic(?: license)?(?: 2(?: 0)?)?",
    "ofl-1": r"(?:sil )?(?:ofl|open font license)(?: version)?(?: 1(?: 1)?)?",
    "odbl-1": r"(?:odbl|open database license)(?: version)?(?: 1(?: 0)?)?",
    "unlicense": r"(?:the )?unlicense",
    "wtfpl": r"wtfpl",
    "python-2": r"(?:psf|python software foundation)(?: license)?(?: version)?(?: 2)?",
    "postgresql": r"postgresql",
    "cc0": r"(?:cc0|cc zero|creative commons zero)(?: 1(?: 0)?)?",
    "cc-by": r"(?:cc|creative commons) (?:by|attribution)(?: [1-4](?: [05])?)?(?! (?:nc|nd|sa|non|no|share))",
    "cc-by-sa": r"(?:cc by sa|creative commons attribution share ?alike)(?: [1-4](?: [05])?)?",
    "cc-by-nd": r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s?)(?: [1-4](?: [05])?)?",
    "cc-by-nc": r"(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4](?: [05])?)?(?! (?:nd|sa|no|share))",
    "cc-by-nc-sa": r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4](?: [05])?)?",
    "cc-by-nc-nd": r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?)(?: [1-4](?: [05])?)?",
    "proprietary": r"(?:a |an )?(?:proprietary|commercial|end user)",
}

# How statements are put around a name, the most telling first: keyword, pattern and weight.
FORMS = [
    ("spdx", r"spdx license identifier {}", 1.0),
    ("licen", r"(?:re)?licen[cs]ed under (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?", 0.9),
    ("under", r"(?:released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?", 0.9),
    ("subject to", r"subject to (?:the )?(?:terms of )?(?:the )?{} licen[cs]e", 0.8),
    ("governed by", r"governed by (?:the )?(?:terms of )?(?:the )?{} licen[cs]e", 0.8),
    ("licen", r"(?:the )?{} licen[cs]e", 0.6),
]

RULES = [Rule(0, label, words.split()[-1] if "license" not in words else "license", words, 1.0) for words, label in STATEMENTS.items()]
RULES += [Rule(1, label, keyword, wording, 1.0) for label, keyword, wording in WORDINGS]
RULES += [
    Rule(rank, label, keyword, form.format(f"(?:{name})"), weight)
    for rank, (keyword, form, weight) in enumerate(FORMS, 1)
    for label, name in NAMES.items()
]

# A text without any of these holds no license statement of the rules.
_GATES = ("licen", " cc by nc ", " under ", "spdx", "subject to", "governed by", *sorted({keyword for _, keyword, _ in WORDINGS}))
_FINDS = "array<struct<rank:int,label:string,start:int,end:int,weight:double>>"


def normal_words(text: Column) -> Column:
    """The words in lower case, each after one space and the last before one; a text without words is one space.

    Lower-casing also changes letters beyond ASCII, which are word
    characters before and after.
    """
    joined = F.trim(F.regexp_replace(F.lower(text), _SEPARATORS, " "))
    return F.when(joined == "", " ").otherwise(F.concat(F.lit(" "), joined, F.lit(" ")))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _finds(words: Column) -> Column:
    """Every match of every rule whose keyword the text has, in places of words."""
    rules = F.array(
        *[
            F.struct(
                F.lit(r.rank).alias("rank"),
                F.lit(r.label).alias("label"),
                F.lit(r.keyword).alias("keyword"),
                F.lit(f"(?<= ){r.pattern}(?= )").alias("pattern"),
                F.lit(r.weight).alias("weight"),
            )
            for r in RULES
        ]
    )

    def matches(rule: Column) -> Column:
        def find(found: Column) -> Column:
            start = _spaces(F.substr(words, F.lit(1), found["start"])) - 1
            end = start + _spaces(found["found"]) + 1
            return F.struct(rule["rank"].alias("rank"), rule["label"].alias("label"), start.alias("start"), end.alias("end"), rule["weight"].alias("weight"))

        return F.transform(find_all(words, rule["pattern"]), find)

    return F.flatten(F.transform(F.filter(rules, lambda rule: F.contains(words, rule["keyword"])), matches))


def _resolved(finds: Column) -> Column:
    """Drop a find that lies inside another of no higher rank, unless it is an exact statement."""

    def covered(find: Column) -> Column:
        def covers(other: Column) -> Column:
            inside = (other["start"] <= find["start"]) & (other["end"] >= find["end"])
            longer = other["end"] - other["start"] > find["end"] - find["start"]
            return inside & ((other["rank"] < find["rank"]) | ((other["rank"] == find["rank"]) & longer))

        return F.exists(finds, covers)

    return F.filter(finds, lambda find: (find["rank"] == 0) | ~covered(find))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``finds``, the license statements in the whole of ``text``.

    A find has its ``label``, ``start`` and ``end`` in words (end exclusive),
    the ``rank`` of its rule (0 for exact statements) and a ``weight`` from 0
    to 1.  A null text counts as empty, and has no finds.
    """
    kept = [F.col(c) for c in docs.columns if c not in ("n_words", "finds")]
    words = evaluate_once(docs.select(*kept, normal_words(F.coalesce("text", F.lit(""))).alias("__words")))
    gate = F.lit(False)
    for keyword in _GATES:
        gate = gate | F.contains("__words", F.lit(keyword))
    finds = F.when(gate, _finds(F.col("__words"))).otherwise(F.array().cast(_FINDS))
    found = evaluate_once(
        words.select(*kept, (_spaces(F.col("__words")) - 1).cast("long").alias("n_words"), finds.alias("finds"))
    )
    return found.withColumn("finds", F.when(F.size("finds") > 1, _resolved(F.col("finds"))).otherwise(F.col("finds")))
