"""Personal data in texts: patterns propose spans, check digits confirm them, words nearby add weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.rows import evaluate_once
from cardwatch.llm.spans import find_all, replace_spans

# The part before the @ is taken from its first character or from where the last match ended, never in between.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![0-9+().-])\(?0[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,5}(?![0-9])"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Words that make a kind likelier within 40 characters before a span.
_CONTEXT = {
    "email": r"mail|contact|kontakt|correo|courriel",
    "ip": r"\bip\b|address|host|server|adresse",
    "card": r"card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": r"phone|\btel|call|mobile|fax|telefon|appel|llam",
    "iban": r"iban|account|bank|konto|compte|cuenta",
}
_SPANS = "array<struct<kind:string,start:int,end:int,basic:boolean,score:double>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _mod_97(found: Column) -> Column:
    """Remainder of an account number with its first four characters last and letters as 10 to 35."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, "(?<=.)(?=.)"), F.lit(0), step)


def _scored(text: Column, kind: str, pattern: str, valid, pattern_score: float, basic: bool) -> Column:
    """Confirmed spans of one kind; words nearby add 0.2 to the score that its pattern and check are worth."""

    def span(found: Column) -> Column:
        near = F.lower(found["before"]).rlike(_CONTEXT[kind])
        score = F.lit(pattern_score) + F.when(near, 0.2).otherwise(0.0)
        return F.struct(
            F.lit(kind).alias("kind"),
            found["start"].alias("start"),
            found["end"].alias("end"),
            F.lit(basic).alias("basic"),
            score.alias("score"),
        )

    return F.transform(F.filter(find_all(text, pattern), lambda found: valid(found["found"])), span)


def personal_spans(text: Column, least: float = 0.5) -> Column:
    """Spans of personal data with a score of at least ``least``, by kind, then start.

    Kinds: ``email``; ``ip`` (four parts up to 255); ``card`` (16 to 19
    digits with a valid Luhn digit); ``phone`` (international, 8 to 15
    digits, or a local form after a word that announces it); ``iban``
    (remainder 1 modulo 97).  Places count characters from 0, ends are
    exclusive.  Spans that need no word nearby and no letters are ``basic``.
    """
    nothing = F.array().cast(_SPANS)
    in_range = lambda low, high: lambda found: F.length(_digits(found)).between(low, high)
    card = lambda found: F.length(_digits(found)).between(16, 19) & F.call_function("luhn_check", _digits(found))
    kinds = [
        (F.contains(text, F.lit("@")), ("email", EMAIL, lambda found: F.lit(True), 0.7, True)),
        (text.rlike(r"[0-9]\.[0-9]"), ("ip", IP, lambda found: found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.7, True)),
        (text.rlike(r"[0-9][\x20-]?[0-9]"), ("card", CARD, card, 0.8, True)),
        (F.contains(text, F.lit("+")), ("phone", PHONE, in_range(8, 15), 0.6, True)),
        (text.rlike(r"[0-9]/?[\x20-]?[0-9]"), ("phone", LOCAL_PHONE, in_range(8, 15), 0.3, False)),
        (text.rlike(r"[A-Z]{2}[0-9]{2}"), ("iban", IBAN, lambda found: _mod_97(found) == 1, 0.8, False)),
    ]
    found = [F.when(gate, _scored(text, *kind)).otherwise(nothing) for gate, kind in kinds]
    # Both forms of phone numbers, by place.
    found[3:5] = [F.array_sort(F.concat(*found[3:5]))]
    return F.filter(F.concat(*found), lambda span: span["score"] >= least)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``, the personal data in the whole of ``text``; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return evaluate_once(docs.withColumn("spans", personal_spans(text)))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[email]``.

    Spans that overlap become one, named by the first.  Texts without
    personal data, null ones included, stay as they are.
    """
    found = evaluate_once(docs.withColumn("__spans", personal_spans(F.coalesce("text", F.lit("")))))
    ordered = F.array_sort(F.transform("__spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    cleaned = F.when(F.size("__spans") > 0, replace_spans(F.col("text"), ordered)).otherwise(F.col("text"))
    return found.withColumn("text", cleaned).select(*docs.columns)
