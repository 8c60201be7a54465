"""Personal data in texts: regular expressions propose spans, checksums confirm them, nearby words adjust their score.

Everything is a DataFrame expression. Splitting a text at a pattern gives the pieces between its matches, so running
lengths of pieces and matches give each span's place, and the piece before a match holds its context.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.documents import read_documents
from churnlens.llm.spans import count_kind, spans_text


@dataclass(frozen=True)
class Kind:
    """A sort of personal data. Patterns are possessive and start only where a run of their characters starts, or where
    the last match ended: the matches are those of the plain pattern, without backtracking over long runs."""

    name: str
    pattern: str
    needs: str  # a character, or a short pattern, without which a text has no match
    score: float  # of a confirmed span without context
    context: str  # words before a span that raise its score


_LOCAL = "A-Za-z0-9._%+-"
#: Countries by the length of their account numbers (IBAN), country code and check digits included.
ACCOUNT_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account_pattern() -> str:
    """Accounts of exactly their country's length, so that a match never takes in the word after it; spaces may stand
    between groups of four."""

    def rest(size: int) -> str:
        groups, left = divmod(size - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{left}}}" if left else "")

    countries = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(size)}" for size, codes in ACCOUNT_COUNTRIES.items())
    return rf"(?<![A-Z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{countries})(?![A-Z0-9])"


KINDS = [
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", ".", 0.6, r"\bip\b|address|host|server|login|adresse|direcci"),
    # 14 to 19 digits with single separators, and no digit that the plain pattern would also take on either side.
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])", r"[0-9][\x20-]?[0-9]", 0.7, "card|credit|visa|master|amex|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, "phone|tel|call|mobile|cell|fax|anruf|llama|appel"),
    Kind("iban", _account_pattern(), "[0-9]{2}", 0.9, "iban|account|bank|konto|cuenta|compte"),
]
#: Kinds whose spans are fixed by pattern and checksum alone.
BASE_KINDS = ["email", "ip", "card", "phone"]
#: Code points before a span that are searched for context words, and what such a word adds to the score.
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.1

_SPAN = "struct<start: bigint, rank: int, kind: string, end: bigint, score: double>"


def _digit(text: Column, place: Column) -> Column:
    return F.substring(text, place, F.lit(1)).cast("int")


def luhn_holds(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits ends in 0: every second digit from the right counts double, less 9 above 9."""
    size = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = _digit(digits, place)
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when((size - place) % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add) % 10 == 0


def mod_97_holds(account: Column) -> Column:
    """Whether an IBAN without spaces leaves 1 modulo 97, with its first four characters last and letters as 10 to 35."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(turned, place, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        # Leading zeros do not count; more than three digits after them are above 255.
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.substring(part(p), 1, 3).cast("int") <= 255))
    if kind == "card":
        return luhn_holds(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return mod_97_holds(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans_of(kind: Kind, rank: int, text: Column) -> Column:
    """The confirmed spans of one kind, in order."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.split(text, kind.pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["piece"])
        end = start + F.length(pair["match"])
        near = F.lower(F.right(pair["piece"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), end.alias("end"), score.alias("score"))
        kept = F.when(_confirmed(kind.name, pair["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.cast(f"array<{_SPAN}>").alias("spans"))

    # The last piece has no match after it; zipped in, its match is NULL and goes.
    pairs = F.filter(F.arrays_zip(pieces.alias("piece"), matches.alias("match")), lambda p: p["match"].isNotNull())
    none = F.array().cast(f"array<{_SPAN}>")
    found = F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    likely = F.contains(text, F.lit(kind.needs)) if len(kind.needs) == 1 else text.rlike(kind.needs)
    return F.when(likely, found).otherwise(none)


def personal_spans(text: Column) -> Column:
    """The spans of a text, an array of (start, rank, kind, end, score) by start, then kind; none for NULL.

    Places are code points, `end` is exclusive; spans of one kind do not overlap.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_spans_of(kind, rank, text) for rank, kind in enumerate(KINDS))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: `doc_id` and its `spans`, as `personal_spans` gives them."""
    return docs.select("doc_id", personal_spans(F.col("text")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with every span masked in `text`, and `n_chars` as the length of the new text."""
    masked = docs.withColumn("_spans", personal_spans(F.col("text"))).withColumn("text", redact(F.col("text"), F.col("_spans"))).drop("_spans")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span as its kind in angle brackets; of spans that overlap, the first to start stands for all."""
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(s: Column, span: Column) -> Column:
        fresh = span["start"] >= s["at"]
        before = F.substring(text, (s["at"] + 1).cast("int"), (span["start"] - s["at"]).cast("int"))
        mark = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        parts = F.when(fresh, F.concat(s["parts"], F.array(before, mark))).otherwise(s["parts"])
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), parts.alias("parts"))

    def close(s: Column) -> Column:
        return F.concat(F.array_join(s["parts"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, state, step, close)).otherwise(text)


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, a digest of their spans, all spans as text, the number of
    account numbers, and the highest score."""
    spans = F.col("spans")
    return find_personal_data(read_documents(spark, source)).select(
        "doc_id",
        *[count_kind(spans, k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(spans_text(spans, BASE_KINDS), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"),
        count_kind(spans, "iban").alias("n_iban"),
        F.array_max(F.transform(spans, lambda s: s["score"])).alias("top_score"),
    )
