"""Personal data: e-mail and IP addresses, card, phone and bank account numbers in whole texts.

Regular expressions propose spans, checksums confirm them, and words nearby raise or lower the
score. All of it is Spark SQL functions; an expression runs only over texts that hold its sign.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code points before and after a span that are searched for context words.
NEARBY = 40
#: Matches whose places are summed together.
CHUNK = 1024


def luhn(value: Column) -> Column:
    """13 to 19 digits whose weighted sum ends in 0."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def mod_97(value: Column) -> Column:
    """The rule of international account numbers: the first four signs moved to the end, letters counted from 10, the rest of 97 is 1."""
    signs = F.regexp_replace(value, " ", "")
    moved = F.split(F.concat(F.substring(signs, 5, 40), F.substring(signs, 1, 4)), "")
    code = lambda c: F.ascii(c)
    rest = lambda r, c: F.when(c == "", r).when(code(c) < 65, (r * 10 + code(c) - 48) % 97).otherwise((r * 100 + code(c) - 55) % 97)
    return F.aggregate(moved, F.lit(0), rest) == 1


def small_parts(value: Column) -> Column:
    """Four numbers of at most 255."""
    part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return value.rlike(rf"^{part}(\.{part}){{3}}$")


def phone_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)


@dataclass(frozen=True)
class DataRule:
    """Spans of one kind. `hint` is a cheap test that every text with a span passes.

    `score` is what a confirmed span starts with; `context` raises it by 0.3, and `against`
    lowers it by 0.3. A span needs a score of 0.5.
    """

    kind: str
    expression: str
    hint: Callable[[Column], Column]
    confirm: Callable[[Column], Column] | None
    score: float
    context: str
    against: str = "(?!)"


# The quantifiers never give back what they took, so that long runs take linear time. An e-mail
# address starts at the start of a run of its signs, or where the last match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
HAS_DIGIT = lambda text: text.rlike("[0-9]")
BASE_RULES = (
    DataRule("email", EMAIL, lambda text: text.contains("@"), None, 0.9, "mail|contact|write"),
    DataRule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", HAS_DIGIT, small_parts, 0.8, r"\bip\b|host|server|address", "version|release|section"),
    DataRule("card", r"[0-9]++(?:[ -][0-9]++)*+", HAS_DIGIT, luhn, 0.8, "card|visa|credit|debit|pay", "order|invoice|isbn"),
    DataRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda text: text.contains("+"), phone_digits, 0.8, r"phone|\btel|call|mobile|fax"),
)
RULES = (
    *BASE_RULES,
    DataRule(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", lambda text: text.rlike("[A-Z]{2}[0-9]{2}"), mod_97, 0.8, r"\biban\b|account|bank|transfer"
    ),
    DataRule("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", HAS_DIGIT, None, 0.3, "social security|ssn"),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def _placed(pairs: Column, confirm: Callable[[Column], Column] | None) -> Column:
    """Structs (start, end, value) of the confirmed values among pairs of a gap and the value behind it.

    A list grows by copying it, so places are summed within chunks of pairs first, and then over the
    chunks: a text with a million numbers copies short lists only.
    """

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        longer = F.concat(so_far["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))))
        return F.struct(end.alias("at"), (F.when(confirm(pair["value"]), longer).otherwise(so_far["spans"]) if confirm else longer).alias("spans"))

    def join(so_far: Column, chunk: Column) -> Column:
        at = so_far["at"]
        moved = F.transform(chunk["spans"], lambda s: F.struct((at + s["start"]).alias("start"), (at + s["end"]).alias("end"), s["value"].alias("value")))
        return F.struct((at + chunk["at"]).alias("at"), F.concat(so_far["chunks"], F.array(moved)).alias("chunks"))

    spans = "array<struct<start:int,end:int,value:string>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(pairs) / CHUNK)), lambda i: F.aggregate(F.slice(pairs, (i * CHUNK + 1).cast("int"), F.lit(CHUNK)), begin, add))
    return F.flatten(F.aggregate(chunks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("chunks")), join, lambda a: a["chunks"]))


def find_spans(text: Column, rule: DataRule) -> Column:
    """Structs (kind, start, end, score) of a rule's confirmed matches: what stands between the matches gives their places."""
    matches = F.regexp_extract_all(text, F.lit(rule.expression), F.lit(0))
    pairs = F.arrays_zip(F.split(text, rule.expression, -1).alias("gap"), matches.alias("value"))
    confirmed = _with(F.filter(pairs, lambda p: p["value"].isNotNull()), lambda p: _placed(p, rule.confirm))

    def scored(span: Column) -> Column:
        from_ = F.greatest(span["start"] - NEARBY, F.lit(0))
        nearby = F.concat_ws(" ", text.substr(from_ + 1, span["start"] - from_), text.substr(span["end"] + 1, F.lit(NEARBY)))
        points = F.lit(rule.score) + F.when(nearby.rlike(f"(?i){rule.context}"), 0.3).otherwise(0.0) - F.when(nearby.rlike(f"(?i){rule.against}"), 0.3).otherwise(0.0)
        return F.struct(F.lit(rule.kind).alias("kind"), span["start"].cast("long").alias("start"), span["end"].cast("long").alias("end"), F.round(F.least(points, F.lit(1.0)), 2).alias("score"))

    return F.when(rule.hint(text), F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= 0.5))


def find_personal_data(docs: DataFrame, text: str = "text", rules: Sequence[DataRule] = RULES) -> DataFrame:
    """Adds `personal_data`: kind, start, end and score of each span, by the order of the rules and then by start.

    Places are in code points, the end exclusive. Matches of a kind are leftmost and don't
    overlap; one that its checksum refuses is dropped and not tried again from another start.
    Null and empty texts have none. An input column of that name is replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    found = F.concat(*(F.coalesce(find_spans(whole, r), F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")) for r in rules))
    return docs.withColumn("personal_data", found)
