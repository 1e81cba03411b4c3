"""Personal data in text: patterns propose spans, checksums confirm them, context adjusts their score.

Everything is a DataFrame expression. Patterns never look twice at the same
characters, so a very long run of digits or letters costs no more than other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidarmap.llm.common import text_or_empty

#: Pattern of each kind, in the order in which spans that start together are listed.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # Only whole runs of digits with single separators, and of these only those long enough for a card.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
BASE = ("email", "ip", "card", "phone")
#: Score without context; a span needs ``MIN_SCORE``, so those below it need a context word nearby.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
MIN_SCORE = 0.5
CONTEXT_SCORE = 0.3
CONTEXT_CHARACTERS = 40
#: Words that make a kind more likely when they stand near a span.
CONTEXT = {
    "email": "mail|contact|write",
    "ip": "address|host|server|login",
    "card": "card|credit|visa|mastercard|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|bank|account|transfer",
    "ssn": "ssn|social security",
}
#: Matches of a text that are handled together.
BLOCK = 256
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"


def _luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod_97(account: Column) -> Column:
    """Letters count as two digits, from A = 10; the country and check digits go last."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, letter: Column) -> Column:
        code = F.ascii(letter)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        account = F.replace(value, F.lit(" "), F.lit(""))
        return F.when(F.length(account).between(15, 34), _mod_97(account)).otherwise(False)
    return F.lit(True)


def _blocks(rows: Column) -> Column:
    """An array, not empty, cut into arrays of ``BLOCK``: adding to a short array costs little."""
    firsts = F.sequence(F.lit(1), F.size(rows), F.lit(BLOCK))
    return F.transform(firsts, lambda first: F.slice(rows, first, F.lit(BLOCK)))


def _matches(kind: str, text: Column, values: Column) -> Column:
    """Every match of a kind with the text before it, back to the last one; null without any."""
    between = F.slice(F.split(text, PATTERNS[kind], -1), F.lit(1), F.size(values))
    pairs = F.zip_with(between, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(F.size(values) > 0, pairs)


def _spans(kind: str, text: Column, blocks: Column) -> Column:
    """Valid spans of a kind: where each match stands follows from the text between matches."""
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def add(found: Column, pair: Column) -> Column:
        start = found["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(found["spans"], span).alias("spans"))

    def place(block: Column) -> Column:
        start = F.struct(block["at"].alias("at"), empty.alias("spans"))
        return F.filter(F.aggregate(block["rows"], start, add, lambda found: found["spans"]), lambda s: _valid(kind, s["value"]))

    def after(starts: Column, block: Column) -> Column:
        length = F.aggregate(block, F.lit(0), lambda sum, pair: sum + F.length(pair["gap"]) + F.length(pair["value"]))
        return F.array_append(starts, F.element_at(starts, -1) + length)

    starts = F.aggregate(blocks, F.array(F.lit(0)), after)
    placed = F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), lambda rows, at: F.struct(rows.alias("rows"), at.alias("at")))
    valid = F.flatten(F.transform(placed, place))

    def scored(span: Column) -> Column:
        before = F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0))
        near = F.concat(
            F.substring(text, before + 1, span["start"] - before),
            F.lit(" "),
            F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARACTERS)),
        )
        score = SCORES[kind] + F.when(near.rlike(f"(?i){CONTEXT[kind]}"), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(
            span["start"].alias("start"),
            F.lit(list(PATTERNS).index(kind)).alias("rank"),
            F.lit(kind).alias("kind"),
            span["end"].alias("end"),
            F.least(score, F.lit(1.0)).alias("score"),
        )

    return F.filter(F.transform(valid, scored), lambda s: s["score"] >= MIN_SCORE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``: the spans of every whole text, by start and then kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``rank`` (place of
    its kind in ``PATTERNS``), ``kind`` and ``score``. Spans of one kind don't
    overlap. A null or empty text has none. All rows and columns are kept; an
    existing ``personal_data`` column is replaced.
    """
    docs = docs.drop("personal_data")
    values = {k: F.regexp_extract_all(text_or_empty(), F.lit(p), 0) for k, p in PATTERNS.items()}
    values["email"] = F.when(F.contains("text", F.lit("@")), values["email"])
    values["phone"] = F.when(F.contains("text", F.lit("+")), values["phone"])
    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int,score:double>>)")
    # Each step has its own columns, so that none is computed again for every block.
    found = docs.select("*", *[v.alias(f"_{k}") for k, v in values.items()])
    found = found.withColumns({f"_{k}": _matches(k, F.col("text"), F.col(f"_{k}")) for k in PATTERNS})
    found = found.withColumns({f"_{k}": _blocks(F.col(f"_{k}")) for k in PATTERNS})
    spans = [F.when(F.col(f"_{k}").isNotNull(), _spans(k, F.col("text"), F.col(f"_{k}"))).otherwise(none) for k in PATTERNS]
    return found.withColumn("personal_data", F.sort_array(F.concat(*spans))).drop(*[f"_{k}" for k in PATTERNS])


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; overlapping spans give one mark.

    All rows and columns are kept, and a null text stays null.
    """
    found = find_personal_data(docs)
    text = F.col("text")

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["start"] < done["at"], F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(done["out"], gap, mark).alias("out"))
        )

    spans = F.col("personal_data")

    def marked(block: Column, number: Column) -> Column:
        earlier = F.transform(F.slice(spans, F.lit(1), number * BLOCK), lambda s: s["end"])
        start = F.struct(F.coalesce(F.array_max(earlier), F.lit(0)).alias("at"), F.lit("").alias("out"))
        return F.aggregate(block, start, add, lambda done: done["out"])

    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    rest = F.concat(F.array_join(F.transform(_blocks(spans), marked), ""), F.substring(text, last + 1, F.length(text)))
    return found.withColumn("text", F.when(F.size("personal_data") > 0, rest).otherwise(text)).select(*docs.columns)
