"""Personal data: patterns propose spans, checksums confirm them, context words set the score.

Everything is built from Spark's own functions.  A kind's pattern cuts a text into the
matches and the pieces between them; the running lengths of both give each match's place,
and context is read from the text around it, other matches included.  The work grows with
the text however many matches it has.  The patterns take whole runs at once (possessive)
and only try a run's first character, which finds the same leftmost matches as the plain
form without its quadratic time on long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.llm.arrays import offsets
from casestar.session import read_table

CONTEXT_CHARS = 40
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
BLOCK_CHARS = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97_is_one(value: Column) -> Column:
    """The checksum of international account numbers: first four characters last, letters as 10 to 35."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    rest = F.aggregate(
        F.split(turned, ""),
        F.lit(0),
        lambda acc, c: F.when(c.between("0", "9"), (acc * 10 + F.ascii(c) - 48) % 97)
        .when(c.between("A", "Z"), (acc * 100 + F.ascii(c) - 55) % 97)
        .otherwise(acc),
    )
    return F.length(compact).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a pattern that every text with a match contains, tried first because it is
    cheap.  A confirmed match has the score ``score``, raised when a ``context`` word is near.

    With ``head``, the pattern takes only so many characters of a match and its first group
    looks ahead to the longest value they may begin.  Words at its end may be none of it, so
    the longest form without some of them that is confirmed counts.
    """

    name: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    head: int = 0


# Kinds whose confirmed matches always count.
BASE_KINDS = (
    Kind(
        "email", "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True), 0.9, "mail|contact",
    ),
    Kind(
        "ip", r"[0-9]\.[0-9]",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"), 0.6, "host|server|address|ip",
    ),
    Kind(
        "card", "[0-9][ -]?[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda v: F.length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v)), 0.7, "card|visa|credit|pay",
    ),
    Kind(
        "phone", r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: F.length(_digits(v)).between(9, 15), 0.7, "phone|call|tel|mobile",
    ),
)
# Kinds that count from MIN_SCORE on.
SCORED_KINDS = (
    Kind(
        "iban", "[A-Z]{2}[0-9]{2}",
        r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])))[A-Z]{2}[0-9]{2}",
        _mod_97_is_one, 0.8, "iban|account|bank", head=4,
    ),
    Kind(
        "ssn", "[0-9]-[0-9]{2}-[0-9]",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda v: F.lit(True), 0.3, "ssn|social security",
    ),
)
KINDS = BASE_KINDS + SCORED_KINDS


def _between(start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, taken from the column ``blocks``."""
    first = F.floor(start / BLOCK_CHARS)
    held = F.slice("blocks", (first + 1).cast("int"), (F.floor(end / BLOCK_CHARS) - first + 1).cast("int"))
    return F.substring(F.array_join(held, ""), (start - first * BLOCK_CHARS + 1).cast("int"), (end - start).cast("int"))


def _longest_confirmed(value: Column, kind: Kind) -> Column:
    """``value`` without as few of its last words as it takes to be confirmed, or null."""
    words = F.split(value, " ")
    forms = F.transform(F.sequence(F.size(words), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    return F.get(F.filter(forms, kind.confirm), F.lit(0))


def _apart(spans: Column) -> Column:
    """``spans`` without those that begin inside an earlier one that stays."""
    overlap = F.exists(F.transform(spans, lambda s, i: s["start"] < F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))), lambda x: x)
    ended = lambda kept: F.coalesce(F.get(kept, F.size(kept) - 1)["end"], F.lit(0))
    one_by_one = F.aggregate(
        spans, F.slice(spans, 1, 0), lambda kept, s: F.when(s["start"] >= ended(kept), F.concat(kept, F.array(s))).otherwise(kept)
    )
    return F.when(overlap, one_by_one).otherwise(spans)


def _with_found(rows: DataFrame, text: str, kind: Kind) -> DataFrame:
    """Add ``found``, the spans that count, and ``blocks``, the text in pieces of BLOCK_CHARS if a match was confirmed.

    A span's place in the text leads to its blocks at once, so looking around a match
    costs the same wherever it lies and whatever other matches are near.
    """
    none = F.array().cast("array<string>")
    rows = rows.withColumn(
        "values", F.when(F.col(text).rlike(kind.hint), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.head else 0))).otherwise(none)
    ).withColumn("pieces", F.when(F.size("values") > 0, F.split(text, kind.pattern, -1)).otherwise(none))
    taken = lambda value: F.lit(kind.head) if kind.head else F.length(value)
    rows = rows.withColumn(
        "lengths", F.zip_with(F.slice("pieces", F.lit(1), F.size("values")), "values", lambda p, v: (F.length(p) + taken(v)).cast("long"))
    )
    rows = rows.withColumn("offsets", F.when(F.size("values") > 0, offsets(F.col("lengths"))).otherwise(F.array().cast("array<long>")))

    def placed(value: Column, i: Column) -> Column:
        start = F.get("offsets", i) + F.get("lengths", i) - taken(value)
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

    def shortened(match: Column) -> Column:
        value = _longest_confirmed(match["value"], kind)
        return F.struct(match["start"], (match["start"] + F.length(value)).alias("end"), value.alias("value"))

    matches = F.transform("values", placed)
    if kind.head:
        rows = rows.withColumn("confirmed", F.filter(F.transform(matches, shortened), lambda m: m["value"].isNotNull()))
        rows = rows.withColumn("confirmed", _apart(F.col("confirmed")))
    else:
        rows = rows.withColumn("confirmed", F.filter(matches, lambda m: kind.confirm(m["value"])))
    rows = rows.withColumn(
        "blocks", F.when(F.size("confirmed") > 0, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))).otherwise(none)
    )

    def scored(match: Column) -> Column:
        before = _between(F.greatest(match["start"] - CONTEXT_CHARS, F.lit(0)), match["start"])
        after = _between(match["end"], match["end"] + CONTEXT_CHARS)
        near = F.concat_ws("\n", before, after).rlike(f"(?i)(?:{kind.context})")
        score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), match["start"], match["end"], F.least(score, F.lit(1.0)).alias("score"), match["value"])

    found = F.filter(F.transform("confirmed", scored), lambda m: m["score"] >= MIN_SCORE)
    return rows.withColumn("found", found).drop("values", "pieces", "lengths", "offsets", "confirmed")


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and an array ``found_<kind>`` of spans per kind, each a struct (kind, start, end, score, value).

    Offsets count code points, the end is exclusive.  Matches of one kind are leftmost and
    don't overlap; spans of different kinds may.  A null text is empty and has no spans.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    for kind in KINDS:
        rows = _with_found(rows, "text", kind).withColumnRenamed("found", f"found_{kind.name}").drop("blocks")
    return rows.select("doc_id", *(f"found_{k.name}" for k in KINDS))


def mask_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as in ``[EMAIL]``; null texts stay null.

    Kinds are masked one after another, so where spans of two kinds overlap the first
    masks the whole of its span and the other is judged on what is left.  All other
    columns pass through unchanged.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    for kind in KINDS:
        rows = _with_found(rows, "text", kind)
        masked = lambda m, i: F.concat(_between(F.coalesce(F.get("found", i - 1)["end"], F.lit(0)), m["start"]), F.lit(f"[{kind.name.upper()}]"))
        rest = _between(F.element_at("found", -1)["end"], F.length("text"))
        joined = F.concat(F.array_join(F.transform("found", masked), ""), rest)
        rows = rows.select("row", F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"))
    return rows.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    listed = lambda kinds: F.concat_ws(
        ",", *(F.transform(f"found_{k.name}", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])) for k in kinds)
    )
    return find_spans(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(F.size(f"found_{k.name}").cast("long").alias(f"n_{k.name}") for k in BASE_KINDS),
        F.sha2(listed(BASE_KINDS), 256).alias("base_sha256"),
        listed(KINDS).alias("spans"),
    )
