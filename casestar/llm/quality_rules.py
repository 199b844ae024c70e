"""Quality rules as a short-circuit cascade, cheapest rejections first.

The cost and the rejection rate of every rule are measured on a bounded sample; the
rules then run in the order of rejections per second.  A document that one rule rejects
skips the rest.  The order changes only the speed: a document is kept if no rule
rejects it, whatever the order.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.session import read_table, reliable_checkpoint

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]+"
WINDOW_WORDS = 3
SAMPLE_ROWS = 2_000
REPEATS = 8
# Shorter times than this are noise of the clock and the scheduler.
LEAST_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """Rejects a document where ``condition``, SQL over its text and counts, holds."""

    name: str
    condition: str


BASE_RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
)
RULES = (
    Rule("symbols", "100 * n_symbols > 10 * word_chars"),
    Rule("duplicate_lines", "100 * n_dup_lines > 30 * size(split(text, '\n'))"),
    Rule("word_length", "word_chars > 20 * n_words or word_chars < 2 * n_words"),
    Rule("shouting", "2 * length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > word_chars"),
    Rule("no_letters", "2 * length(regexp_replace(text, '[^\\\\p{L}]+', '')) < word_chars"),
)


def _repeat_words(hashes: Column) -> Column:
    """How many words lie in a window whose hash occurs at least twice in the array ``hashes``."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.array(placed),
        F.lit(0),
        lambda _, s: F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        F.filter(
                            F.transform(
                                s,
                                lambda x, k: F.struct(
                                    x["i"].alias("i"),
                                    (
                                        F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                                        | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
                                    ).alias("twice"),
                                ),
                            ),
                            lambda x: x["twice"],
                        ),
                        lambda x: F.sequence(x["i"], x["i"] + WINDOW_WORDS - 1),
                    )
                )
            )
        ),
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and the counts that the rules use.

    Words are runs of characters other than ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words in windows
    of three words that occur at least twice in the text.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", f"[{SPACES}]+"), lambda w: w != ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")).withColumn(
        "windows",
        F.when(
            F.size("words") >= WINDOW_WORDS,
            F.transform(
                F.slice("words", F.lit(1), F.size("words") - (WINDOW_WORDS - 1)),
                lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, WINDOW_WORDS))),
            ),
        ).otherwise(F.array().cast("array<long>")),
    )
    return rows.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0)
        .otherwise(_repeat_words(F.col("windows")))
        .cast("long")
        .alias("n_repeat_words"),
    )


def rule_costs(counted: DataFrame, rules: tuple[Rule, ...] = RULES) -> dict[str, tuple[float, int]]:
    """Per rule the seconds that its condition takes on the rows of ``counted``, and the rows it rejects.

    Every condition is evaluated many times per row in one job.  The time of the same job
    with a condition that costs nothing is taken off, so starting and planning a job does not
    count; the faster of two runs leaves out compilation.
    """
    copies = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def measure(condition: str) -> tuple[float, int]:
        job, seconds = copies.agg(F.count_if(F.expr(condition))), []
        for _ in range(2):
            began = time.perf_counter()
            rejected = job.first()[0]
            seconds.append(time.perf_counter() - began)
        return min(seconds), rejected // REPEATS

    idle, _ = measure("copy < 0 and length(text) < 0")
    measured = {rule.name: measure(rule.condition) for rule in rules}
    return {name: (max(seconds - idle, LEAST_SECONDS) / REPEATS, rejected) for name, (seconds, rejected) in measured.items()}


def order_rules(counted: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by measured rejections per second on the rows of ``counted``, best first."""
    costs = rule_costs(counted, rules)
    return sorted(rules, key=lambda rule: (-costs[rule.name][1] / costs[rule.name][0], rule.name))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed`` and ``kept``.

    ``base_failed`` tells whether one of the two base rules rejects the document.  Other
    columns of ``docs`` are ignored.  An empty text fails; an empty table gives no rows.
    """
    total = docs.count()
    chosen = docs.sample(min(1.0, 2 * sample_rows / max(1, total)), seed=7).limit(sample_rows)
    ordered = order_rules(reliable_checkpoint(text_counts(chosen)), rules)
    base = F.expr(" or ".join(f"({r.condition})" for r in BASE_RULES))
    rejected = F.when(base, True)
    for rule in ordered:
        rejected = rejected.when(F.expr(rule.condition), True)
    return text_counts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~rejected.otherwise(False)).alias("kept"),
    )


def quality_rules_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
