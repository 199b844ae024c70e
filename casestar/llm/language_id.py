"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three characters, a blank
standing for the edge of a word) of a language by rank.  A document's own ranking is
compared with each profile by the out-of-place distance: how far each n-gram's two
ranks are apart, or the profile's length where the profile lacks it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casestar.llm.batches import values
from casestar.session import read_table

PROFILE_SIZE = 400
# Profiles are learned from a random sample of about this many labelled documents.
MAX_TRAINING_DOCUMENTS = 20_000
UNDETERMINED = "und"
# How fast a language's weight falls with its distance, in the score.
SHARPNESS = 25.0
_BLANK = 32
_BLOCK = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else a blank."""
    codes = np.arange(0x110000, dtype=np.uint64)
    return np.where([chr(c).isalpha() for c in range(0x110000)], codes, np.uint64(_BLANK))


def _sum(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(where, np.concatenate(counts), len(found)).astype(np.int64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams, packed as 21 bits a character, and their counts."""
    keys, counts = [], []
    for start in range(0, len(text), _BLOCK):
        piece = text[max(0, start - 2) : start + _BLOCK].lower()
        c = _letters()[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)]
        c = np.concatenate(([np.uint64(_BLANK)] * (start == 0), c, [np.uint64(_BLANK)] * (start + _BLOCK >= len(text)))).astype(np.uint64)
        shift = np.uint64(21)
        pairs = (c[:-1] << shift) | c[1:]
        triples = (pairs[:-1] << shift) | c[2:]
        letter = c != _BLANK
        found = np.unique(np.concatenate((c[letter], pairs[letter[:-1] | letter[1:]], triples[letter[1:-1]])), return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
    return (keys[0], counts[0]) if len(keys) == 1 else _sum(keys, counts)


@dataclass(frozen=True)
class Profiles:
    """Ranks of the listed n-grams per language; the last row of ``ranks`` stands for any other n-gram."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, max_documents: int = MAX_TRAINING_DOCUMENTS) -> Profiles:
    """Profiles of the languages in ``labelled`` (text, lang); rows with a null in either are left out.

    What reaches the driver is one row per language and rank, ``size`` a language.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    share = max_documents / max(1, known.count())
    sample = known if share >= 1 else known.sample(share, seed=11)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: ([], []))

        def compact(lang: str) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = _sum(*held[lang])
            held[lang] = ([keys], [counts])
            return keys, counts

        for batch in batches:
            for text, lang in zip(values(batch.column(0)), values(batch.column(1))):
                if text:
                    keys, counts = ngram_counts(text)
                    held[lang][0].append(keys)
                    held[lang][1].append(counts)
                    if len(held[lang][0]) >= 256:
                        compact(lang)
        for lang in list(held):
            keys, counts = compact(lang)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.astype(np.int64)), pa.array(counts)], ["lang", "ngram", "n"])

    totals = sample.mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")))
    top = ranked.where(F.col("rank") <= size).select("lang", "ngram", "rank").toPandas()
    languages = sorted(top["lang"].unique())
    ngrams = np.unique(top["ngram"].to_numpy(np.uint64))
    ranks = np.full((len(ngrams) + 1, len(languages)), size, np.int32)
    ranks[np.searchsorted(ngrams, top["ngram"].to_numpy(np.uint64)), top["lang"].map(languages.index)] = top["rank"] - 1
    return Profiles(languages, ngrams, ranks)


def distances(text: str, profiles: Profiles, size: int = PROFILE_SIZE) -> np.ndarray | None:
    """Mean out-of-place distance to each language, 0 to 1; None for a text without letters."""
    keys, counts = ngram_counts(text)
    if not len(keys) or not profiles.languages:
        return None
    keys = keys[np.argsort(-counts, kind="stable")[:size]]
    at = np.minimum(np.searchsorted(profiles.ngrams, keys), len(profiles.ngrams) - 1)
    at = np.where(profiles.ngrams[at] == keys, at, len(profiles.ngrams))
    ranks = profiles.ranks[at]
    apart = np.where(ranks == size, size, np.abs(ranks - np.arange(len(keys))[:, None]))
    return apart.mean(axis=0) / size


def _predict(texts: pa.Array, profiles: Profiles) -> tuple[pa.Array, pa.Array]:
    """The best language of every text and its score."""
    langs, scores = [], []
    for text in values(texts):
        far = distances(text, profiles) if text else None
        if far is None:
            langs.append(UNDETERMINED)
            scores.append(0.0)
        else:
            weights = np.exp(SHARPNESS * (far.min() - far))
            langs.append(profiles.languages[int(far.argmin())])
            scores.append(float(1 / weights.sum()))
    return pa.array(langs, pa.string()), pa.array(scores, pa.float64())


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``, from its whole text alone.

    The score is the best language's share of all languages' weights.  A null text, one
    without letters, and any text when no profile was learned give ``und`` and 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_predict(batch.column(1), profiles)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def language_of(text: Column, profiles: Profiles) -> Column:
    """The language that ``identify`` gives a text, as a column."""

    @F.arrow_udf("string")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, profiles)[0]

    return predict(text.cast("string"))


def has_letters(text: Column) -> Column:
    """Whether there is anything in a text to tell its language by; false for a null text."""
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def held_out() -> Column:
    """A quarter of the documents, chosen by id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from the labelled documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    return identify(docs, learn_profiles(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
