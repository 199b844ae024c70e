"""Out-of-place distances and neighbour votes against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from casestar.llm import language_id, quality_classifier
from tests.llm.rows import documents

SIZE = 60


def _ngrams(text: str) -> list[tuple[int, ...]]:
    """The text's n-grams, most frequent first; ties in the order of their packed characters."""
    plain = " " + "".join(c if c.isalpha() else " " for c in text.lower()) + " "
    found = Counter(c for c in plain if c != " ")
    found.update(plain[i : i + 2] for i in range(len(plain) - 1) if plain[i : i + 2] != "  ")
    found.update(plain[i : i + 3] for i in range(len(plain) - 2) if plain[i + 1] != " ")
    packed = lambda gram: sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))
    return sorted(found, key=lambda gram: (-found[gram], packed(gram)))


def _texts(letters: str, seed: int, count: int = 12) -> list[str]:
    draw = random.Random(seed)
    return [" ".join("".join(draw.choice(letters) for _ in range(draw.randint(1, 6))) for _ in range(draw.randint(3, 60))) for _ in range(count)]


def test_distances_count_the_places_between_ranks(spark):
    samples = {"aa": _texts("abcdefé", 1), "bb": _texts("defghi", 2), "cc": _texts("ΑΒΓδε", 3)}
    known = spark.createDataFrame([(t, lang) for lang, texts in samples.items() for t in texts], "text string, lang string")
    profiles = language_id.learn_profiles(known, size=SIZE)
    learned = {}
    for lang, texts in samples.items():
        # Texts are padded by a blank on both sides, so three blanks keep them apart here.
        learned[lang] = _ngrams("   ".join(texts))[:SIZE]
    for text in [*_texts("abcdefghié", 4), "a", "Δε, 12 a-b", "zzz"]:
        grams = _ngrams(text)[:SIZE]
        apart = lambda ranks: sum(abs(ranks.index(g) - i) if g in ranks else SIZE for i, g in enumerate(grams)) / len(grams) / SIZE
        want = [apart(learned[lang]) for lang in profiles.languages]
        assert np.allclose(language_id.distances(text, profiles, SIZE), want), text


def test_scores_are_votes_of_the_most_similar_texts(spark):
    good, bad = _texts("abcdef", 5, 40), _texts("defghi", 6, 40)
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int")
    model = quality_classifier.learn_neighbours(labels, docs)
    asked = _texts("abcdefghi", 7, 30)
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in quality_classifier.score_quality(rows, model).collect()}
    for i, text in enumerate(asked):
        place = model.locate(quality_classifier.trigram_counts(text)[None, :])[0]
        alike = sorted(((sum(float(a) * float(b) for a, b in zip(place, v)), label) for v, label in zip(model.vectors, model.labels)), reverse=True)
        votes = [(max(a, 0) ** 8, label) for a, label in alike[: quality_classifier.NEIGHBOURS]]
        assert abs(got[i] - sum(w * label for w, label in votes) / sum(w for w, _ in votes)) < 1e-3


def test_empty_tables_give_no_rows(spark):
    none = documents(spark).limit(0)
    assert language_id.identify(none, language_id.learn_profiles(none)).count() == 0
    assert quality_classifier.score_quality(none, None).count() == 0
