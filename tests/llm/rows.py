"""Small made-up documents with odd rows, and plain-Python versions of what the operators compute."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, kept string, text_sha256 string"


def documents(spark):
    """Copies, near copies, empty, null, very long and non-ASCII texts; two extra columns have names of results."""
    draw = random.Random(4)
    words = ["".join(draw.choice("aeionrst") for _ in range(draw.randint(1, 8))) for _ in range(300)]
    say = lambda n: " ".join(draw.choice(words) for _ in range(n))
    base = say(80)
    near = [base.split() for _ in range(6)]
    for i, copy in enumerate(near):
        copy[5 * i] = "changed"
    texts = [None, "", " \n\t", "one", "ONE", "one two three", base, base.upper(), base, "Écoute ÉCOUTE 日本語 " + say(30)]
    texts += [" ".join(c) for c in near] + [say(40_000), "a" * 50_000, "1" * 30_000 + "." * 10, " " * 30_000]
    texts += [say(draw.randint(1, 120)) for _ in range(30)] + ["\n".join([say(12)] * 4 + [say(60)])]
    texts += ["mail a.b@c.de, +49 (30) 123 456 78, 10.0.0.255 and 10.0.0.256", "x@y.z_w@v.u 4111 1111 1111 1111; 4111-1111-1111-1112"]
    return spark.createDataFrame([(i, t, None, "x", None) for i, t in enumerate(texts)], SCHEMA)


def texts_of(docs) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in docs.collect()}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
