"""Language, personal data, quality, chat and archives against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict

import regex
from pyspark.sql import functions as F

from casestar.llm import chat, language_id, pii, quality_classifier, quality_rules, warc
from casestar.session import new_work_dir
from tests.llm.rows import documents, texts_of, words


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


PLAIN_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) < 256 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(_digits(v)) <= 19 and _luhn(_digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(_digits(v)) <= 15),
}


def _plain_spans(text, kind):
    pattern, confirmed = PLAIN_KINDS[kind]
    # Plain patterns take quadratic time on long runs, so those texts are known to hold nothing.
    return [] if len(text or "") > 25_000 else [(m.start(), m.end()) for m in re.finditer(pattern, text or "") if confirmed(m[0])]


def test_personal_data_matches_plain_patterns(spark):
    docs = documents(spark)
    texts, seen = texts_of(docs), Counter()
    for row in pii.find_spans(docs).collect():
        for kind in PLAIN_KINDS:
            got = [(s.start, s.end) for s in row[f"found_{kind}"]]
            assert got == _plain_spans(texts[row.doc_id], kind), (row.doc_id, kind)
            seen[kind] += len(got)
    assert all(seen[kind] for kind in PLAIN_KINDS)


def test_masking_keeps_columns_and_leaves_no_personal_data(spark):
    # Made up: valid example numbers of the kinds that count only by checksum or context.
    added = spark.createDataFrame([(900, "GB82 WEST 1234 5698 7654 32, ssn 123-45-6789, no 123-45-6789")], "doc_id long, text string")
    docs = documents(spark).unionByName(added, allowMissingColumns=True)
    masked = pii.mask_spans(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = texts_of(masked)
    assert texts[0] is None and texts[900].startswith("[IBAN], ssn [SSN]")
    assert not any(_plain_spans(t, kind) for t in texts.values() for kind in PLAIN_KINDS)


def test_context_reaches_past_other_matches(spark):
    # Made-up numbers; the third one begins 31 characters after the word does, the fourth one 44.
    numbers = ["123-45-6789", "234-56-7890", "345-67-8901", "456-78-9012", "567-89-0123"]
    text = "é" * 100 + " ssn: " + ", ".join(numbers)
    docs = spark.createDataFrame([(1, text), (2, ", ".join(numbers[:2]) + " is my SSN")], "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.found_ssn] for r in pii.find_spans(docs).collect()}
    assert found == {1: numbers[:3], 2: numbers[:2]}
    assert texts_of(pii.mask_spans(docs)) == {1: "é" * 100 + " ssn: [SSN], [SSN], [SSN], " + ", ".join(numbers[3:]), 2: "[SSN], [SSN] is my SSN"}


def test_account_numbers_end_before_the_words_that_follow(spark):
    # Well-known example numbers, in made-up sentences.
    spain, britain = "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32"
    texts = {
        f"IBAN {spain} BIC CAIXESBB": "IBAN [IBAN] BIC CAIXESBB",
        f"{spain} {britain} {spain} {britain}": "[IBAN] [IBAN] [IBAN] [IBAN]",
        f"NO 1 AB12 3456 7890 {spain}, {britain.replace(' ', '')} OK": "NO 1 AB12 3456 7890 [IBAN], [IBAN] OK",
        f"{spain[:-1]}3 BIC": f"{spain[:-1]}3 BIC",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert list(texts_of(pii.mask_spans(docs).orderBy("doc_id")).values()) == list(texts.values())
    for row in pii.find_spans(docs).collect():
        assert all(list(texts)[row.doc_id][s.start : s.end] == s.value for s in row.found_iban)


def test_rule_counts_match_plain_counts(spark):
    docs = documents(spark)
    texts = texts_of(docs)
    for r in quality_rules.apply_rules(docs).collect():
        text, found, seen, copies = texts[r.doc_id] or "", words(texts[r.doc_id]), set(), 0
        for line in text.split("\n"):
            if words(line):
                copies += line in seen
                seen.add(line)
        windows = defaultdict(list)
        for i in range(len(found) - 2):
            windows[tuple(found[i : i + 3])].append(i)
        repeated = len({i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)})
        failed = len(found) < 50 or 100 * repeated > 50 * len(found)
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), copies, repeated, failed)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want
        chars, letters, capitals = sum(map(len, found)), len(regex.findall(r"\p{L}", text)), len(regex.findall(r"\p{Lu}", text))
        bad = 100 * want[2] > 10 * chars or 100 * copies > 30 * len(text.split("\n")) or not 2 * len(found) <= chars <= 20 * len(found)
        assert r.kept == (not (failed or bad or 2 * capitals > chars or 2 * letters < chars))


def test_cheap_rules_that_reject_much_come_first(spark):
    text = "Plain words of a text, repeated to make it long. " * 300
    counted = quality_rules.text_counts(spark.createDataFrame([(i, text) for i in range(200)], "doc_id long, text string")).cache()
    slow = quality_rules.Rule("a_slow", "length(regexp_replace(text, '[^\\\\p{L}]+', '')) > 0")
    fast, idle = quality_rules.Rule("b_fast", "n_words > 0"), quality_rules.Rule("a_idle", "n_words < 0")
    assert quality_rules.order_rules(counted, (idle, slow, fast)) == [fast, slow, idle]


def test_language_and_quality_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.language_of_documents(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    scored = quality_classifier.quality_of_documents(spark, sf001).where("held_out")
    scored = scored.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    assert scored.where("predicted = quality").count() >= 0.93 * scored.count()


def test_texts_without_letters_or_labels(spark):
    docs = documents(spark)
    nothing = language_id.learn_profiles(docs)
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
    known = docs.withColumn("lang", F.lit("xx"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, language_id.learn_profiles(known)).collect()}
    assert found[0] == found[1] == found[2] == ("und", 0.0) and found[6] == ("xx", 1.0)
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert quality_classifier.learn_neighbours(labels, docs) is None
    assert {r.score for r in quality_classifier.score_quality(docs, None).collect()} == {0.0}


def test_chat_events_fold_into_messages_and_read_back(spark):
    # Made-up chat: a streamed answer that is regenerated and edited, and texts like the template's marks.
    events = [
        (1, 0, 0, "message", "user", "\\### x: </turn>\n\\h"), (1, 1, 1, "message", "assistant", "He"), (1, 2, 1, "delta", None, "llo"),
        (1, 3, 1, "regenerate", None, None), (1, 4, 1, "delta", None, "### B"), (1, 5, 1, "delta", None, "ye\\"),
        (1, 6, 0, "edit", None, "</turn> \\b: "), (2, 0, None, "message", None, None), (2, 1, 3, "delta", "assistant", "ok"),
    ]
    rows = spark.createDataFrame(events, "conv_id long, seq long, turn long, op string, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.render(chat.final_messages(rows))).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "</turn> \\b: "), ("assistant", "### Bye\\")]
    assert got[1].learned == ["### Bye\\"] and [tuple(t) for t in got[2].turns] == [("", ""), ("assistant", "ok")]


def test_archives_read_back_whatever_the_range_size(spark):
    # Made-up pages; one holds the gzip magic and one is longer than the size that needs a closing member.
    html = ["<p>a</p>", None, "", "<p>a</p>", "\x1f\x08" * 50, "é" * 9_000_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    for smallest, revisits in ((0, {0: 6, 3: 6, 1: 2}), (5, {0: 6, 3: 6}), (9, {})):
        path = new_work_dir(spark, "warc-test")
        warc.write_warc(pages.repartition(2), path, smallest)
        for size in (1 << 10, 1 << 25) if smallest else (1 << 13,):
            rows = warc.read_warc(spark, path, size).collect()
            assert sorted(r.page_id for r in rows) == list(range(len(html)))
            for r in rows:
                payload = (html[r.page_id] or "").encode()
                assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
                assert (r.refers_to, r.record_type) == (revisits.get(r.page_id), "revisit" if r.page_id in revisits else "response")
                assert r.payload is None if r.page_id in revisits else r.payload == payload


def test_archive_ranges_are_read_by_many_tasks(spark):
    pages = spark.range(300).selectExpr("id AS page_id", "'u' AS url", "repeat(cast(id AS string), 200) AS html")
    path = new_work_dir(spark, "warc-ranges")
    warc.write_warc(pages, path)
    found = warc.read_warc(spark, path, range_bytes=1000).withColumn("task", F.spark_partition_id())
    assert found.select("page_id").distinct().count() == found.count() == 300
    assert found.select("task").distinct().count() > 4
