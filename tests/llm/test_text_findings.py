"""Secrets, personal data and quality figures against plain Python, on odd texts and on the test tables."""

from __future__ import annotations

import pytest
from ledgerline.llm import personal_data, queries, quality_rules, secrets


def _texts(spark, folder):
    return {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def test_copied_examples_are_not_live(spark):
    # Made up: one value in the files of four owners, one with a single owner.
    rows = [(n, "key tokEn9xAmple8sEcret7qqq here", f"owner{n}") for n in range(4)] + [(9, "key Liv3tOken5only6One7aaaa here", "owner0")]
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [found[n] for n in range(4)] == [[]] * 4
    assert [(s.kind, s.start, s.owners, s.live) for s in found[9]] == [("mixed", 4, 1, True)]


def test_disclosing_words_are_found_and_hidden(spark):
    # Made up: a name that only stands beside one address, and common words around it.
    common = ["meeting", "lunch", "report", "travel", "budget"]
    rows = [(n, f"About the {word} please write to Quimby at jq@example.org before {word} ends today") for n, word in enumerate(common)]
    rows += [(10 + n, f"About the {word} please write before the {word} ends today") for n in range(40) for word in common]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    docs = spark.createDataFrame(rows[:5], "id long, text string")
    hidden = [r[0] for r in docs.join(found, docs.id == found.doc_id).select(personal_data.redact(docs.text, found.spans)).collect()]
    assert len(hidden) == 5
    for text in hidden:
        assert "Quimby" not in text and "jq@" not in text
        assert "write to [NAME] at [EMAIL] before" in text


@pytest.mark.parametrize("line", ["Quimby jq@example.org asks about {}", "About {} asks jq@example.org Quimby"])
def test_names_at_the_edge_of_a_text(spark, line):
    # Made up: a name that is the first or the last word wherever it stands.
    subjects = ["meeting", "lunch", "report", "travel", "budget"]
    rows = [(n, line.format(subject)) for n, subject in enumerate(subjects)]
    rows += [(10 + n, f"About the {subjects[n % 5]} number {n} someone asks again") for n in range(200)]
    hidden = personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 10").collect()
    assert len(hidden) == 5 and all("Quimby" not in row.text and "[NAME]" in row.text for row in hidden)


def test_disclosing_names_are_hidden_everywhere(spark):
    # Made up: a short name beside an address, again far behind it, and in a text without the address.
    subjects = ["meeting", "lunch", "report", "travel", "budget"]
    rows = [(n, f"About {subject} ask Kim at k@example.org " + "and so on " * 30 + "says Kim today") for n, subject in enumerate(subjects)]
    rows += [(5, "Today Kim is away"), (6, "Today Kimono sales are up")]
    rows += [(10 + n, f"About the {subjects[n % 5]} ask and so on, number {n} says today at noon") for n in range(400)]
    hidden = {r.doc_id: r.text for r in personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(hidden[n].count("[NAME]") == 2 and "Kim" not in hidden[n] for n in range(5))
    assert hidden[5] == "Today [NAME] is away" and hidden[6] == "Today Kimono sales are up"


def test_copies_do_not_shield_a_name(spark):
    # Made up: three texts with a name beside an address, each copied many times.
    subjects = ["meeting", "lunch", "report"]
    rows = [(n, f"About the {subjects[n % 3]} write to Quimby at jq@example.org today") for n in range(300)]
    rows += [(1000 + n, f"About the {subjects[n % 3]} write at noon today, number {n}") for n in range(700)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 1000").collect()
    assert len(found) == 300 and all([s.value for s in row.spans if s.kind == "name"] == ["Quimby"] for row in found)


def test_hiding_keeps_every_row(spark):
    # Made-up addresses; doc_id 1 repeats with equal and with different texts.
    texts = [(1, "write to a@b.example now", "x"), (1, "write to a@b.example now", "y"), (1, "no address", "z"), (None, "c@d.example", "n"), (2, None, "e")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, spans string")
    hidden = {r.spans: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert hidden == {"x": "write to [EMAIL] now", "y": "write to [EMAIL] now", "z": "no address", "n": "[EMAIL]", "e": None}
    assert personal_data.without_personal_data(docs).count() == 5


def test_hiding_a_hundred_thousand_findings(spark):
    # Made-up addresses; the accent makes characters and bytes differ.
    docs = spark.createDataFrame([(1, "é 10.20.30.40, " * 100_000), (2, "none")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()} == {1: "é [IP], " * 100_000, 2: "none"}


def test_overlapping_spans_take_the_first_label():
    assert personal_data.hide("abcdefgh", [3, 1, 6], [5, 4, 7], ["phone", "card", "ip"]) == "a[CARD]f[IP]h"


def test_rules_tell_junk_from_text(spark):
    # Made up: plain sentences, and the same ones shouted or strewn with symbols.
    plain = " ".join(f"the word{chr(97 + n)} stands beside another plain one" for n in range(9))
    rows = [(n, plain.replace("another", "another" + "abcdefghij"[n % 10] * (n % 7))) for n in range(90)]
    rows += [(100 + n, " ".join(word + "***" for word in plain.split())) for n in range(5)]
    rows += [(200 + n, " ".join(word.upper() + "!!" for word in plain.split())) for n in range(5)]
    docs = spark.createDataFrame([(n, text.translate({ord(c): None for c in "0123456789"})) for n, text in rows], "doc_id long, text string")
    kept = {r.doc_id for r in quality_rules.judge_quality(docs).where("kept").collect()}
    assert {n for n in kept if n >= 100} == set()
    good = {r.doc_id for r in quality_rules.judge_quality(docs).where("not base_failed").collect() if r.doc_id < 100}
    assert good <= kept


def test_very_long_texts(spark):
    # Made up: one endless word, number, address, and thousands of findings in one text.
    texts = ["a-" * 200_000 + "a", "1 " * 200_000, "a@b" + ".c" * 200_000, "+1" + " 2" * 100_000, "10.20.30.40, " * 5_000, "token=" * 50_000]
    docs = spark.createDataFrame([(number, text, "made up") for number, text in enumerate(texts)], "doc_id long, text string, source string")
    assert {row.doc_id: row.n_words for row in quality_rules.judge_quality(docs).collect()} == {n: len(text.split()) for n, text in enumerate(texts)}
    hidden = {row.doc_id: row.text for row in personal_data.without_personal_data(docs).collect()}
    assert hidden == {**dict(enumerate(texts)), 2: "[EMAIL]", 4: "[IP], " * 5_000}
    assert {row.doc_id: len(row.secrets) for row in secrets.find_secrets(docs).collect()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 1}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert secrets.find_secrets(docs).count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
    assert quality_rules.judge_quality(docs).count() == 0
