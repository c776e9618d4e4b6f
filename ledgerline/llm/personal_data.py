"""Personal data in documents, and the words that would give it away.

Base patterns find e-mail and IP addresses, card numbers and phone numbers.
Removing only these can leave words from which the person is still known: a
name beside an address, say. How much a word discloses is estimated from the
corpus of N different texts. If n(e) of them have an entity, n(t) a word and
n(e, t) the word near the entity, the word carries log(N n(e, t) / (n(e) n(t)))
of the entity's log(N / n(e)) bits. Words that carry more than a set share are
generalised if they look like names and removed otherwise, in every document and
wherever they stand: once the corpus ties a name to an address, the name alone
gives the person away.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import SPAN, text_key
from ledgerline.session import materialize

# Possessive repeats, and a start only where a run begins, keep long runs linear.
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PATTERNS = {
    "email": re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL}"),
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
BASE_KINDS = list(PATTERNS)
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
EMAIL_HERE, IP_ADDRESS = re.compile(EMAIL), re.compile(rf"{BYTE}(?:\.{BYTE}){{3}}")

LETTERS_OR_DIGITS, LETTERS = re.compile(r"[^\W_]{2,}"), re.compile(r"[^\W\d_]+")
LONG = 4  # letters; shorter words count only with a capital, as names have
NEARBY = 80  # characters on either side of an entity, for the estimate only
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "name": "[NAME]", "term": ""}

FOUND = f"doc_id long, text_key long, spans array<{SPAN}>, contexts array<struct<entity:string,around:string,terms:array<string>>>"
DISCLOSED = f"doc_id long, text_key long, added array<{SPAN}>"
SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
CONTEXTS_TYPE = pa.list_(pa.struct([("entity", pa.string()), ("around", pa.string()), ("terms", pa.list_(pa.string()))]))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _holds(kind: str, hit: str) -> bool:
    """Whether a match of a base pattern is what it looks like."""
    if kind == "email":
        return True
    if kind == "ip":
        return IP_ADDRESS.fullmatch(hit) is not None
    digits = re.sub("[^0-9]", "", hit)
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and _passes_luhn(digits)


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    """A pattern's matches from left to right."""
    if kind != "email":
        yield from PATTERNS[kind].finditer(text)
        return
    at = 0
    # An address may begin right where the last one ended, in the middle of a run.
    while "@" in text and (hit := EMAIL_HERE.match(text, at) or PATTERNS[kind].search(text, at)):
        yield hit
        at = hit.end()


def spans_of(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of the personal data in a text, by kind and start."""
    return [(kind, hit.start(), hit.end(), hit[0]) for kind in PATTERNS for hit in _matches(kind, text) if _holds(kind, hit[0])]


def _covered(text: str, found: list[tuple[str, int, int, str]]) -> str:
    """The text with digits in place of all spans, so that no word reaches into one."""
    parts, at = [], 0
    for _, start, end, _ in sorted(found, key=lambda span: span[1:3]):
        parts += [text[at:start], "0" * (end - max(at, start))]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def contexts_of(text: str, found: list[tuple[str, int, int, str]]) -> list[tuple[str, str, list[str]]]:
    """For each span: its value, the text around it, and the words there that no span covers."""
    covered, contexts = _covered(text, found), []
    for _, start, end, value in found:
        low, high = max(start - NEARBY, 0), min(end + NEARBY, len(text))
        # A word cut off by the edge of the stretch does not count. The edges of the text cut nothing off.
        words = [w[0] for w in LETTERS_OR_DIGITS.finditer(covered, low, high) if w[0].isalpha() and (low < w.start() or low == 0) and (w.end() < high or high == len(text))]
        contexts.append((value.lower(), text[low:high], [word for word in words if len(word) >= LONG or word[0].isupper()]))
    return contexts


def terms_in(text: str, terms: set[str]) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of every place where one of the words stands in a text outside the base spans."""
    words = [w for w in LETTERS.finditer(_covered(text, spans_of(text))) if w[0] in terms]
    return sorted(("name" if w[0][0].isupper() else "term", w.start(), w.end(), w[0]) for w in words)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text")


def _words() -> Column:
    """One row for each different word of a text."""
    return F.explode(F.array_distinct(F.split(F.coalesce("text", F.lit("")), r"[^\p{L}]+"))).alias("term")


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def base_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, the base patterns' ``spans`` by kind and start, and the words around each as ``contexts``."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            found = [spans_of(text) for text in texts]
            around = [contexts_of(text, spans) if spans else [] for text, spans in zip(texts, found)]
            columns = [batch["doc_id"], batch["text_key"], pa.array(found, SPANS_TYPE), pa.array(around, CONTEXTS_TYPE)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "spans", "contexts"])

    return _keyed(docs).mapInArrow(searched, FOUND)


def _terms(found: DataFrame) -> DataFrame:
    """One row for each mention of an entity and word near it: ``text_key``, ``entity``, ``mention``, ``term``. Without words, ``term`` is null."""
    near = found.select("text_key", F.inline("contexts"))
    return near.select("text_key", F.xxhash64("entity").alias("entity"), F.xxhash64("around").alias("mention"), F.explode_outer("terms").alias("term")).distinct()


def disclosing_terms(docs: DataFrame, found: DataFrame, share: float, mentions: int) -> DataFrame:
    """Each ``term`` that carries at least ``share`` of the information of some entity near it.

    All counts are of different texts, so copies of a document change nothing.
    ``mentions`` is the least number of different surroundings that an estimate may
    rest on. ``found`` is what ``base_spans`` finds in ``docs``, as a table.
    """
    terms = materialize(_terms(found))
    together = terms.where("term is not null").groupBy("entity", "term").agg(F.countDistinct("text_key").alias("together"), F.countDistinct("mention").alias("mentions"))
    entities = terms.select("entity", "text_key").distinct().groupBy("entity").agg(F.count("*").alias("entity_count"))
    copied = materialize(found.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1"))
    total = found.count() - copied.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))).first()[0]
    # Each of n copies counts as 1/n, which spares a shuffle of all texts.
    weighed = _keyed(docs).join(copied, "text_key", "left").select(_words(), (1 / F.coalesce("copies", F.lit(1))).alias("weight"))
    frequency = weighed.groupBy("term").agg(F.round(F.sum("weight")).alias("term_count"))
    likely = materialize(together.where(F.col("mentions") >= mentions))
    counted = likely.join(entities, "entity").join(frequency, "term")
    carried = F.log2(F.lit(total) * F.col("together") / (F.col("entity_count") * F.col("term_count")))
    # An entity in every text has no information that a word could carry.
    return counted.where((carried > 0) & (carried >= share * F.log2(F.lit(total) / F.col("entity_count")))).select("term").distinct()


def disclosed_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and the places of all ``terms`` as ``added``, for each different document that has any."""
    rows = _keyed(docs)
    held = rows.select("doc_id", "text_key", _words()).join(terms, "term").groupBy("doc_id", "text_key").agg(F.collect_set("term").alias("terms"))
    held = materialize(held)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = [terms_in(text.as_py(), set(terms.as_py())) for text, terms in zip(batch["text"], batch["terms"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(added, SPANS_TYPE)], ["doc_id", "text_key", "added"])

    holding = rows.join(held, _same_row(rows, held)).select(rows["doc_id"], rows["text_key"], "text", "terms")
    return holding.mapInArrow(searched, DISCLOSED).dropDuplicates(["doc_id", "text_key"])


def find_personal_data(docs: DataFrame, share: float = 0.9, mentions: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans`` (kind, start, end, value; code points, end exclusive) of every document.

    Base kinds come first, in order of kind and start, then ``name`` and ``term``
    spans: every occurrence of words that disclose an entity somewhere in the
    corpus, also in documents without base findings. A null text has no findings;
    repeated rows each give a row. Other columns of ``docs`` are ignored.
    """
    found = materialize(base_spans(docs))
    terms = materialize(disclosing_terms(docs, found, share, mentions))
    added = materialize(disclosed_spans(docs, terms))
    none = F.array().cast(f"array<{SPAN}>")
    return found.join(added, _same_row(found, added), "left").select(found["doc_id"], found["text_key"], F.concat("spans", F.coalesce("added", none)).alias("spans"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with labels in place of what gives a person away. A null text stays null."""
    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    same_row = docs["doc_id"].eqNullSafe(found["doc_id"]) & (text_key(docs["text"]) == found["text_key"])
    hidden = redact(docs["text"], found["spans"])
    return docs.join(found, same_row, "left").select(*[hidden.alias(c) if c == "text" else docs[c] for c in docs.columns])


def hide(text: str, starts: Iterable[int], ends: Iterable[int], kinds: Iterable[str]) -> str:
    """A text with spans replaced by their labels. Where spans overlap, the first one's label stands for all."""
    parts, at = [], 0
    for start, end, kind in sorted(zip(starts, ends, kinds)):
        if start >= at:
            parts += [text[at:start], LABELS[kind]]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(text: Column, found: Column) -> Column:
    """The text with its spans hidden. Only texts that have any leave the JVM."""

    @F.pandas_udf("string")
    def hidden(texts: pd.Series, starts: pd.Series, ends: pd.Series, kinds: pd.Series) -> pd.Series:
        rows = zip(texts, starts, ends, kinds)
        return pd.Series([None if row[0] is None else hide(*row) for row in rows], dtype=object)

    holds = (F.size(found) > 0) & text.isNotNull()
    spans = F.when(holds, found)
    return F.when(holds, hidden(F.when(holds, text), spans["start"], spans["end"], spans["kind"])).otherwise(text)
