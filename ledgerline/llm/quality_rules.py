"""Quality rules combined by weak supervision.

Each rule looks at one figure of a document and votes for good text, for bad
text, or abstains. How far each rule can be trusted is estimated from the
corpus without labels: expectation-maximisation alternates between the
probability that a document is good, given the votes, and each rule's accuracy
on good and on bad documents, given those probabilities. Only vote patterns are counted, and there are
at most three to the number of rules, so the fit costs the same at any size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import WHITE_SPACE, words_of
from ledgerline.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Letters, perhaps joined, with at most one closing mark. Possessive repeats keep very long words off the stack.
PLAIN_WORD = r"^\p{L}++(?:['\u2019-]\p{L}++)*+[.,;:!?)]?$"


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Votes by rule: -1 bad, 1 good, 0 abstain."""
    mean_word = _share("word_chars", "n_words")
    symbols, lines = _share("n_symbols", "n_words"), _share("n_dup_lines", "n_lines")
    repeats, capitals = _share("n_repeat_words", "n_words"), _share("n_capitals", "word_chars")
    shouts, plain = _share("n_shouts", "n_words"), _share("n_plain_words", "n_words")
    return {
        "length": _vote(F.col("n_words") < 10, F.col("n_words") >= 30),
        "word_length": _vote((mean_word < 2) | (mean_word > 12), mean_word.between(3, 10)),
        "symbols": _vote(symbols > 0.1, symbols <= 0.02),
        "repeated_lines": _vote(lines > 0.4, lines <= 0.1),
        "repeated_words": _vote(repeats > 0.2, repeats <= 0.05),
        "capitals": _vote(capitals > 0.4, capitals <= 0.2),
        "shouts": _vote(shouts > 0.2, shouts <= 0.02),
        "plain_words": _vote(plain < 0.6, plain >= 0.8),
    }


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add the number of words that lie in a window found more than once, from the windows' hashes in order.

    Each step is a column of its own, since an expression used inside a lambda
    would be computed anew for every element.
    """
    placed = F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    last = F.size("placed") - 1
    twins = F.zip_with(
        F.slice("placed", 1, last),
        F.slice("placed", 2, last),
        lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
    )
    # A window covers its own words up to where the next repeated window starts.
    covered = F.zip_with(
        "starts", F.slice("starts", 2, F.size("starts")), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))
    )
    total = F.aggregate(covered, F.lit(0), lambda total, words: total + words)
    return (
        rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
        .withColumn("starts", F.when(F.col("placed").isNotNull(), F.sort_array(F.array_distinct(F.flatten(twins)))))
        .withColumn("n_repeat_words", F.when(F.col("starts").isNull(), 0).otherwise(total).cast("long"))
        .drop("windows", "placed", "starts")
    )


def measure(docs: DataFrame) -> DataFrame:
    """The figures that the rules judge, one row per document. A null text counts as empty."""
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        words_of(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    starts = F.sequence(F.lit(1), F.size("words") - (WINDOW - 1))
    hashes = F.transform(starts, lambda at: F.xxhash64(*[F.get("words", at + (k - 1)) for k in range(WINDOW)]))
    windows = F.when(F.size("words") >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))

    def count_of(chars: str) -> Column:
        return F.length(F.regexp_replace("text", f"[^{chars}]+", ""))

    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        count_of(SYMBOLS).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        count_of("A-Z").alias("n_capitals"),
        count_of("!").alias("n_shouts"),
        F.size(F.filter("words", lambda word: word.rlike(PLAIN_WORD))).alias("n_plain_words"),
        windows.alias("windows"),
    )
    return _with_repeated_words(counted)


# Where the fit starts. A rule rarely votes against good text. Bad text is bad in different ways, so one rule
# catches only part of it. These figures count like PRIOR documents each, which a corpus soon outweighs.
GOOD_SHARE, ON_GOOD, ON_BAD = 0.9, 0.99, 0.3
PRIOR = 20


def fit_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """The share of good documents, and how often each rule is right about good and about bad ones when it votes.

    ``patterns`` gives each combination of votes with its number of documents.
    """
    rules_in_use = len(patterns[0][0]) if patterns else 0
    total = sum(number for _, number in patterns)
    good, accuracy = GOOD_SHARE, [(ON_GOOD, ON_BAD)] * rules_in_use
    for _ in range(rounds if total else 0):
        likely = []
        for votes, number in patterns:
            odds = math.log(good / (1 - good)) + sum(weight(vote, *right) for vote, right in zip(votes, accuracy))
            likely.append((votes, number / (1 + math.exp(-odds)), number))

        def votes_of(rule: int, vote: int) -> tuple[float, float]:
            told = [(as_good, number - as_good) for votes, as_good, number in likely if votes[rule] == vote]
            return sum(x for x, _ in told), sum(x for _, x in told)

        good = (sum(as_good for _, as_good, _ in likely) + PRIOR * GOOD_SHARE) / (total + PRIOR)
        accuracy = []
        for rule in range(rules_in_use):
            (for_good, for_bad), (against_good, against_bad) = votes_of(rule, 1), votes_of(rule, -1)
            on_good = (for_good + PRIOR * ON_GOOD) / (for_good + against_good + PRIOR)
            on_bad = (against_bad + PRIOR * ON_BAD) / (for_bad + against_bad + PRIOR)
            accuracy.append((on_good, on_bad))
    return good, accuracy


def weight(vote: int, on_good: float, on_bad: float) -> float:
    """What a vote adds to the log odds that a document is good."""
    return {1: math.log(on_good / (1 - on_bad)), -1: math.log((1 - on_good) / on_bad), 0: 0.0}[vote]


def posterior(names: list[str], good: float, accuracy: list[tuple[float, float]]) -> Column:
    """Probability that a document is good, given its votes."""
    odds = F.lit(math.log(good / (1 - good)))
    for name, right in zip(names, accuracy):
        odds = odds + F.when(F.col(name) == 1, weight(1, *right)).when(F.col(name) == -1, weight(-1, *right)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Figures of each document, its votes' ``posterior`` and whether it is ``kept``.

    A document is kept when it is probably good, has at least ten words and has
    no more than a fifth of them in repeated passages. Repeated rows each give
    a row; an empty table gives none. Other columns of ``docs`` are ignored.
    """
    names = list(rules())
    voted = materialize(measure(docs).withColumns(rules()))
    counted = voted.groupBy(*names).count().collect()  # at most three to the number of rules
    good, accuracy = fit_accuracies([(tuple(row[name] for name in names), row["count"]) for row in counted])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = voted.withColumns({"posterior": posterior(names, good, accuracy), "base_failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= threshold)).drop(*names)
