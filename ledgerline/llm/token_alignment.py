"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers split a text at every single space between two other
characters, so the text is cut there and each cut-out part is aligned on its
own; parts that occur again are looked up. Inside a part, the byte offsets where
tokens end are kept in one dictionary per tokenizer. Offsets that both hold cut
the two lists of ids into groups, and inside a group every pair of tokens whose
bytes overlap is linked.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tokens import encoder, token_bytes

PARTS = re.compile(r" (?<=\S )(?=\S)")
# Characters of aligned parts that a worker remembers before it lets go of those not seen since.
REMEMBERED = 1_500_000
# Documents are gathered in blocks of about this many characters; a block keeps each of its pairs once.
BLOCK_CHARS = 2_000_000

ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, block string, "
    "links array<int>, times array<int>, pairs array<long>, holders array<long>"
)

# Token counts, number of groups, their text and the linked pairs of one part.
Part = tuple[int, int, int, str, bytes]


def common_groups(first_ends: list[int], second_ends: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Where both id lists begin and end between the byte offsets at which tokens of both end."""
    at_first, at_second = dict(zip(first_ends, count(1))), dict(zip(second_ends, count(1)))
    one = other = 0
    for end in sorted(at_first.keys() & at_second.keys()):
        yield one, at_first[end], other, at_second[end]
        one, other = at_first[end], at_second[end]


def linked(first: list[int], second: list[int], first_ends: list[int], second_ends: list[int]) -> Iterator[tuple[int, int]]:
    """Every pair of tokens of one group whose bytes overlap. Inside a group, no two ends are equal but the last."""
    one = other = 0
    while one < len(first) and other < len(second):
        yield first[one], second[other]
        if first_ends[one] < second_ends[other]:
            one += 1
        elif first_ends[one] > second_ends[other]:
            other += 1
        else:
            return


@lru_cache(maxsize=2)
def _pieces(model_file: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(number) for number in range(model.get_piece_size())]
    return model, [bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode() for number, piece in enumerate(pieces)]


@lru_cache(maxsize=2)
def part_aligner(ranks_file: str, piece_model: str) -> Callable[[list[str]], list[Part | None]]:
    """Aligns parts of a text, each given without the space before it. None stands for a part that the tokens don't spell."""
    encode, (model, second_bytes) = encoder(ranks_file), _pieces(piece_model)
    first_bytes = token_bytes(ranks_file)
    if any(b" " in piece.lstrip(b" ") for piece in second_bytes):
        raise ValueError("the piece model has pieces that reach across spaces")
    first_size, second_size = {token: len(data) for token, data in first_bytes.items()}, list(map(len, second_bytes))
    digits = list(map(str, range(max(*first_bytes, len(second_bytes)) + 1)))

    def align(part: str, second: list[int]) -> Part | None:
        first, spelled = encode(" " + part), b" " + part.encode()
        if not b"".join(map(second_bytes.__getitem__, second)) == spelled == b"".join(map(first_bytes.__getitem__, first)):
            return None
        first_ends, second_ends = list(accumulate(map(first_size.__getitem__, first))), list(accumulate(map(second_size.__getitem__, second)))
        texts, pairs = [], []
        for one, one_end, other, other_end in common_groups(first_ends, second_ends):
            if one_end - one == other_end - other == 1:
                texts.append(f"{digits[first[one]]}|{digits[second[other]]}")
                pairs.append(first[one] << 32 | second[other])
            else:
                a, b = slice(one, one_end), slice(other, other_end)
                texts.append(",".join(map(digits.__getitem__, first[a])) + "|" + ",".join(map(digits.__getitem__, second[b])))
                pairs += [left << 32 | right for left, right in linked(first[a], second[b], first_ends[a], second_ends[b])]
        return len(first), len(second), len(texts), ";".join(texts), array("q", pairs).tobytes()

    recent: dict[str, Part | None] = {}
    older: dict[str, Part | None] = {}
    chars = 0

    def recall(parts: list[str]) -> list[Part | None]:
        nonlocal recent, older, chars
        asked = {part for part in parts if part not in recent}
        new = [part for part in asked if part not in older]
        recent |= {part: older[part] for part in asked if part in older}
        recent |= {part: align(part, second) for part, second in zip(new, model.encode(new, num_threads=1))}
        found = list(map(recent.__getitem__, parts))
        chars += sum(map(len, asked))
        if chars > REMEMBERED:
            recent, older, chars = {}, recent, 0
        return found

    return recall


def align_text(text: str | None, align: Callable[[list[str]], list[Part | None]]) -> tuple[int, int, int, str, np.ndarray]:
    """Numbers of tokens of either kind and of groups, the groups as text, and all linked pairs."""
    parts = align(PARTS.split(text)) if text else [None]
    if None in parts:
        return 0, 0, 0, "", np.empty(0, np.int64)
    firsts, seconds, groups, texts, pairs = zip(*parts)
    return sum(firsts), sum(seconds), sum(groups), ";".join(texts), np.frombuffer(b"".join(pairs), np.int64)


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def _block(name: str, keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    """Aligned documents with their pairs numbered within the block; the first row lists the pairs themselves."""
    firsts, seconds, groups, texts, found = zip(*rows)
    sizes = [len(pairs) for pairs in found]
    pairs, number = np.unique(np.concatenate(found), return_inverse=True)
    span = max(len(pairs), 1)
    held, times = np.unique(np.repeat(np.arange(len(rows)), sizes) * span + number, return_counts=True)
    ends = np.searchsorted(held, np.arange(len(rows) + 1) * span)
    once = np.full(len(rows) + 1, len(pairs))
    once[0] = 0
    columns = {
        "doc_id": keys,
        "n_a": pa.array(firsts, pa.int64()),
        "n_b": pa.array(seconds, pa.int64()),
        "n_groups": pa.array(groups, pa.int64()),
        "n_links": pa.array(sizes, pa.int64()),
        "groups": pa.array(texts, pa.string()),
        "block": pa.array([name] * len(rows)),
        "links": _lists(held % span, ends, pa.int32()),
        "times": _lists(times, ends, pa.int32()),
        "pairs": _lists(pairs, once, pa.int64()),
        "holders": _lists(np.bincount(held % span, minlength=len(pairs))[: len(pairs)], once, pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)


def align_documents(docs: DataFrame, ranks_file: str, piece_model: str) -> DataFrame:
    """``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` of each document's space and text.

    A group is written as the ids of the first tokenizer, a bar and those of the
    second, as in ``12,5|7;3|3``. The first tokenizer is the byte-level one in
    ``ranks_file``, the second the one in ``piece_model``, which sets the space
    itself. Strings of control tokens are ordinary text. Null and empty texts, and those
    that the tokens do not spell exactly, have no tokens. Repeated rows each give a
    row; other columns are ignored. Both files must exist on every executor. The
    remaining columns are what :func:`count_links` needs; write the result to a
    table before passing it on, as alignment is the costly part.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recall, task, number = part_aligner(ranks_file, piece_model), TaskContext.get().partitionId(), 0
        for batch in batches:
            start, rows, chars = 0, [], 0
            for place, text in enumerate(batch["text"]):
                text = text.as_py()
                rows.append(align_text(text, recall))
                chars += len(text or "")
                if chars >= BLOCK_CHARS or place == batch.num_rows - 1:
                    yield _block(f"{task}-{number}", batch["doc_id"].slice(start, len(rows)), rows)
                    start, rows, chars, number = place + 1, [], 0, number + 1

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(align, f"doc_id long, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` (first id * 2^32 + second id), the number of ``documents`` that hold it linked, and whether that is the first id's ``best``."""
    held = aligned.select(F.inline(F.arrays_zip("pairs", "holders"))).withColumnRenamed("pairs", "pair")
    counted = held.groupBy("pair").agg(F.sum("holders").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counted.withColumn("best", F.col("documents") == most)


def count_links(aligned: DataFrame) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to aligned documents, read from a written table.

    A pair's count is the number of documents in the whole table that hold it
    linked. ``n_best`` is the number of a document's links whose count is the highest
    of their first id, ties included; ``count_sum`` adds up the counts of its links.
    Counts travel once per block of documents and pair, not once per link.
    """
    own = [name for name in aligned.columns if name not in {"block", "links", "times", "pairs", "holders"}]
    asked = aligned.select(F.col("block").alias("asked_by"), F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(pair_counts(aligned), "pair").select("asked_by", "place", "documents", "best")

    def add_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
        documents, best = np.zeros((2, counts.num_rows), np.int64)
        place = counts["place"].to_numpy()
        documents[place], best[place] = counts["documents"].to_numpy(), counts["best"].to_numpy()
        links, times = (docs[name].combine_chunks() for name in ("links", "times"))
        owner, link = np.repeat(np.arange(docs.num_rows), links.value_lengths().to_numpy()), links.flatten().to_numpy()
        sums = np.zeros((2, docs.num_rows), np.int64)
        for total, worth in zip(sums, (best, documents)):
            np.add.at(total, owner, worth[link] * times.flatten().to_numpy())
        return docs.select(own).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    kinds = ", ".join(f"`{name}` {aligned.schema[name].dataType.simpleString()}" for name in own)
    blocks = aligned.select(*own, "block", "links", "times").groupBy("block")
    return blocks.cogroup(answers.groupBy("asked_by")).applyInArrow(add_up, f"{kinds}, n_best long, count_sum long")
