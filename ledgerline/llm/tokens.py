"""Documents as token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# How the vocabulary's own tokenizer cuts a text before merging bytes.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
# Of several white-space characters, the last stays with the word behind. Where none follow each other,
# that rule has no effect, and leaving it out lets the cutting run several times faster.
SPACED, SINGLE = CUTS + r"|\s+(?!\S)|\s+", CUTS + r"|\s+"
PIECE = "doc_id long, piece int, start long, length long, ids binary"


@lru_cache(maxsize=2)
def token_bytes(ranks_file: str) -> dict[int, bytes]:
    """The bytes of each token in a file of base64 tokens and their ranks."""
    with open(ranks_file, "rb") as lines:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoder(ranks_file: str, control: str | None = None) -> Callable[[str], list[int]]:
    """Byte-level BPE from a file of base64 tokens and their ranks.

    ``control`` is a string that becomes one token, numbered after all others,
    wherever a text holds it. Without it, every text is ordinary text.
    """
    ranks = {token: rank for rank, token in token_bytes(ranks_file).items()}
    special = {control: max(ranks.values()) + 1} if control else {}
    spaced, single = (tiktoken.Encoding(name, pat_str=cuts, mergeable_ranks=ranks, special_tokens=special) for name, cuts in (("spaced", SPACED), ("single", SINGLE)))
    run = re.compile(r"\s\s")

    def encode(text: str) -> list[int]:
        encoding = spaced if run.search(text) else single
        return encoding.encode(text, allowed_special="all") if control and control in text else encoding.encode_ordinary(text)

    return encode


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2, control: str | None = None, order: str | None = None) -> DataFrame:
    """``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian 32-bit) of each piece.

    ``end_id`` closes every document; a null or empty text has nothing else.
    Only documents longer than ``capacity`` are cut, so that all pieces but the
    first are full. ``ranks_file`` must exist on every executor. ``control`` is
    a string of the vocabulary that is one token wherever a text holds it.
    ``order`` names a column of whole numbers that the pieces keep. Repeated rows
    each give their pieces; other columns are ignored.
    """
    kept = [order] if order else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file, control)
        for batch in batches:
            rows = []
            for doc_id, text, *rest in zip(batch["doc_id"].to_pylist(), batch["text"], *[batch[name].to_pylist() for name in kept]):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes(), *rest))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64() for _ in kept])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids", *kept])

    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "text", *[f"cast(`{name}` as long) as `{name}`" for name in kept])
    return rows.mapInArrow(cut, ", ".join([PIECE, *[f"`{name}` long" for name in kept]]))
