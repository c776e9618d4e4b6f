"""Near-duplicate documents by SimHash, linked through the anchor points of a covering code.

A fingerprint has 64 bits, cut into three bands. Fingerprints that differ in at
most d bits differ in at most d / 3 of some band. Within a band, the words of a
code that covers all bit patterns with radius two serve as anchors: every
fingerprint is at home at its nearest anchor and also visits all anchors within
the radius plus the band's share of the distance. Two near fingerprints
therefore meet at the home of either, and only fingerprints at one anchor are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import text_key
from ledgerline.llm.components import connected_components
from ledgerline.session import materialize

BANDS = ((0, 22), (22, 21), (43, 21))  # lowest bit and width
RADIUS = 2
# Fingerprints compared in one group; busier anchors are split into several groups.
GROUP = 20_000


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of a text's word shingles, repeats included. No words: zero. Fewer than a shingle: all of them."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingle = min(words, len(tokens))
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(tokens) - shingle + 1].tolist()
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :].tolist())], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        block = hashes[part : part + 65536]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fingerprint`` (a signed long with the fingerprint's bits) of each document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), words) for text in batch["text"]]
            signed = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], signed], ["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text")
    return rows.mapInArrow(hashed, "doc_id long, text_key long, fingerprint long")


def _syndromes(patterns: np.ndarray) -> np.ndarray:
    """Zero for code words. The code joins the Hamming codes of lengths 15 and 7; four bits tell the first's, three the second's."""
    found = np.zeros(len(patterns), np.int64)
    for bit in range(22):
        mark = bit + 1 if bit < 15 else (bit - 14) << 4
        found ^= ((patterns >> bit) & 1) * mark
    return found


def _detours(reach: int) -> tuple[list[np.ndarray], np.ndarray]:
    """By syndrome: the bit changes of at most ``reach`` bits that lead to code words, and the one to the nearest."""
    changes = np.array([sum(1 << bit for bit in bits) for n in range(reach + 1) for bits in combinations(range(22), n)])
    syndromes = _syndromes(changes)
    by_syndrome = [changes[syndromes == s] for s in range(128)]
    return by_syndrome, np.array([found[0] for found in by_syndrome])  # fewest bits come first


def at_anchors(points: DataFrame, bits: int) -> DataFrame:
    """One row for each point (``id``, ``fingerprint``) and anchor it is at: ``anchor``, ``id``, ``fingerprint``, ``home``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detours, nearest = _detours(RADIUS + bits // len(BANDS))
        for batch in batches:
            ids, prints = batch["id"].to_numpy(), batch["fingerprint"].to_numpy()
            for band, (low, width) in enumerate(BANDS):
                pattern = (prints.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)
                syndromes = _syndromes(pattern)
                for syndrome in np.unique(syndromes):
                    rows = np.flatnonzero(syndromes == syndrome)
                    changes = detours[syndrome]
                    anchors = pattern[rows][:, None] ^ changes[None, :] | band << 22
                    home = np.broadcast_to(changes == nearest[syndrome], anchors.shape)
                    columns = [anchors.ravel().astype(np.int32), np.repeat(ids[rows], len(changes)), np.repeat(prints[rows], len(changes)), home.ravel()]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "id", "fingerprint", "home"])

    return points.select("id", "fingerprint").mapInArrow(spread, "anchor int, id long, fingerprint long, home boolean")


def links_at_anchor(ids: np.ndarray, prints: np.ndarray, home: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every point at home here with all points within ``bits``, directly or through others.

    Each point is reached at most once, so a group of near copies gives no more
    links than it has members.
    """
    near_any = np.zeros(len(ids), bool)
    at_home = np.flatnonzero(home)
    step = max(1, 4_000_000 // max(len(ids), 1))
    for part in range(0, len(at_home), step):
        rows = at_home[part : part + step]
        near_any[rows] = (np.bitwise_count(prints[rows, None] ^ prints[None, :]) <= bits).sum(axis=1) > 1
    unseen, sources, targets = np.ones(len(ids), bool), [], []
    for seed in np.flatnonzero(near_any):
        if not unseen[seed]:
            continue
        unseen[seed] = False
        frontier = np.array([seed])
        while len(frontier):
            here, frontier = frontier[:64], frontier[64:]
            open_points = np.flatnonzero(unseen)
            near = np.bitwise_count(prints[here, None] ^ prints[None, open_points]) <= bits
            reached = near.any(axis=0)
            sources.append(ids[here[near.argmax(axis=0)[reached]]])
            targets.append(ids[open_points[reached]])
            unseen[open_points[reached]] = False
            frontier = np.concatenate([frontier, open_points[reached]])
    if not sources:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(sources), np.concatenate(targets)


def near_links(points: DataFrame, bits: int = 4, group: int = GROUP) -> DataFrame:
    """Links ``a``, ``b`` between points (``id``, ``fingerprint``, all different) that connect all within ``bits``."""
    placed = at_anchors(points, bits)
    busy = placed.groupBy("anchor").count().where(F.col("count") > group).select("anchor", F.ceil(F.col("count") / group).cast("int").alias("parts"))
    # At a busy anchor, every part of the points at home meets every part of the visitors.
    parted = placed.join(busy, "anchor", "left").withColumn("part", F.pmod(F.hash("fingerprint"), F.coalesce("parts", F.lit(1))))
    every = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    as_home = parted.where("home").withColumns({"home_part": F.col("part"), "guest_part": F.explode(every)})
    as_guest = parted.withColumns({"guest_part": F.col("part"), "home_part": F.explode(every), "home": F.lit(False)})
    cell = ["anchor", "home_part", "guest_part"]
    met = as_home.unionByName(as_guest).select(F.xxhash64(*cell).alias("cell"), "id", "fingerprint", "home")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of_cells(table: pa.Table) -> pa.RecordBatch:
            cells = table["cell"].to_numpy()
            bounds = np.flatnonzero(np.diff(cells)) + 1
            ids, prints, home = (table[c].to_numpy() for c in ("id", "fingerprint", "home"))
            found = []
            for a, b in zip([0, *bounds], [*bounds, len(cells)]):
                if b - a > 1 and home[a:b].any():
                    found.append(_links_of_cell(ids[a:b], prints[a:b].view(np.uint64), home[a:b], bits))
            ends = [np.concatenate(x) if found else np.empty(0, np.int64) for x in (zip(*found) if found else ((), ()))]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch["cell"][-1].as_py()
            begun = int(np.searchsorted(batch["cell"].to_numpy(), last))
            if begun or (waiting and waiting[-1]["cell"][-1].as_py() != last):
                yield of_cells(pa.Table.from_batches([*waiting, batch.slice(0, begun)]))
                waiting = []
            waiting.append(batch.slice(begun))
        if waiting:
            yield of_cells(pa.Table.from_batches(waiting))

    return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(linked, "a long, b long")


def _links_of_cell(ids: np.ndarray, prints: np.ndarray, home: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A point may come both as one at home and as a guest; it counts once, as one at home."""
    order = np.lexsort((~home, ids))
    first = order[np.r_[True, np.diff(ids[order]) != 0]]
    return links_at_anchor(ids[first], prints[first], home[first], bits)


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint``, ``group`` and ``component_id``: the smallest doc_id reachable through links.

    Fingerprints that differ in at most ``bits`` bits are linked. Texts without
    words have fingerprint zero and are linked like any others. ``group`` is the
    smallest linked fingerprint, so it is known even if no row of a group has a
    doc_id; ``component_id`` is null then. Repeated rows each give a row. Other
    columns of ``docs`` are ignored.
    """
    hashed = materialize(fingerprints(docs, words))
    points = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(near_links(points.select(F.col("fingerprint").alias("id"), "fingerprint"), bits))
    grouped = points.join(components, F.col("fingerprint") == F.col("id"), "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    named = grouped.select("fingerprint", "group").join(grouped.groupBy("group").agg(F.min("first_id").alias("component_id")), "group")
    return hashed.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "group", "component_id")


def without_copies(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group of near copies: the one with the smallest doc_id.

    If that doc_id repeats within the group, or no row there has one, any one of
    those rows stays. ``docs`` is read twice.
    """
    groups = materialize(near_duplicates(docs, words, bits))
    first = groups.where("doc_id <=> component_id")
    repeated = materialize(first.groupBy("group").agg(F.min(F.struct("text_key", "doc_id")).alias("kept"), F.count("*").alias("times")).where("times > 1"))
    gone = groups.where("not (doc_id <=> component_id)").select("doc_id", "text_key")

    def same_row(keys: DataFrame) -> Column:
        return docs["doc_id"].cast("long").eqNullSafe(keys["doc_id"]) & (text_key(docs["text"]) == keys["text_key"])

    if repeated.isEmpty():
        return docs.join(gone, same_row(gone), "left_anti")
    # Repeated rows are taken out with the copies, and one of each comes back.
    gone = gone.unionByName(first.join(repeated, "group", "left_semi").select("doc_id", "text_key"))
    chosen = repeated.select("kept.*")
    one_each = docs.join(chosen, same_row(chosen), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(gone, same_row(gone), "left_anti").unionByName(one_each)
