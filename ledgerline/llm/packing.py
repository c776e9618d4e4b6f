"""Packing pieces of text into as few fixed-size sequences as possible.

Only the histogram of lengths matters. All patterns of up to three lengths that
fill a sequence exactly are enumerated; non-negative least squares finds how
often to repeat each so that together they use up the histogram. The repeats are
rounded down, and what is then left is packed by best fit. The plan is as large as
the number of different lengths allows, not as the corpus, and is applied to the
pieces as a join.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from math import gcd

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import literal_table, running_total
from ledgerline.session import materialize


def full_patterns(capacity: int) -> np.ndarray:
    """Each way to fill a sequence with one, two or three lengths, longest first; zero fills up short rows."""
    found = [np.array([[capacity, 0, 0]])]
    for longest in range(1, capacity):
        rest = capacity - longest
        second = np.arange(-(-rest // 2), min(longest, rest) + 1)
        found.append(np.stack([np.full(len(second), longest), second, rest - second], axis=1))
    return np.concatenate(found)


def least_squares(patterns: np.ndarray, histogram: np.ndarray, least_gain: float = 1e-4, most_steps: int = 3000) -> np.ndarray:
    """How often to repeat each pattern, none less than 0 times, so that their lengths come closest to the histogram.

    Projected gradient steps with momentum, until 50 of them bring the distance
    down by less than ``least_gain`` of the histogram's own norm.
    """
    columns = [np.ascontiguousarray(column) for column in patterns.T]
    target = histogram.astype(float)

    def lengths(repeats: np.ndarray) -> np.ndarray:
        used = sum(np.bincount(column, repeats, len(target)) for column in columns)
        used[0] = 0  # fills up short patterns
        return used

    def slope(left: np.ndarray) -> np.ndarray:
        return sum(left[column] for column in columns)

    steepest = np.ones(len(patterns))
    for _ in range(20):
        steepest = slope(lengths(steepest / np.linalg.norm(steepest)))
    stride = 0.95 / np.linalg.norm(steepest)

    repeats = ahead = np.zeros(len(patterns))
    momentum, distance = 1.0, np.inf
    for step in range(1, most_steps + 1):
        following = np.maximum(ahead + stride * slope(target - lengths(ahead)), 0)
        if (following - repeats) @ (ahead - following) > 0:  # The momentum leads away.
            momentum = 1.0
        grown = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = following + (momentum - 1) / grown * (following - repeats)
        repeats, momentum = following, grown
        if step % 50 == 0:
            before, distance = distance, np.linalg.norm(target - lengths(repeats))
            if before - distance < least_gain * np.linalg.norm(target):
                break
    return repeats


def fit_patterns(histogram: np.ndarray, each: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to repeat them.

    The best fit spreads over nearly all patterns. It is made again with only the
    ``each`` most used ones of every length, so that few but high counts come out.
    """
    patterns = full_patterns(len(histogram) - 1)
    there = histogram > 0
    there[0] = True
    patterns = patterns[there[patterns].all(axis=1)]
    if not len(patterns):
        return patterns, np.zeros(0)
    repeats = least_squares(patterns, histogram)
    used = np.zeros(len(patterns), bool)
    for column in patterns.T:
        order = np.lexsort((-repeats, column))
        place = np.arange(len(order)) - np.searchsorted(column[order], column[order])
        used[order[place < each]] = True
    return patterns[used], least_squares(patterns[used], histogram)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their number of sequences, which together use up the histogram."""
    left = np.zeros(capacity + 1, np.int64)
    for length, number in histogram.items():
        left[length] = number
    plan: list[tuple[tuple[int, ...], int]] = []
    patterns, repeats = fit_patterns(left)
    for best in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0)]:
        pattern = tuple(int(length) for length in patterns[best] if length)
        number = min(int(repeats[best]), *(int(left[length]) // pattern.count(length) for length in pattern))
        if number > 0:
            for length in pattern:
                left[length] -= number
            plan.append((pattern, number))
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each into the fullest sequences that have room; equal sequences are handled together."""
    by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in range(capacity, 0, -1):
        number = int(left[length])
        while number:
            room = next((r for r in range(length, capacity + 1) if by_room[r]), None)
            # As many go into one sequence as fit, so a large number of short pieces takes few steps.
            begun, open_now = by_room[room].popitem() if room else ((), number)
            room = room or capacity
            each = min(room // length, number)
            filled = min(open_now, number // each)
            if begun and open_now > filled:
                by_room[room][begun] = open_now - filled
            pattern = begun + (length,) * each
            by_room[room - each * length][pattern] = by_room[room - each * length].get(pattern, 0) + filled
            number -= filled * each
    return [(pattern, number) for same in by_room.values() for pattern, number in same.items()]


PLACES = "length:long,`from`:long,`to`:long,first:long,offset:long"


def _places(histogram: dict[int, int], capacity: int) -> tuple[list[dict], int]:
    """Which ranks of each length go where, and the number of sequences."""
    places, sequences, used = [], 0, defaultdict(int)
    for pattern, number in plan_sequences(histogram, capacity):
        offset = 0
        for length in pattern:
            places.append({"length": length, "from": used[length], "to": used[length] + number, "first": sequences, "offset": offset})
            used[length] += number
            offset += length
        sequences += number
    return places, sequences


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces in a sequence follow each other without gaps from offset 0. Other
    columns are kept. ``pieces`` is read four times, so it should be a written
    table. Repeated rows are packed one by one.
    """
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    table = literal_table(pieces.sparkSession, _places(histogram, capacity)[0], PLACES)

    rows = pieces.select(F.struct(*pieces.columns).alias("piece"), "length", F.lit(1).alias("one"), F.xxhash64(*pieces.columns).alias("hash"))
    ranked = running_total(rows, "length", "one", ["hash"], "rank")
    fits = (F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("to"))
    placed = ranked.join(F.broadcast(table), (ranked["length"] == table["length"]) & fits)
    return placed.select("piece.*", (F.col("first") + F.col("rank") - F.col("from")).alias("sequence_id"), "offset")


def pack_in_order(pieces: DataFrame, order: str, capacity: int = 1024, shortest: int = 1024, stretches: int = 16) -> DataFrame:
    """Like ``pack``, with sequences numbered along the whole numbers from 0 in column ``order``, which is dropped.

    The numbers are cut into at most ``stretches`` stretches of equal width, none
    under ``shortest``. Each is packed on its own, and its sequences follow those of
    the stretch before. Inside a stretch the sequences of every pattern are spread
    evenly, so that any run of them is a fair sample of the stretch.
    """
    last = pieces.agg(F.coalesce(F.max(order), F.lit(0))).first()[0]
    stretch = F.floor(F.col(order) / max(shortest, last // stretches + 1))
    histograms: dict[int, dict[int, int]] = defaultdict(dict)
    for row in pieces.groupBy(stretch.alias("stretch"), "length").count().collect():  # at most ``stretches`` times ``capacity`` rows
        histograms[row["stretch"]][row["length"]] = row["count"]
    tables, begun = [literal_table(pieces.sparkSession, [], f"lane:long,{PLACES},begun:long,number:long,step:long")], 0
    for at, histogram in sorted(histograms.items()):
        places, number = _places(histogram, capacity)
        # Steps of about the golden section of the stretch reach every place in it once, neighbours far apart.
        step = next(n for n in range(max(int(0.618 * number), 1), 2 * number + 1) if gcd(n, number) == 1)
        fixed = {"begun": begun, "number": number, "step": step}
        rows = literal_table(pieces.sparkSession, places, PLACES).select((F.lit(at) * (capacity + 1) + F.col("length")).alias("lane"), "*")
        tables.append(rows.select("*", *[F.lit(value).cast("long").alias(name) for name, value in fixed.items()]))
        begun += number
    table = materialize(reduce(DataFrame.unionByName, tables)).drop("length")

    columns = [name for name in pieces.columns if name != order]
    lane = (stretch * (capacity + 1) + F.col("length")).alias("lane")
    rows = pieces.select(F.struct(*columns).alias("piece"), lane, F.lit(1).alias("one"), F.xxhash64(*columns).alias("hash"))
    ranked = running_total(rows, "lane", "one", ["hash"], "rank")
    fits = (F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("to"))
    placed = ranked.join(F.broadcast(table), (ranked["lane"] == table["lane"]) & fits)
    turn = (F.col("first") + F.col("rank") - F.col("from")) * F.col("step") % F.col("number")
    return placed.select("piece.*", (F.col("begun") + turn).alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids``, the token ids of a whole sequence, from packed pieces with their ``ids``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.array_join(F.transform(pieces, lambda p: F.hex(p["ids"])), "").alias("ids")).select("sequence_id", F.unhex("ids").alias("ids"))
