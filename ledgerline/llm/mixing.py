"""Mixing the sources of a corpus so that every stretch of it keeps the target weights.

Each source is cut into blocks of equal text volume. A source of weight w may
place its block i no earlier than slot floor(i / w) and must place it before
slot ceil((i + 1) / w). Serving the earliest deadline among the released blocks
keeps every source within one block of its share at every slot. Weights are
rounded to whole shares of a period, so one period's schedule serves the whole
corpus. Sources too small for a share of their own take slots together, and each
moves through these at the pace of its own weight.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import literal_table, running_total
from ledgerline.session import materialize

PERIOD = 1024
POOL = "rest"


def whole_shares(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Weights rounded to shares of a period by largest remainder. Who would get none takes one from the largest share."""
    if not weights or len(weights) > period or min(weights.values()) < 0:
        raise ValueError("give at least one weight, none negative, and no more weights than slots in a period")
    total = sum(weights.values())
    exact = {name: period * weight / total if total else period / len(weights) for name, weight in weights.items()}
    shares = {name: int(share) for name, share in exact.items()}
    by_remainder = sorted(exact, key=lambda name: (shares[name] - exact[name], name))
    for name in by_remainder[: period - sum(shares.values())]:
        shares[name] += 1
    for name in [name for name, share in shares.items() if not share]:
        shares[max(shares, key=shares.get)] -= 1
        shares[name] = 1
    return shares


def schedule(shares: dict[str, int]) -> list[tuple[str, int]]:
    """For each slot of one period, the stream served there and which of its blocks."""
    period = sum(shares.values())
    blocks = sorted(
        (block * period // share, -(-(block + 1) * period // share), stream, block)
        for stream, share in shares.items()
        for block in range(share)
    )
    served, released, upcoming = [], [], 0
    for slot in range(period):
        while upcoming < period and blocks[upcoming][0] <= slot:
            heapq.heappush(released, blocks[upcoming][1:])
            upcoming += 1
        _, stream, block = heapq.heappop(released)
        served.append((stream, block))
    return served


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    flatness: float = 0.7,
    block_chars: int = 65536,
    period: int = PERIOD,
    size: str | None = None,
) -> DataFrame:
    """Each document's place in the mix: ``document`` (the row of ``docs``), ``stream``, ``block``, ``slot``, ``place``.

    Reading documents by (``slot``, ``place``) gives the mix. ``weights`` maps
    sources to target weights; without it, a source weighs its volume to the
    power ``flatness``, which lifts small sources. Sources without a weight weigh
    one slot of a period together. Sources too small for a slot of their own share
    slots; their ``block`` counts these. Every document is placed: once a source
    runs out its later slots stay empty and the others go on in order. A null source
    is a source; a null text has no volume; repeated rows are placed one by one.
    ``docs`` is read four times, so it should be a table. ``size`` names a column
    that holds each document's volume, for callers that need no text back.
    """
    if weights and min(weights.values()) < 0:
        raise ValueError("weights must not be negative")
    # A prefix keeps a null source apart from one of any name.
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    volume = F.coalesce(F.col(size) if size else F.length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*docs.columns).alias("document"), name.alias("stream"), volume.alias("size"), F.col("doc_id").alias("id"))

    volumes = rows.groupBy("stream").agg(F.sum("size").cast("double").alias("volume"))
    if weights is None:
        weighed = materialize(volumes.select("stream", F.pow("volume", F.lit(flatness)).alias("weight")))
        total = weighed.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
        # At most ``period`` sources can reach this share.
        own = {r.stream: r.weight for r in weighed.where((F.col("weight") > 0) & (F.col("weight") * period >= total)).collect()}
    else:
        total = sum(weights.values())
        given = [{"stream": f"={source}", "weight": float(weight)} for source, weight in weights.items() if weight > 0]
        known = materialize(volumes.join(literal_table(docs.sparkSession, given, "stream:string,weight:double"), "stream", "left"))
        unknown = known.where("weight is null").agg(F.sum("volume")).first()[0] or 1.0
        weighed = known.select("stream", F.coalesce("weight", F.col("volume") * ((total or 1.0) / period / unknown)).alias("weight"))
        own = {row["stream"]: row["weight"] for row in given if row["weight"] * period >= total}
    small = weighed.where(~F.col("stream").isin(list(own)))
    pooled, sources = small.agg(F.coalesce(F.sum("weight"), F.lit(0.0)), F.count("*")).first()
    streams = own | ({POOL: pooled} if sources or not own else {})
    shares = whole_shares(streams, max(period, len(streams)))
    slots = [
        {"served": stream, "turn": turn, "first": slot}
        for slot, (stream, turn) in enumerate(schedule(shares))
    ]
    timetable = literal_table(docs.sparkSession, slots, "served:string,turn:long,first:long")

    # The volume of a small source that goes by with each block of the pool.
    volume_a_block = F.when(F.col("weight") > 0, F.col("weight") * (block_chars / (pooled or 1.0))).otherwise(block_chars)
    paced = running_total(rows, "stream", "size", ["id", "size"], "place", small.select("stream", volume_a_block.alias("pace")))
    # A document may be far larger than its source's part of a block. Counting it from a random point inside it
    # keeps the first documents of all small sources from meeting in the first block.
    inside = F.pmod(F.xxhash64("stream", "id", "size"), F.lit(1 << 20)) / (1 << 20) * F.col("size")
    block = F.when(F.col("pace").isNull(), F.floor(F.col("place") / block_chars)).otherwise(F.floor((F.col("place") + inside) / F.col("pace")))
    served = F.when(F.col("pace").isNull(), F.col("stream")).otherwise(POOL)
    share_of = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    turns = paced.withColumn("block", block).withColumn("served", served).withColumn("per_period", F.element_at(share_of, F.col("served")).cast("long"))
    turns = turns.withColumn("turn", F.col("block") % F.col("per_period"))
    slot = F.floor(F.col("block") / F.col("per_period")) * sum(shares.values()) + F.col("first")
    return turns.join(F.broadcast(timetable), ["served", "turn"]).select("document", "stream", "block", slot.alias("slot"), "place")
