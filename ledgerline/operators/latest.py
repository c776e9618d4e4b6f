"""Keep one row per key: the first under a total ordering of versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column], together: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` value, the first row under ``ordering``.

    NULL key values group together. Rows are dealt out by ``together``, some of
    the keys (all by default), before anything is sorted. Otherwise Spark sorts every
    input split to thin out repeated versions; a split of a well compressed table
    unfolds to far more rows than fit in memory, so that the whole table would go
    to disk once more. When ``ordering`` covers every output column
    the surviving row is unique, so the result does not depend on how the
    input was split or ordered.
    """
    w = Window.partitionBy(*keys).orderBy(*ordering)
    dealt = df.repartition(*(together or keys))
    return dealt.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
