"""Exact search, near duplicates and components against brute force."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import functions as F
from ledgerline.llm import quality_classifier, simhash, vector_search
from ledgerline.llm.components import connected_components


def _best(vectors: dict[int, list[int]], query: int, k: int) -> list[tuple[int, int]]:
    scored = [(-sum(a * b for a, b in zip(vector, vectors[query])), other) for other, vector in vectors.items() if other != query and len(vector) == len(vectors[query])]
    return [(other, -score) for score, other in sorted(scored)[:k]]


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = {n: random.integers(-40, 40, 40).tolist() for n in range(600)}
    vectors |= {1000 + n: vectors[5] for n in range(150)}  # many equal scores
    vectors |= {2000 + n: [n, 1] for n in range(4)}  # another length, fewer than k
    rows = [*vectors.items(), (3000, None), (3001, [1, None]), (None, vectors[1])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<long>, score string")
    found = vector_search.top_k(table, table.where("vec_id % 20 = 0 or vec_id is null"), k=7, query_block=16, vector_block=200)
    by_query: dict[int, list] = {}
    for row in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(by_query[row.query_id])
    assert by_query == {query: _best(vectors, query, 7) for query in vectors if query % 20 == 0}


def _components(ids: list[int], linked) -> dict[int, int]:
    names = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and names[a] != names[b]:
                    names[a] = names[b] = min(names[a], names[b])
                    changed = True
    return names


def test_links_lose_no_near_pair(spark):
    random = np.random.default_rng(5)
    points = [int(x) for x in random.integers(0, 1 << 63, 40)]
    for start in points[:12]:  # chains of small steps away from a point
        here = start
        for _ in range(8):
            for bit in random.choice(64, int(random.integers(3, 6)), replace=False):
                here ^= 1 << int(bit)
            points.append(here)
    points = sorted(set(points))
    signed = [(n, int(np.uint64(p).view(np.int64))) for n, p in enumerate(points)]
    table = spark.createDataFrame(signed, "id long, fingerprint long")
    expected = _components(list(range(len(points))), lambda a, b: (points[a] ^ points[b]).bit_count() <= 4)
    for group in (20_000, 3):  # with every anchor whole, and with busy anchors split
        names = {r.id: r.component for r in connected_components(simhash.near_links(table, 4, group)).collect()}
        assert {n: names.get(n, n) for n in expected} == expected


def test_long_chains_have_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(chain).collect()} == {0}


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, None, "a"), (3, "", "b"), (7, "the same text in full here", "c"), (6, "The SAME text in full here", "d"), (6, "The SAME text in full here", "d"), (None, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(-1, 3), (3, 3), (5, 3), (6, 6), (6, 6), (7, 6)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up texts; the number tells the rows apart.
    copy, other = "one and the same text stands here", "something else entirely that has no copy"
    texts = [(3, copy, 0), (4, copy, 1), (4, other, 2), (3, copy, 3), (None, copy, 4), (None, "only here without an id", 5), (None, "only here without an id", 6), (8, None, 7), (9, "", 8)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, text_key long")
    stay = simhash.without_copies(docs)
    assert stay.columns == docs.columns
    kept = sorted(r.text_key for r in stay.collect())
    assert len(kept) == 4 and kept[-2:] in ([5, 7], [6, 7]) and 2 in kept and kept[0] in (0, 2)
    once = docs.where("text_key in (1, 2, 7, 8)")
    assert sorted(r.text_key for r in simhash.without_copies(once).collect()) == [1, 2, 7]
    assert simhash.without_copies(docs.limit(0)).count() == 0


def test_quality_of_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_classifier.train(*quality_classifier.labelled_sample(docs, labels.where(~held_out)))
    score = quality_classifier.quality_of(spark, docs["text"], model).alias("score")
    scored = docs.select("doc_id", score).join(labels, "doc_id").where(held_out).select("score", "quality").collect()
    assert sum((row.score >= 0.3) == (row.quality == 1) for row in scored) >= 0.93 * len(scored)
    assert all(row.score >= 0.3 for row in scored if row.quality == 1)
    empty = quality_classifier.train([], [])
    assert 0 <= model.score(None) == model.score("") <= 1 and empty.score("word") <= 1
