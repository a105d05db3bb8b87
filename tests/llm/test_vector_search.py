"""Vector search against comparing all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from envpulse.llm import jobs, vector_search


def test_recall(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in jobs.table(spark, sf001, "embeddings").collect()]
    ids, vectors = np.array([r[0] for r in rows]), vector_search.unit(np.array([r[1] for r in rows], float))
    found = jobs.nearest_embeddings(spark, sf001).collect()
    hits = total = 0
    for query in np.flatnonzero(ids % 50 == 0):
        cosines = vectors @ vectors[query]
        cosines[query] = -2
        mine = {r.vec_id: r.score for r in found if r.query_id == ids[query]}
        assert len(mine) == 5 and all(abs(cosines[np.flatnonzero(ids == k)[0]] - s) < 1e-12 for k, s in mine.items())
        hits, total = hits + len(set(ids[np.argsort(-cosines)[:5]].tolist()) & set(mine)), total + 5
    assert hits / total >= 0.9


def test_awkward_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, []), (None, [1.0, 0.0]), (9, [0.0, 1.0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, score int")
    got = [tuple(r) for r in vector_search.nearest_vectors(frame, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 2, 1.0), (0, 4, 9, 0.0)]
    assert vector_search.nearest_vectors(frame.where("vec_id in (3, 4, 5)"), F.lit(True)).count() == 0


def test_repeated_query_rows_keep_their_neighbours(spark):
    rng = np.random.default_rng(4)
    rows = [(0, [1.0] * 32)] * 30 + [(k, (1 + rng.normal(size=32)).tolist()) for k in range(1, 200)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vector_search.nearest_vectors(frame, F.col("vec_id") == 0, lists=1, probes=1).orderBy("rank").collect()
    cosines = [vector_search.unit(np.array([v]))[0].sum() for _, v in rows[30:]]
    assert [r.vec_id for r in found] == (np.argsort(cosines)[::-1][:5] + 1).tolist()
