"""Nearest vectors by cosine, with an adaptive scan of dimensions.

Vectors are dealt to lists around sampled centres; a query looks at the lists
nearest to it.  There all vectors are rotated at random and stored in blocks of
columns.  After each block a test on the partial distances gives up candidates
that are very unlikely to be among the nearest; the rest are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bounded sample that the centres are fitted on.
SAMPLE_VECTORS = 10_000
#: Lists, how many of them a query looks at, and how many vectors of a list and queries meet in one task.
LISTS, PROBES, LIST_PART, QUERY_PART = 64, 40, 20_000, 20_000
#: Columns in a block, and the strictness of the test: larger keeps more candidates.
BLOCK, STRICTNESS = 16, 2.1


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means over the distinct vectors of ``sample``."""
    sample = np.unique(unit(sample), axis=0)
    centres = sample[np.random.default_rng(1).permutation(len(sample))[:lists]]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        filled = (sums * sums).sum(axis=1) > 1e-12
        centres[filled] = unit(sums[filled])
    return centres


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(2).normal(size=(size, size)))[0]


def adaptive_scan(blocks: list[np.ndarray], query: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the ``k`` nearest to ``query``; both are rotated unit vectors."""
    size, seen = len(query), 0
    alive, partial = np.arange(len(blocks[0])), np.zeros(len(blocks[0]))
    bound = np.inf
    for number, block in enumerate(blocks):
        off = (block if len(alive) == len(block) else block[alive]) - query[seen:seen + block.shape[1]]
        partial = partial + (off * off).sum(axis=1)
        seen += block.shape[1]
        if number == 0 and len(alive) > 4 * k:
            first = np.argpartition(partial, 4 * k)[:4 * k]
            whole = sum(((b[first] - query[n * BLOCK:n * BLOCK + b.shape[1]]) ** 2).sum(axis=1) for n, b in enumerate(blocks))
            bound = np.partition(whole, k - 1)[k - 1]
        limit = bound * (seen / size * (1 + STRICTNESS / np.sqrt(seen)) ** 2 if seen < size else 1) + 1e-9
        near = partial <= limit
        alive, partial = alive[near], partial[near]
    return alive


def search_list(queries: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest found for each query in one part of a list."""
    names = ["query_id", "query_key", "vec_id", "score"]
    if queries.empty or held.empty:
        return pd.DataFrame(columns=names)
    vectors, ids = np.stack(held["vec"]).astype(float), held["vec_id"].to_numpy()
    turn, lengths = rotation(vectors.shape[1]), np.sqrt((vectors * vectors).sum(axis=1))
    turned = unit(vectors) @ turn
    blocks = [np.ascontiguousarray(turned[:, at:at + BLOCK]) for at in range(0, turned.shape[1], BLOCK)]
    found = []
    for query_id, key, vec in zip(queries["vec_id"], queries["query_key"], queries["vec"]):
        vec = np.asarray(vec, float)
        length = np.sqrt((vec * vec).sum())
        near = adaptive_scan(blocks, vec / length @ turn, k + int((ids == query_id).sum()))  # the query's own rows may be the nearest
        near = near[ids[near] != query_id]
        score = (vectors[near] * vec).sum(axis=1) / (lengths[near] * length)
        best = np.lexsort((ids[near], -score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "query_key": key, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found)[names]


def nearest_vectors(vectors: DataFrame, is_query, *, vec_id: str = "vec_id", vector: str = "embedding", k: int = 5,
                    lists: int = LISTS, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest other vectors of each query row.

    Nearness is the cosine; ties go to the smaller id.  Null, empty and zero
    vectors, those with null or non-finite components, and rows without an id
    take no part; all vectors must have one length.  Rows with a query's id
    are never its own neighbours; repeated query rows give one result, and
    repeated other rows each count.  No valid vectors, no rows.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{vector}`").cast("array<double>").alias("vec"), is_query.alias("asks"))
    valid = valid.where(F.col("vec_id").isNotNull() & F.forall("vec", finite) & F.exists("vec", lambda x: x != 0))
    count = valid.count()
    result = "query_id bigint, query_key bigint, vec_id bigint, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= 1_000_000 * min(1.0, SAMPLE_VECTORS / count)
    centres = fit_centres(np.array([r["vec"] for r in valid.where(chosen).limit(2 * SAMPLE_VECTORS).collect()] or [valid.first()["vec"]]), lists)

    def near_lists(n: int):
        @F.pandas_udf("array<int>")
        def lists_of(vecs: pd.Series) -> pd.Series:
            rows = unit(np.stack(vecs))
            return pd.Series(list(np.argsort(-(rows @ centres.T), axis=1, kind="stable")[:, :n].astype(np.int32)))

        return lists_of

    dealt = valid.select("vec_id", "vec", near_lists(1)("vec")[0].alias("list"))
    sizes = {r["list"]: r["count"] for r in dealt.groupBy("list").count().collect()}  # a row for each list
    parts = F.create_map(*[F.lit(int(x)) for name, n in sizes.items() for x in (name, -(-n // LIST_PART))])
    blocks = -(-valid.where("asks").count() // QUERY_PART) or 1
    held = (dealt.withColumn("part", F.pmod(F.xxhash64("vec_id", "vec"), parts[F.col("list")]).cast("int"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    queries = (valid.where("asks").select("vec_id", "vec", F.xxhash64("vec").alias("query_key")).dropDuplicates(["vec_id", "query_key"])
               .withColumn("block", F.pmod(F.xxhash64("vec_id", "query_key"), F.lit(blocks)).cast("int"))
               .withColumn("list", F.explode(near_lists(probes)("vec"))).where(F.col("list").isin(*sizes))
               .withColumn("part", F.explode(F.sequence(F.lit(0), (parts[F.col("list")] - 1).cast("int")))))
    found = queries.groupBy("list", "part", "block").cogroup(held.groupBy("list", "part", "block")).applyInPandas(lambda q, h: search_list(q, h, k), result)
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
