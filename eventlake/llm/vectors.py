"""Exact nearest vectors by inner product, with MaxScore pruning.

A vector is treated like a document: each dimension and sign is a term, and a component is the term's weight. A term adds
to a score only where query and candidate have the same sign, and at most the query's weight times the term's largest
weight in the shard. Once a query has as many candidates as wanted, terms whose bounds together stay below its lowest
score are non-essential: candidates found in no essential term's posting list cannot enter the result. The others
are probed term by term and given up as soon as even the bounds of what is left cannot lift them into the result.

Candidates are dealt into shards and queries into blocks. Each pair of shard and block is one group, so no task ever holds
all queries or all candidates, and the shards' best candidates are merged by rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Rows of whole numbers, padded with zeros to the longest."""
    rows = column.to_pylist()
    width = max([width, *map(len, rows)])
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def max_score(query: np.ndarray, shard: np.ndarray, ids: np.ndarray, most: np.ndarray, least: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``shard`` and scores of the ``k`` vectors with the highest product with ``query``, ties to smaller ids.

    ``ids`` ascend. ``most`` and ``least`` are the largest and smallest component of each dimension, at least and at most 0.
    """
    bound = np.where(query > 0, query * most, query * least)
    order = np.argsort(-bound, kind="stable")
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # what the terms from each place on can add at most
    allowed = ids != own
    seeds = np.flatnonzero(allowed[: 4 * k + 1])
    lowest = np.sort(shard[seeds] @ query)[::-1][k - 1] if len(seeds) >= k else None
    if lowest is None:
        found = np.flatnonzero(allowed)
        scores = shard[found] @ query
    else:
        essential = order[rest[:-1] >= lowest]  # without these terms, no candidate reaches the lowest score
        posted = allowed if lowest <= 0 else allowed & ((shard[:, essential] * np.sign(query[essential]) > 0).any(1))
        found, scores = np.flatnonzero(posted), np.zeros(int(posted.sum()), np.int64)
        for start in range(0, len(order), 16):
            terms = order[start : start + 16]
            scores = scores + shard[np.ix_(found, terms)] @ query[terms]
            competitive = scores + rest[min(start + 16, len(order))] >= lowest
            found, scores = found[competitive], scores[competitive]
    best = np.lexsort((found, -scores))[:k]
    return found[best], scores[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and values (array of whole numbers, null if unusable). Rows where ``is_query`` holds are queries; every
    other row is a candidate for them. Ties go to the smaller vec_id. Rows without values or vec_id take no part, and missing components
    count as 0. Scores must fit 64 bits. Repeated rows with one vec_id count as one query and one candidate.
    """
    rows = vectors.where("values is not null and vec_id is not null").select("vec_id", "values", is_query.alias("is_query")).dropDuplicates(["vec_id"])
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-n // shard_vectors) or 1, -(-n_queries // block_queries) or 1
    dealt = lambda seed, parts: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = rows.select("vec_id", "values", dealt("shard", shards).alias("shard"), every(blocks).alias("block"))
    queries = rows.where("is_query").select("vec_id", "values", every(shards).alias("shard"), dealt("block", blocks).alias("block"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by("vec_id")
        shard = matrix(held["values"])
        questions = matrix(asked["values"], shard.shape[1])
        shard = np.pad(shard, ((0, 0), (0, questions.shape[1] - shard.shape[1])))
        ids = held["vec_id"].to_numpy()
        found: list[tuple[int, int, int]] = []
        if len(ids):
            most, least = np.maximum(shard.max(0), 0), np.minimum(shard.min(0), 0)
            for own, question in zip(asked["vec_id"].to_pylist(), questions):
                places, scores = max_score(question, shard, ids, most, least, k, own)
                found += zip([own] * len(places), ids[places].tolist(), scores.tolist())
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns)})

    best = queries.groupBy("shard", "block").cogroup(candidates.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vectors`` (vec_id, embedding) with each component times ``scale``, rounded down; null if any is null or not finite."""
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), values).alias("values"))
