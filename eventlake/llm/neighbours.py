"""Approximate nearest vectors by inner product: neighbour graphs built by NN-descent, searched greedily.

Equal vectors become one node. Nodes are dealt by hash into segments of bounded size, and each segment has a graph of its
own, as the segments of a search index do, so no task ever holds more than one segment.

A graph starts with random links. In each round, Spark joins every node's links with the links of the nodes they lead to;
those neighbours of neighbours are scored, and a node keeps its links to the nearest. Links are followed both ways. A few
rounds make most links short. A query starts at nodes spread over a segment and keeps moving to the neighbours of the best
nodes found, until none of them brings a better one. The segments' results are merged.

Largest inner product is not a distance, so links are chosen in a space with one more dimension, where all vectors of a
segment are equally long and the nearest has the largest product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import stored

SEGMENT_NODES = 8192
BLOCK_QUERIES = 8192
LINKS = 20
#: Links that a node has when they are followed both ways, and how many of them a round follows twice.
BOTH_WAYS = 32
FOLLOWED = 8
ROUNDS = 5
#: Best nodes that a search keeps; a larger number finds more and takes longer.
WIDTH = 128
ENTRIES = 64
SCORED_AT_ONCE = 1 << 16


def _matrix(column: pa.ChunkedArray, kind: type, width: int = 0, fill: float = 0) -> np.ndarray:
    """Rows of a list column as a matrix; short rows are filled up."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.full((len(lists), max([width, *sizes.tolist()])), fill, kind)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def equally_long(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with one more component, which makes all as long as the longest."""
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
    return np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)]).astype(np.float32)


def closest(vectors: np.ndarray, node: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """For each ``node``, the ``k`` different nodes of its row of ``candidates`` with the largest product, filled up with -1."""
    candidates = np.sort(candidates, axis=1)
    unusable = (candidates < 0) | (candidates == node[:, None])
    unusable[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    scores = np.einsum("ijk,ik->ij", vectors[candidates], vectors[node])
    scores[unusable] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.where(np.isneginf(np.take_along_axis(scores, best, 1)), -1, np.take_along_axis(candidates, best, 1))


def greedy_search(query: np.ndarray, vectors: np.ndarray, links: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Up to ``width`` nodes with a large product with ``query``, best first. ``links``: a row for each node, filled up with -1."""
    n = len(vectors)
    found = np.unique(np.linspace(0, n - 1, min(n, ENTRIES)).astype(np.int64))
    seen, left = np.zeros(n, bool), np.zeros(n, bool)  # left: its links are followed already
    seen[found] = True
    scores = vectors[found] @ query
    while True:
        best = np.argsort(-scores, kind="stable")[:width]
        found, scores = found[best], scores[best]
        following = found[~left[found]][:16]
        if not len(following):
            return found
        left[following] = True
        reached = links[following].ravel()
        reached = reached[reached >= 0]
        reached = np.unique(reached[~seen[reached]])
        seen[reached] = True
        found, scores = np.concatenate([found, reached]), np.concatenate([scores, vectors[reached] @ query])


def distinct_vectors(rows: DataFrame, k: int, segment_nodes: int) -> DataFrame:
    """Columns segment, node (numbered from 0 in each segment), vector and ids: its k + 1 smallest vec_ids, as more never count."""
    nth = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.select("vector", "vec_id").withColumn("nth", nth).where(F.col("nth") <= k + 1)
    nodes = stored(few.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "distinct-vectors")
    segments = -(-nodes.count() // segment_nodes) or 1
    dealt = nodes.withColumn("segment", F.pmod(F.xxhash64(F.lit("segment"), "vector"), F.lit(segments)).cast("int"))
    number = F.row_number().over(Window.partitionBy("segment").orderBy(F.xxhash64("vector"), "vector")) - 1
    return stored(dealt.select("segment", number.cast("short").alias("node"), "vector", "ids"), "segment-nodes")


def _both_ways(links: DataFrame, seed: int, most: int) -> DataFrame:
    """Columns segment, node and near: up to ``most`` nodes that it links to or that link to it, drawn at random."""
    pairs = links.select("segment", "node", F.explode("links").alias("other"))
    pairs = pairs.union(pairs.select("segment", "other", "node"))
    drawn = F.struct(F.hash(F.lit(seed), "node", "other").alias("draw"), "other")
    near = F.slice(F.array_sort(F.collect_set(drawn)), 1, most)  # a node has no more links than its segment has nodes
    return pairs.groupBy("segment", "node").agg(F.transform(near, lambda x: x["other"]).alias("near"))


def neighbour_graph(nodes: DataFrame, links: int = LINKS, rounds: int = ROUNDS, both_ways: int = BOTH_WAYS, followed: int = FOLLOWED) -> DataFrame:
    """NN-descent over ``nodes`` (segment, node, vector): columns segment, node and near, the nodes it is linked with."""
    def nearest(asked: pa.Table, held: pa.Table) -> pa.Table:
        vectors = equally_long(_matrix(held.sort_by("node")["vector"], np.float32))
        asked = asked.sort_by("node")
        node = asked["node"].to_numpy().astype(np.int64)
        own, first = np.unique(node, return_index=True)
        members = _matrix(asked["members"], np.int64, fill=-1)
        rows = np.diff(first, append=len(node))
        kept = []
        step = max(1, SCORED_AT_ONCE // max(1, rows.max(initial=1) * members.shape[1]))
        for i in range(0, len(own), step):
            part, counts = own[i : i + step], rows[i : i + step]
            wide = np.full((len(part), counts.max(), members.shape[1]), -1, np.int64)
            wide[np.arange(counts.max()) < counts[:, None]] = members[first[i] : first[i] + counts.sum()]
            kept += [row[row >= 0] for row in closest(vectors, part, wide.reshape(len(part), -1), links)]
        segment = pa.array(np.full(len(own), asked["segment"][0].as_py() if len(own) else 0), pa.int32())
        return pa.table({"segment": segment, "node": pa.array(own, pa.int16()), "links": pa.array(kept, pa.list_(pa.int16()))})

    n = F.count("*").over(Window.partitionBy("segment"))
    draw = F.transform(F.sequence(F.lit(1), F.lit(links)), lambda i: F.pmod(F.xxhash64(F.lit("link"), "node", i), n).cast("short"))
    linked = nodes.select("segment", "node", draw.alias("links"))
    for turn in range(rounds):
        near = stored(_both_ways(linked, turn, both_ways), "linked-both-ways")
        via = near.select("segment", "node", F.explode(F.slice("near", 1, followed)).alias("via"))
        further = via.join(near.select("segment", F.col("node").alias("via"), F.col("near").alias("members")), ["segment", "via"])
        candidates = further.select("segment", "node", "members").union(near).union(linked)
        linked = stored(candidates.groupBy("segment").cogroup(nodes.groupBy("segment")).applyInArrow(nearest, "segment int, node short, links array<short>"), "neighbour-links")
    return _both_ways(linked, rounds, both_ways)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Columns vec_id and vector of the rows of ``vectors`` (vec_id, embedding) that can be compared: finite, not null, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", F.col("embedding").alias("vector"))


def search(vectors: DataFrame, is_query: Column, k: int = 20, segment_nodes: int = SEGMENT_NODES, width: int = WIDTH) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank (from 1), vec_id, score (inner product in double precision).

    ``vectors`` has vec_id and embedding (an array of numbers). Rows where ``is_query`` holds are queries; every row with
    another vec_id is a candidate. Ties go to the smaller vec_id. Rows without a vec_id and vectors that are null, zero or hold a
    null or non-finite component take no part; missing components count as 0. Equal rows count as one row. Two queries with one vec_id and different vectors both give results. No rows give no rows.
    """
    rows = usable_vectors(vectors)
    nodes = distinct_vectors(rows, k, segment_nodes)
    graph = nodes.join(neighbour_graph(nodes), ["segment", "node"], "left").withColumn("near", F.coalesce("near", F.array().cast("array<short>")))
    queries = rows.where(is_query).select("vec_id", "vector", F.xxhash64("vector").alias("question")).distinct()
    segments = (nodes.agg(F.max("segment")).first()[0] or 0) + 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    asked = queries.select("vec_id", "question", "vector", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    held = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def find(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if held.num_rows and asked.num_rows:
            held = held.sort_by("node")
            exact = _matrix(held["vector"], np.float64)
            questions = _matrix(asked["vector"], np.float64, exact.shape[1])
            exact = np.pad(exact, ((0, 0), (0, questions.shape[1] - exact.shape[1])))
            plain, near = exact.astype(np.float32), _matrix(held["near"], np.int64, fill=-1)
            ids = held["ids"].to_pylist()
            for own, number, question in zip(asked["vec_id"].to_pylist(), asked["question"].to_pylist(), questions):
                places = greedy_search(question.astype(np.float32), plain, near, max(width, 2 * k))
                scores = exact[places] @ question
                best = np.sort(-scores)[: k + 1][-1]  # the query's own node may be among them
                hits = sorted((-s, i) for p, s in zip(places.tolist(), scores.tolist()) if -s <= best for i in ids[p] if i != own)
                found += [(own, number, i, -s) for s, i in hits[:k]]
        columns = list(zip(*found)) or [(), (), (), ()]
        kinds = {"query_id": pa.int64(), "question": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns)})

    schema = "query_id long, question long, vec_id long, score double"
    best = asked.groupBy("segment", "block").cogroup(held.groupBy("segment", "block")).applyInArrow(find, schema)
    rank = F.row_number().over(Window.partitionBy("query_id", "question").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
