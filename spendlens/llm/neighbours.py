"""Nearest vectors by inner product: a neighbour graph built by NN-descent, searched greedily.

Distinct vectors are dealt into shards of bounded size. Each vector starts with
its best neighbours among some others of its shard. Then a round joins
neighbours with their neighbours, in both directions, and keeps the best: near
vectors tend to have near neighbours. A query walks each shard's graph from a
few entry points, always on from the best vectors seen, until the best of those
not yet visited would no longer be among its BEAM best.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.staging import staged
from spendlens.llm.vector_links import usable

SHARD_SIZE, QUERY_BLOCK = 8_192, 512
NEIGHBOURS, FIRST_LOOK, ROUNDS = 24, 1_024, 2
ENTRIES, STEP, BEAM = 64, 32, 60
TASKS, MOST_TASKS, GROUP_SHARDS, PART_BLOCKS = 48, 1_024, 8, 128


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the `n` largest values of each row."""
    n = min(n, scores.shape[1])
    return np.argpartition(-scores, n - 1, axis=1)[:, :n]


def _listed(shard: int, near: np.ndarray) -> pa.Table:
    lists = pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))
    return pa.table({"shard": pa.array([shard] * len(near), pa.int64()), "at": pa.array(np.arange(len(near), dtype=np.int32)), "near": lists})


def _started(table: pa.Table) -> pa.Table:
    """The best neighbours of each vector among two groups of about FIRST_LOOK vectors of its shard."""
    order = np.argsort(table["at"].to_numpy())
    vectors, n = _matrix(table["vector"])[order].astype(np.float32), len(order)
    random, near = np.random.default_rng(n), []
    for _ in range(2):  # dealt twice, so that the groups are linked with each other
        best = np.zeros((n, min(NEIGHBOURS // 2, max(n - 1, 0))), np.int32)
        for group in np.array_split(random.permutation(n), max(1, n // FIRST_LOOK)):
            scores = vectors[group] @ vectors[group].T
            np.fill_diagonal(scores, -np.inf)
            best[group] = group[_best(scores, best.shape[1])]
        near.append(best)
    near = np.concatenate(near, axis=1)
    return _listed(table["shard"][0].as_py(), near)


def _improved(met: pa.Table, table: pa.Table) -> pa.Table:
    """The best neighbours of each vector among those it has met."""
    vectors = _matrix(table["vector"])[np.argsort(table["at"].to_numpy())].astype(np.float32)
    near = np.repeat(np.arange(len(vectors), dtype=np.int32)[:, None], min(NEIGHBOURS, len(vectors) - 1), axis=1)
    for at, others in zip(met["at"].to_pylist(), (x for chunk in met["met"].chunks for x in chunk), strict=True):
        others = np.unique(others.values.to_numpy())
        others = others[others != at]
        if len(others):  # where they are few, the vector's own place fills the list
            best = others[_best((vectors[others] @ vectors[at])[None], near.shape[1])[0]]
            near[at, : len(best)] = best
    return _listed(table["shard"][0].as_py(), near)


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """(shard, at, near): for each of `nodes` (shard, at, vector) the places of near vectors in its shard."""
    schema = "shard long, at int, near array<int>"
    graph = staged(nodes.groupBy("shard").applyInArrow(_started, schema), "graph")
    for _ in range(ROUNDS):
        forward = graph.select("shard", "at", F.explode("near").alias("other"))
        both = forward.union(forward.select("shard", F.col("other").alias("at"), F.col("at").alias("other")))
        further = graph.select("shard", F.col("at").alias("other"), F.concat("near", F.array("at")).alias("near"))
        met = both.join(further, ["shard", "other"]).groupBy("shard", "at").agg(F.flatten(F.collect_list("near")).alias("met"))
        graph = staged(met.groupBy("shard").cogroup(nodes.groupBy("shard")).applyInArrow(_improved, schema), "graph")
    return graph


def greedy_search(queries: np.ndarray, vectors: np.ndarray, near: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of the best vectors each query meets on its walk, in no order; -inf where it met fewer."""
    n, walking = len(vectors), np.arange(len(queries))
    scores = np.full((len(queries), n), -np.inf, np.float32)
    waiting = scores.copy()  # scores of those whose neighbours were not visited
    places = np.tile(np.linspace(0, n - 1, min(n, ENTRIES)).astype(int), (len(queries), 1))
    while True:
        rows = walking[:, None]
        found = np.matmul(vectors[places], queries[walking][:, :, None])[:, :, 0]
        waiting[rows, places] = np.where(np.isneginf(scores[rows, places]), found, waiting[rows, places])
        scores[rows, places] = found
        nearest, least = _best(waiting[walking], STEP), -np.partition(-scores[walking], min(BEAM, n) - 1, axis=1)[:, min(BEAM, n) - 1]
        ahead = waiting[rows, nearest].max(axis=1)
        on = (ahead > -np.inf) & (ahead >= least)
        walking, nearest = walking[on], nearest[on]
        if not len(walking) or not near.shape[1]:
            break
        waiting[walking[:, None], nearest] = -np.inf
        places = near[nearest].reshape(len(walking), -1)
    best = _best(scores, k)
    return best, np.take_along_axis(scores, best, axis=1)


def _searched(k: int):
    def search(members: pa.Table, asked: pa.Table) -> pa.Table:
        """The `k` best vectors that each query meets in the shards of `members`."""
        found = [pa.table({"query_id": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        if not len(members) or not len(asked):
            return found[0]
        members = members.select(["shard", "at", "node", "vector", "near"]).sort_by([("shard", "ascending"), ("at", "ascending")])
        ends = np.flatnonzero(np.diff(members["shard"].to_numpy(), append=-1)) + 1
        shards = [members.slice(start, end - start) for start, end in zip([0, *ends[:-1]], ends, strict=True)]
        graphs = [(shard["node"].to_numpy(), _matrix(shard["vector"]), _matrix(shard["near"])) for shard in shards]
        ids, vectors = asked["id"].to_numpy(), _matrix(asked["vector"])
        for start in range(0, len(ids), QUERY_BLOCK):
            queries, met = vectors[start : start + QUERY_BLOCK], []
            for nodes, others, near in graphs:
                best, scores = greedy_search(queries.astype(np.float32), others.astype(np.float32), near, k)
                query, place = np.nonzero(~np.isneginf(scores))
                places = best[query, place]
                met.append((query, nodes[places], np.einsum("nd,nd->n", queries[query].astype(np.float64), others[places].astype(np.float64))))
            query, node, score = (np.concatenate(column) for column in zip(*met, strict=True))
            order = np.lexsort((node, -score, query))
            order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
            found.append(pa.table({"query_id": ids[start + query[order]], "node": node[order], "score": score[order]}))
        return pa.concat_tables(found)

    return search


def search_grid(shards: int, queries: int) -> tuple[int, int]:
    """Into how many groups the shards, and into how many parts the queries are dealt: a task searches one group for one part.

    Each group is sent to as many tasks as there are parts, and each part to as many as there are groups. So both are
    as few as tasks can hold, or as it takes to have TASKS tasks.
    """
    groups = max(min(shards, TASKS), math.ceil(shards / GROUP_SHARDS))
    blocks = max(1, math.ceil(queries / QUERY_BLOCK))
    return groups, max(min(blocks, math.ceil(TASKS / groups)), math.ceil(blocks / PART_BLOCKS))


def nearest(table: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` vectors of `table` with the largest inner product with each of `queries`, without the query's own vec_id.

    Both have vec_id and embedding. Returns query_id, rank (from 1), vec_id and
    score, the inner product in double precision; equal scores go by vec_id.
    Null and zero vectors and those with null, infinite or NaN components take no
    part. A query is compared with vectors of its own length. Equal vectors are
    one node of the graph; its k + 1 smallest ids are all that a query can need.
    """
    rows = table.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).distinct()
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.withColumn("nth", nth).where(F.col("nth") <= k + 1)
    copies = few.groupBy("vector").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids"))
    distinct = staged(copies, "vectors")
    shards = max(1, math.ceil(distinct.count() / SHARD_SIZE))
    # Each length has shards of its own.
    shard = (F.size("vector").cast("long") * shards + F.pmod(F.xxhash64("node"), F.lit(shards))).alias("shard")
    place = F.row_number().over(Window.partitionBy("shard").orderBy("node")) - 1
    nodes = staged(distinct.select(shard, "node", "vector").withColumn("at", place), "nodes")
    graph = neighbour_graph(nodes.select("shard", "at", "vector"))

    asked = queries.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).distinct()
    groups, parts = search_grid(shards, asked.count())
    tasks, first = min(groups * parts, MOST_TASKS), F.size("vector").cast("long") * groups
    every_part, every_group = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), F.explode(F.sequence(first, first + groups - 1))
    members = nodes.join(graph, ["shard", "at"]).withColumn("group", first + F.col("shard") % shards % groups).withColumn("part", every_part)
    dealt = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("group", every_group)
    members, dealt = (side.repartition(tasks, "group", "part").groupBy("group", "part") for side in (members, dealt))
    found = members.cogroup(dealt).applyInArrow(_searched(k + 1), "query_id long, node long, score double")

    nearer = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "node"))
    best = found.withColumn("nearer", nearer).where(F.col("nearer") <= k + 1)  # the query's own vector may be one of them
    each = best.join(distinct.select("node", "ids"), "node").select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
