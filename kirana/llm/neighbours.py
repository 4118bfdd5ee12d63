"""Approximate nearest neighbours by inner product, over one small-world graph per shard.

Equal vectors become one node that keeps the smallest ids, as many as any answer
can need. Nodes are dealt into shards of bounded size. Each shard's graph has
layers: every node is in the lowest one, and about one in `DEGREE` of a layer's
nodes is in the next. A node's links are near nodes that are not nearer to each
other, kept as one flat array per layer. A query descends through the layers of
every shard, and the shards' results are merged.

Inner products are searched as distances: a coordinate is added that brings all
vectors of a shard to equal length. Scores are inner products of the original
vectors in double precision. Null or zero vectors, those with null or non-finite
components, and null ids take no part. Only vectors of equal length are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.session import materialize
from kirana.sources.tables import read_table

SHARD_ROWS = 8192
QUERY_BLOCK = 4096
DEGREE = 16
BEAM = 192


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one other than zero."""
    return F.expr(
        f"{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        f" and exists({vector}, x -> x <> 0)"
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _levelled(vectors: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)
    return np.hstack([vectors, np.sqrt(np.maximum(0, squares.max() - squares))[:, None]]).astype(np.float32)


def link_layer(points: np.ndarray, degree: int) -> np.ndarray:
    """Neighbours of each point, nearest first, -1 where there are fewer than 2 * degree."""
    count, wide = len(points), min(len(points) - 1, 3 * degree)
    chosen = np.full((count, degree), -1, np.int32)
    for at in range(0, count, 512):
        block = points[at : at + 512]
        near = block @ points.T
        near[np.arange(len(block)), at + np.arange(len(block))] = -np.inf
        those = np.argpartition(-near, wide - 1, axis=1)[:, :wide] if wide else np.zeros((len(block), 0), int)
        those = np.take_along_axis(those, np.argsort(-np.take_along_axis(near, those, 1), axis=1, kind="stable"), 1)
        own = np.take_along_axis(near, those, 1)
        among = np.einsum("nid,njd->nij", points[those], points[those], optimize=True)
        kept = np.zeros(those.shape, bool)
        for c in range(wide):
            crowded = (kept & (among[:, c] > own[:, c, None])).any(1)
            kept[:, c] = ~crowded & (kept.sum(1) < degree)
        rank = np.cumsum(kept, 1) - 1
        r, c = np.nonzero(kept)
        chosen[at + r, rank[r, c]] = those[r, c]
    source, slot = np.nonzero(chosen >= 0)
    target = chosen[source, slot]
    pairs = np.unique(np.concatenate([source * count + target, target.astype(np.int64) * count + source]))
    source, target = pairs // count, pairs % count
    order = np.lexsort((-np.einsum("nd,nd->n", points[source], points[target]), source))
    source, target = source[order], target[order]
    slot = np.arange(len(source)) - np.searchsorted(source, source)
    links = np.full((count, 2 * degree), -1, np.int32)
    inside = slot < 2 * degree
    links[source[inside], slot[inside]] = target[inside]
    return links


def build_graph(table: pa.Table) -> pa.Table:
    """Add `level` and `links` (the node's flat neighbour array, lowest layer first) to a shard's nodes."""
    points = _levelled(_matrix(table["vector"]))
    levels = np.floor(-np.log(1 - np.random.default_rng(len(points)).random(len(points))) / np.log(DEGREE)).astype(np.int32)
    levels[0] = levels.max()
    flat = [[] for _ in points]
    for level in range(levels.max() + 1):
        members = np.flatnonzero(levels >= level)
        links = link_layer(points[members], DEGREE)
        for node, own in zip(members, np.where(links >= 0, members[links], -1), strict=True):
            flat[node].append(own)
    links = pa.array([np.concatenate(x).astype(np.int32) for x in flat], pa.list_(pa.int32()))
    table = table.set_column(table.schema.get_field_index("ids"), "ids", table["ids"].cast(pa.list_(pa.int64())))
    table = table.append_column("node", pa.array(np.arange(len(points), dtype=np.int32)))
    return table.append_column("level", pa.array(levels)).append_column("links", links)


def search_graph(points: np.ndarray, levels: np.ndarray, links: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    """The nodes in each query's beam after descending to the lowest layer, -1 where there are fewer."""
    rows = np.arange(len(queries))
    at = np.full(len(queries), int(np.argmax(levels)))
    best = queries @ points[at[0]] if len(queries) else np.zeros(0)
    for layer in links[:0:-1]:
        moving = np.ones(len(queries), bool)
        while moving.any():
            who = rows[moving]
            near = layer[at[who]]
            score = np.where(near >= 0, np.einsum("qd,qnd->qn", queries[who], points[near]), -np.inf)
            top = score.argmax(1)
            better = score[np.arange(len(who)), top] > best[who]
            at[who[better]] = near[better, top[better]]
            best[who[better]] = score[better, top[better]]
            moving[who[~better]] = False
    beam = min(beam, len(points))
    nodes = np.full((len(queries), beam), -1)
    scores = np.full((len(queries), beam), -np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    seen = np.zeros((len(queries), len(points)), bool)
    nodes[:, 0], scores[:, 0], done[:, 0], seen[rows, at] = at, best, False, True
    while len(who := np.flatnonzero(~done.all(1))):
        turn = np.where(done[who], -np.inf, scores[who]).argmax(1)
        near = links[0][nodes[who, turn]]
        done[who, turn] = True
        new = (near >= 0) & ~seen[who[:, None], near]
        r, c = np.nonzero(new)
        seen[who[r], near[r, c]] = True
        score = np.where(new, np.einsum("qd,qnd->qn", queries[who], points[near]), -np.inf)
        all_scores = np.hstack([scores[who], score])
        top = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        scores[who] = np.take_along_axis(all_scores, top, 1)
        nodes[who] = np.take_along_axis(np.hstack([nodes[who], np.where(new, near, -1)]), top, 1)
        done[who] = np.take_along_axis(np.hstack([done[who], ~new]), top, 1)
    return nodes


def _search_shard(graph: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found: dict[str, list[np.ndarray]] = {"query_id": [], "node": [], "score": []}
    if graph.num_rows and queries.num_rows:
        graph = graph.sort_by("node")
        vectors, levels = _matrix(graph["vector"]), graph["level"].to_numpy()
        flat = graph["links"].combine_chunks()
        begins, values, width = flat.offsets.to_numpy(), flat.flatten().to_numpy(), 2 * DEGREE
        layers = []
        for level in range(levels.max() + 1):
            layers.append(np.full((len(levels), width), -1, np.int32))
            members = np.flatnonzero(levels >= level)
            layers[-1][members] = values[begins[members][:, None] - begins[0] + level * width + np.arange(width)]
        least = pc.list_element(graph["ids"], 0).to_numpy()
        points, asked, ids = _levelled(vectors), _matrix(queries["vector"]), queries["query_id"].to_numpy()
        for at in range(0, len(asked), 512):
            part = asked[at : at + 512]
            lengthened = np.hstack([part, np.zeros((len(part), 1))]).astype(np.float32)
            nodes = search_graph(points, levels, layers, lengthened, max(BEAM, 2 * k))
            score = np.where(nodes >= 0, np.einsum("qd,qnd->qn", part, vectors[nodes]), -np.inf)
            # k + 1 different vectors: one of them may be the query's own.
            top = np.lexsort((least[nodes], -score))[:, : k + 1]
            r, c = np.nonzero(np.take_along_axis(nodes, top, 1) >= 0)
            found["query_id"].append(ids[at + r])
            found["node"].append(nodes[r, top[r, c]])
            found["score"].append(score[r, top[r, c]])
    joined = {name: np.concatenate(x) if x else np.zeros(0, np.int64) for name, x in found.items()}
    ids = graph["ids"].take(pa.array(joined["node"].astype(np.int64))).cast(pa.list_(pa.int64()))
    return pa.table(
        {"query_id": joined["query_id"].astype(np.int64), "ids": ids, "score": joined["score"].astype(np.float64)}
    )


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the `k` rows found nearest to each row where `is_query` holds.

    `vectors` has vec_id (whole numbers) and embedding. Ties go to the smaller id.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), is_query.alias("asked")
    )
    first = Window.partitionBy("vector").orderBy("vec_id")
    nodes = materialize(
        rows.withColumn("copy", F.row_number().over(first))
        .filter(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    )
    shards = nodes.count() // SHARD_ROWS + 1
    dims = F.size("vector").alias("dims")
    dealt = nodes.select(F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int").alias("shard"), dims, "vector", "ids")
    kind = vectors.schema["embedding"].dataType.simpleString()
    graph = materialize(
        dealt.groupBy("shard", "dims").applyInArrow(
            build_graph, f"shard int, dims int, vector {kind}, ids array<long>, node int, level int, links array<int>"
        )
    )
    asked = rows.filter("asked")
    blocks = asked.count() // QUERY_BLOCK + 1
    # Every block of queries meets every shard's graph.
    queries = asked.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        dims,
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.col("vec_id").alias("query_id"),
        "vector",
    )
    graphs = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["shard", "dims", "block"]
    found = (
        graphs.groupBy(*keys)
        .cogroup(queries.groupBy(*keys))
        .applyInArrow(lambda g, q: _search_shard(g, q, k), "query_id long, ids array<long>, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.select("query_id", F.explode("ids").alias("vec_id"), "score")
        .filter("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
