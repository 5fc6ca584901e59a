"""Near-duplicate embeddings by a hierarchical navigable small-world graph per shard.

Vectors are dealt to shards at random.  Each shard gets a graph: every vector is joined
to its nearest neighbours in both directions and to a few random ones, and sparser upper
layers lead a search quickly to the right region.  Graphs are built once and stored, so what
that costs grows with the number of vectors only.  Every vector queries every shard with
a beam of candidates.  A beam that holds linked vectors only is widened until it also
holds others, or until the whole shard is as quickly compared, so no number of links is cut off.  The shard is searched exhaustively for random
queries until ``AUDITED`` of them have links to other vectors, or for all; while beams
find less than ``RECALL`` of those links, each query counting alike, all are widened.  Links are verified by cosine in double precision.

Equal vectors are one class, searched once and counted by their number.  Tasks return,
per vector, the number of links and one edge into its group, never all pairs.

Defined results: vectors that are NULL, empty, zero or hold NULL or non-finite components
link with nothing, and neither do vectors of different lengths.  Rows without a
``vec_id`` return unlinked.  Of rows that repeat a ``vec_id`` each gets its row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import connected_components, local_roots, read_table, stored

COSINE = 0.95
RECALL = 0.98
# Shards there are at least, and vectors in a shard or a block of queries at most (about).
SHARDS, SHARD_ROWS = 8, 50_000
NEIGHBOURS, RANDOM_LINKS, BEAM = 12, 4, 48
# Links a node has in each of its layers: to its neighbours, to random nodes, and back.
LINKS = 3 * NEIGHBOURS + RANDOM_LINKS
AUDITED = 256
# Links that a task holds at once (about).
HELD_LINKS = 2_000_000


def _nearest(vectors: np.ndarray, count: int) -> np.ndarray:
    """Each vector's ``count`` nearest others, in blocks of bounded size."""
    out = []
    step = max(1, 4_000_000 // len(vectors))
    for i in range(0, len(vectors), step):
        sims = vectors[i:i + step] @ vectors.T
        sims[np.arange(len(sims)), np.arange(i, i + len(sims))] = -2
        # A copy, since a slice would keep the order of all vectors in memory.
        out.append(np.argpartition(-sims, count - 1, axis=1)[:, :count].copy())
    return np.concatenate(out)


def _layer(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Neighbour lists of one layer, links in both directions, short rows filled with the node itself."""
    n = len(vectors)
    near = min(NEIGHBOURS, n - 1)
    itself = np.repeat(np.arange(n)[:, None], NEIGHBOURS - near, axis=1)
    nearest = [_nearest(vectors, near)] if near else []
    out = np.concatenate([*nearest, itself, rng.integers(0, n, (n, RANDOM_LINKS))], axis=1)
    a = np.repeat(np.arange(n), out.shape[1])
    order = rng.permutation(len(a))
    source, target = out.ravel()[order], a[order]
    by = np.argsort(source, kind="stable")
    source, target = source[by], target[by]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    back = np.repeat(np.arange(n)[:, None], 2 * NEIGHBOURS, axis=1)
    fits = place < back.shape[1]
    back[source[fits], place[fits]] = target[fits]
    return np.concatenate([out, back], axis=1).astype(np.int32)


class SmallWorld:
    """A layered graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, links: list[bytes] | None = None, seed: int = 3):
        """Build the graph, or restore it from the ``links`` of its nodes."""
        self.vectors = vectors.astype(np.float32)
        self.layers = self._built(seed) if links is None else self._restored(links)

    def _built(self, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng(seed)
        size = len(self.vectors)
        order, layers = rng.permutation(size), []
        while True:
            nodes = np.sort(order[:size])
            layers.append((nodes, _layer(self.vectors[nodes], rng)))
            if size <= 32:
                return layers[::-1]
            size //= 16

    @staticmethod
    def _restored(links: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        # A node in an upper layer is in all layers below it, whose links come first.
        depth = np.array([len(b) // (4 * LINKS) for b in links])
        rows, first = np.frombuffer(b"".join(links), np.int32).reshape(-1, LINKS), np.cumsum(depth) - depth
        nodes = [np.flatnonzero(depth > i) for i in range(depth.max())]
        return [(n, rows[first[n] + i]) for i, n in enumerate(nodes)][::-1]

    def links(self) -> list[bytes]:
        """Each node's links in its layers, from the lowest up."""
        out = [b""] * len(self.vectors)
        for nodes, links in reversed(self.layers):
            for node, row in zip(nodes.tolist(), links):
                out[node] += row.tobytes()
        return out

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` nodes found per query and their similarities, best first."""
        queries = queries.astype(np.float32)
        found = None
        for depth, (nodes, links) in enumerate(self.layers):
            vectors = self.vectors[nodes]
            start = (np.tile(np.arange(min(4, len(nodes))), (len(queries), 1)) if found is None
                     else np.searchsorted(nodes, found[:, :4]))
            width = min(beam if depth == len(self.layers) - 1 else 8, len(nodes))
            at, sims = self._beam(vectors, links, queries, start, width)
            found = nodes[at]
        return found, sims

    @staticmethod
    def _beam(vectors, links, queries, start, width):
        seen = np.zeros((len(queries), len(vectors)), bool)
        beam = np.full((len(queries), width), -1, np.int64)
        sims = np.full((len(queries), width), -2, np.float32)
        done = np.zeros((len(queries), width), bool)
        fresh, active = start, np.arange(len(queries))
        while len(active):
            who = active[:, None]
            new = ~seen[who, fresh]
            seen[who, fresh] = True
            # The same node twice among the fresh ones counts once.
            order = np.argsort(fresh, axis=1, kind="stable")
            ranked = np.take_along_axis(fresh, order, 1)
            twice = np.zeros_like(new)
            np.put_along_axis(twice, order[:, 1:], ranked[:, 1:] == ranked[:, :-1], 1)
            got = np.einsum("qkd,qd->qk", vectors[fresh], queries[active])
            got[~new | twice] = -2
            all_sims = np.concatenate([sims[active], got], axis=1)
            all_nodes = np.concatenate([beam[active], fresh], axis=1)
            all_done = np.concatenate([done[active], np.zeros(got.shape, bool)], axis=1)
            best = np.argsort(-all_sims, axis=1, kind="stable")[:, :width]
            sims[active] = np.take_along_axis(all_sims, best, 1)
            beam[active] = np.take_along_axis(all_nodes, best, 1)
            all_done = np.take_along_axis(all_done, best, 1) | (sims[active] <= -2)
            # Expand the best two nodes of each beam that are still open.
            todo = np.argsort(all_done, axis=1, kind="stable")[:, [0, min(1, width - 1)]]
            open_ = ~np.take_along_axis(all_done, todo, 1)
            np.put_along_axis(all_done, todo, True, 1)
            done[active] = all_done
            going = open_.any(axis=1)
            picked = np.take_along_axis(beam[active], todo, 1)
            nodes = np.maximum(0, np.where(open_, picked, picked[:, :1]))
            active, fresh = active[going], links[nodes[going]].reshape(int(going.sum()), 2 * links.shape[1])
        return np.maximum(beam, 0), sims


def audited_queries(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Random queries with links to other vectors, and how many each has, by exhaustive search."""
    order = np.random.default_rng(1).permutation(len(queries))
    picked, truth, count = [order[:0]], [order[:0]], 0
    step = max(1, 4_000_000 // len(vectors))
    for i in range(0, len(order), step):
        part = order[i:i + step]
        close = queries[part].astype(np.float32) @ vectors.T >= floor
        itself = np.flatnonzero(own[part] >= 0)
        close[itself, own[part[itself]]] = False
        links = close.sum(axis=1)
        picked.append(part[links > 0])
        truth.append(links[links > 0])
        count += len(picked[-1])
        if count >= AUDITED:
            break
    return np.concatenate(picked)[:AUDITED], np.concatenate(truth)[:AUDITED]


def linked_blocks(graph: SmallWorld, queries: np.ndarray, cosine: float, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (query, node) with similarity of at least ``cosine``, a block of queries at a
    time.  ``own`` has the node that is the query itself, or -1."""
    # Single precision finds candidates; the margin keeps those that rounding puts just below.
    floor, n = cosine - 1e-5, len(graph.vectors)
    audited, truth = audited_queries(graph.vectors, queries, own, floor)
    beam = BEAM
    while beam < n and len(audited):
        nodes, sims = graph.search(queries[audited], beam)
        found = ((sims >= floor) & (nodes != own[audited, None])).sum(axis=1)
        if np.minimum(1, found / np.minimum(truth, beam - 1)).mean() >= RECALL:
            break
        beam *= 2
    left, widest = np.arange(len(queries)), max(beam, n // LINKS)
    while len(left) and beam <= widest:
        block = max(1, 16_000_000 // max(n, 64 * beam))
        wider = []
        for i in range(0, len(left), block):
            part = left[i:i + block]
            nodes, sims = graph.search(queries[part], beam)
            full = (sims[:, -1] >= floor) & (nodes.shape[1] < n)
            q, k = np.nonzero((sims >= floor) & ~full[:, None])
            yield part[q], nodes[q, k]
            wider.append(part[full])
        left, beam = np.concatenate(wider), beam * 4
    # A wider beam would look at more nodes than there are.
    step = max(1, 4_000_000 // n)
    for i in range(0, len(left), step):
        part = left[i:i + step]
        q, k = np.nonzero(queries[part].astype(np.float32) @ graph.vectors.T >= floor)
        yield part[q], k


def linked_nodes(graph: SmallWorld, queries: np.ndarray, cosine: float, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of :func:`linked_blocks` at once."""
    pairs = list(linked_blocks(graph, queries, cosine, own))
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def _verified(vectors: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which of the pairs ``a``-``b`` have a cosine of at least ``cosine``, in pieces of bounded size."""
    step = max(1, 4_000_000 // vectors.shape[1])
    return np.concatenate([np.zeros(0, bool), *(
        np.einsum("id,id->i", vectors[a[i:i + step]], vectors[b[i:i + step]]) >= cosine for i in range(0, len(a), step))])


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("id", ignore_index=True)
    return frame.assign(links=SmallWorld(_unit(frame["vector"])).links())


def _search_shard(cosine: float):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id", ignore_index=True)
        vectors = _unit(frame["vector"])
        ids, copies = frame["id"].to_numpy(), frame["copies"].to_numpy()
        stored_here, asks = np.flatnonzero(~frame["query"]), np.flatnonzero(frame["query"])
        if not len(stored_here) or not len(asks):
            return pd.DataFrame({"id": ids[:0], "links": copies[:0], "root": ids[:0]})
        place = {vec: at for at, vec in enumerate(ids[stored_here].tolist())}
        own = np.array([place.get(vec, -1) for vec in ids[asks].tolist()])
        graph = SmallWorld(vectors[stored_here], frame["links"].iloc[stored_here].tolist())
        # The same vector may stand here as a query and as a stored one: one node for both.
        names, node = np.unique(ids, return_inverse=True)
        links, roots, edges, held = np.zeros(len(ids), np.int64), np.arange(len(names)), [], 0

        def joined():
            a, b = (np.concatenate(side) for side in zip((np.arange(len(names)), roots), *edges))
            return local_roots(len(names), a, b)

        for q, k in linked_blocks(graph, vectors[asks], cosine, own):
            q, k = asks[q], stored_here[k]
            true = (ids[q] != ids[k]) & _verified(vectors, q, k, cosine)
            q, k = q[true], k[true]
            np.add.at(links, q, copies[k])
            edges.append((node[q], node[k]))
            held += len(q)
            # A group of near copies has a link per pair: links become roots before they pile up.
            if held > HELD_LINKS:
                roots, edges, held = joined(), [], 0
        root = names[joined()][node]
        kept = (links > 0) | (root != ids)
        return pd.DataFrame({"id": ids[kept], "links": links[kept], "root": root[kept]})
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, shards: int = SHARDS,
                           shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``."""
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0), F.lit(False))
    usable_rows = vectors.where(usable)
    classes = stored(usable_rows.groupBy("vector").agg(F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("copies")))
    shards = max(shards, -(-classes.count() // shard_rows))
    blocks = max(1, round(classes.count() / shard_rows))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    row = ["id", "copies", "vector", F.size("vector").alias("length")]
    graphs = stored(classes.select(*row, shard.cast("int").alias("shard")).groupBy("length", "shard").applyInPandas(
        _build_shard, "id long, copies long, vector array<double>, length int, shard int, links binary"))
    kept = graphs.select("*", F.lit(False).alias("query"), every(blocks).alias("block"))
    asked = classes.select(*row, F.lit(None).cast("binary").alias("links"), F.lit(True).alias("query"),
                           every(shards).alias("shard"), block.cast("int").alias("block"))
    found = stored(kept.unionByName(asked).groupBy("length", "shard", "block")
                   .applyInPandas(_search_shard(cosine), "id long, links long, root long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    # Components are named by their smallest class, whose id is the smallest vec_id in it.
    known = (classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    linked = usable_rows.join(known, "vector").select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
