"""A flat graph over unit vectors: every node has a few neighbours, near ones and ones that lead on.

All functions work on one shard of at most some thousand vectors and treat many vectors at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 256


def robust_prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int, alpha: float = 1.2) -> np.ndarray:
    """Up to ``degree`` of each point's candidates, nearest first; -1 where there are fewer.

    A candidate goes when one that was taken before it is ``alpha`` times nearer to it than the point is:
    the way over that one is short enough.  Candidates of -1, and the point itself, are not taken.
    """
    found = vectors[candidates]
    near = np.einsum("bcd,bd->bc", found, vectors[points])
    near[(candidates < 0) | (candidates == points[:, None])] = -np.inf
    taken = np.full((len(points), degree), -1, np.int32)
    rows = np.arange(len(points))
    for k in range(degree):
        best = near.argmax(1)
        some = np.isfinite(near[rows, best])
        if not some.any():
            break
        taken[some, k] = candidates[rows, best][some]
        over = np.matmul(found, found[rows, best][:, :, None])[:, :, 0]
        near[alpha * alpha * (1 - over) <= 1 - near] = -np.inf
        near[rows, best] = -np.inf
    return taken


def greedy_search(
    vectors: np.ndarray, graph: np.ndarray, points: np.ndarray, starts: np.ndarray, beam: int, cosine: float = 2.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walk from ``starts`` (several for each point) towards each point.

    Returns the ``beam`` nearest nodes met, -1 where there are fewer, and two tables of point by node: what was
    met, and what of it lies within ``cosine``.  Their last column stands for a neighbour of -1.
    """
    rows = np.arange(len(points))[:, None]
    met = np.zeros((len(points), len(vectors) + 1), bool)
    met[:, -1] = True
    inside = np.zeros_like(met)
    stamp = np.zeros(met.shape, np.int16)
    held = np.full((len(points), beam), -1, np.int32)
    near = np.full(held.shape, -np.inf, np.float32)
    done = np.ones(held.shape, bool)
    more = starts
    while True:
        # of equal neighbours in a row the last one counts
        order = np.arange(more.shape[1], dtype=np.int16)
        stamp[rows, more] = order
        fresh = ~met[rows, more] & (stamp[rows, more] == order)
        met[rows, more] = True
        far = np.where(fresh, np.matmul(vectors[more], vectors[points][:, :, None])[:, :, 0], -np.inf)
        inside[rows, more] |= far >= cosine
        held, near = np.concatenate([held, more], 1), np.concatenate([near, far], 1)
        done = np.concatenate([done, ~fresh], 1)
        best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
        held, near, done = held[rows, best], near[rows, best], done[rows, best]
        if done.all():
            return np.where(np.isfinite(near), held, -1), met, inside
        step = np.argpartition(np.where(done, np.inf, -near), 3, axis=1)[:, :4]
        more = np.where(done[rows, step][:, :, None], -1, graph[held[rows, step]]).reshape(len(points), -1)
        done[rows, step] = True


def blocks(points: np.ndarray) -> Iterator[np.ndarray]:
    return (points[at : at + BLOCK] for at in range(0, len(points), BLOCK))


def build_graph(vectors: np.ndarray, degree: int = 20, beam: int = 32) -> np.ndarray:
    """Each vector's pruned neighbours.

    Vectors go in by growing batches: each is searched for in the graph so far, takes its neighbours from
    the nodes it meets, and becomes a candidate of theirs.  A second pass does the same for all of them again,
    as those of one batch could not meet before.
    """
    order = np.random.default_rng(len(vectors)).permutation(len(vectors)).astype(np.int32)
    graph = np.full((len(vectors), degree), -1, np.int32)
    first = order[: 2 * beam]
    for some in blocks(first):
        graph[some] = robust_prune(vectors, some, np.broadcast_to(first, (len(some), len(first))), degree)
    size = len(first)
    while size < len(order):
        batch = order[size : size + size // 2]
        for some in blocks(batch):
            starts = np.broadcast_to(order[:4], (len(some), min(4, size)))
            graph[some] = robust_prune(vectors, some, greedy_search(vectors, graph, some, starts, beam)[0], degree)
        add_back_links(vectors, graph, batch)
        size += len(batch)
    for some in blocks(order):
        own = np.stack([np.full(len(some), order[0]), some], 1)
        nearest = greedy_search(vectors, graph, some, own, beam)[0]
        graph[some] = robust_prune(vectors, some, np.concatenate([nearest, graph[some]], 1), degree)
    add_back_links(vectors, graph, order)
    return np.concatenate([graph, adopted(graph)], 1)


def adopted(graph: np.ndarray) -> np.ndarray:
    """Two more neighbours for each node, so that those that no list holds are found too.

    Where many vectors are alike, some are in no list.  The first of them with the same nearest neighbour
    follows that neighbour, and each other one follows the one before.
    """
    more = np.full((len(graph), 2), -1, np.int32)
    lost = np.flatnonzero(np.bincount(graph[graph >= 0], minlength=len(graph)) == 0)
    lost = lost[np.argsort(graph[lost, 0], kind="stable")]
    nearest = graph[lost, 0]
    first = np.diff(nearest, prepend=-2) != 0
    more[nearest[first & (nearest >= 0)], 0] = lost[first & (nearest >= 0)]
    later = np.flatnonzero(~first)
    more[lost[later - 1], 1] = lost[later]
    return more


def add_back_links(vectors: np.ndarray, graph: np.ndarray, batch: np.ndarray) -> None:
    """Offer each vector of the batch to its neighbours, which prune their lists anew."""
    targets, sources = graph[batch].ravel(), np.repeat(batch, graph.shape[1])
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    nodes, first, counts = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(first, counts)
    room = 2 * graph.shape[1]
    offered = np.full((len(nodes), room), -1, np.int32)
    fits = place < room
    offered[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = sources[fits]
    for at in range(0, len(nodes), BLOCK):
        some = nodes[at : at + BLOCK]
        graph[some] = robust_prune(vectors, some, np.concatenate([graph[some], offered[at : at + BLOCK]], 1), graph.shape[1])


def similar(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    """Whether the cosine of each pair of vectors is at least ``cosine``."""
    parts = (slice(at, at + 65536) for at in range(0, len(left), 65536))
    return np.concatenate([np.einsum("ij,ij->i", vectors[left[p]], vectors[right[p]]) >= cosine for p in parts] or [np.empty(0, bool)])


def entries(vectors: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Where the search for each vector starts: the medoid and its own place, or, if there are two parts, the
    nearest of some vectors of the other part."""
    places = np.arange(len(vectors), dtype=np.int32)
    names = np.unique(part)
    if len(names) == 1:
        return np.stack([np.full_like(places, (vectors @ vectors.mean(0)).argmax()), places], 1)
    starts = np.empty((len(vectors), 4), np.int32)
    for name in names:
        pool = places[part == name]
        pool = pool[:: len(pool) // 256 + 1]
        others = part != name
        starts[others] = pool[np.argsort(-vectors[others] @ vectors[pool].T, axis=1)[:, np.arange(4) % len(pool)]]
    return starts


def in_range(exact: np.ndarray, graph: np.ndarray, starts: np.ndarray, cosine: float, beam: int = 32) -> np.ndarray:
    """Which vectors the graph finds within ``cosine`` of which: a square table of booleans.

    The search for each vector starts from its row of ``starts``.  Once it has arrived, it goes on through the
    neighbours of all that is in range until nothing new is.  The walk uses single precision; each
    pair found is checked with the vectors as they are given, in double precision.
    """
    vectors, margin = exact.astype(np.float32), cosine - 1e-4
    hits = np.zeros((len(exact), len(exact)), bool)
    for some in blocks(np.arange(len(exact), dtype=np.int32)):
        _, met, inside = greedy_search(vectors, graph, some, starts[some], beam, margin)
        row, node = np.nonzero(inside)
        while len(node):
            further = np.zeros_like(met)
            for column in graph.T:
                further[row, column[node]] = True
            further &= ~met
            met |= further
            row, node = np.nonzero(further)
            near = similar(vectors, some[row], node, margin)
            row, node = row[near], node[near]
            inside[row, node] = True
        row, node = np.nonzero(inside)
        near = similar(exact, some[row], node, cosine)
        hits[some[row[near]], node[near]] = True
    hits |= hits.T
    np.fill_diagonal(hits, False)
    return hits
