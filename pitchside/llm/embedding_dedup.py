"""Near-duplicate embeddings: vectors of one label whose cosine is high enough are linked.

Large labels are cut into overlapping shards around sampled vectors.  A pruned graph is built for each
shard, the neighbour lists of all shards are put together, and every vector is searched for in its
shards.  Exact counts for a sample of vectors tell how many links the graph finds; if too few, the search
is done again with wider settings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.common import small_batches, table, written
from pitchside.llm.components import connected_components
from pitchside.llm.vector_graph import build_graph, entries, in_range

#: Vectors that a shard should hold, and that a task may hold of one shard.
SHARD_ROWS, PART_ROWS = 3000, 6000
#: Most sampled vectors that shards are laid around, over all labels; the driver and each task hold them.
MAX_PIVOTS = 16_384
AUDIT_ROWS = 2048


def unit(data: pa.Array) -> np.ndarray:
    """Vectors of one size, stored as bytes, scaled to length 1 in double precision."""
    vectors = np.frombuffer(b"".join(data.to_pylist()), "<f8").reshape(len(data), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vector_rows(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``family`` (label and size), a digest of the vector and the vector as bytes.

    The last three are null for rows that can't be compared: no id, no label, no vector, a component that
    is null or not finite, or nothing but zeros.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1024):
            found = []
            for vec_id, label, vector in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = None
                if vec_id is not None and label is not None and vector and None not in vector:
                    values = np.array(vector, "<f8") + 0.0  # no negative zeros
                    if np.isfinite(values).all() and values.any():
                        data = (values / np.abs(values).max()).tobytes()
                family = data and f"{label}/{len(vector)}"
                found.append((family, data and hashlib.blake2b(data, digest_size=16).digest(), data))
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.binary(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["vec_id", "family", "digest", "vector"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    label = F.col("label").cast("string")
    return vectors.select("vec_id", label, F.col("embedding").cast("array<double>")).mapInArrow(
        run, f"vec_id {kind}, family string, digest binary, vector binary"
    )


def pivots(nodes: DataFrame) -> dict[str, np.ndarray]:
    """Vectors that the shards of each large family are laid around, no two of them near each other."""
    total = nodes.count()
    sizes = nodes.groupBy("family").agg(F.count("*").alias("n")).where(F.col("n") > PART_ROWS)
    wanted = F.least(F.ceil(2 * F.col("n") / SHARD_ROWS), F.floor(MAX_PIVOTS * F.col("n") / total))
    drawn = nodes.join(sizes, "family").where(F.pmod(F.xxhash64("node"), F.col("n")) < wanted).select("family", "vector").toArrow()
    found = {}
    for family in drawn["family"].unique().to_pylist():
        some = unit(drawn.filter(pc.equal(drawn["family"], family))["vector"].combine_chunks())
        apart: list[int] = []
        for i in range(len(some)):
            if not apart or (some[apart] @ some[i]).max() < 0.8:
                apart.append(i)
        found[family] = some[apart].astype(np.float32)
    return found


def in_shards(nodes: DataFrame, cosine: float, most: int) -> DataFrame:
    """Each vector with its ``shards``: the nearest pivot and those that are hardly further away.

    Between linked vectors the angle to a pivot differs by the link angle at most, and by far less in nearly
    all cases, as most directions lead past it.  A third of the link angle is allowed for ``most`` 4, more
    for more.
    """
    around, angle = nodes.sparkSession.sparkContext.broadcast(pivots(nodes)), np.arccos(cosine) * most / 12

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1024):
            shards = [[0]] * batch.num_rows
            for family in set(batch["family"].to_pylist()).intersection(around.value):
                rows = pc.equal(batch["family"], family).to_numpy(zero_copy_only=False).nonzero()[0]
                away = np.arccos(np.clip(unit(batch["vector"].take(pa.array(rows))) @ around.value[family].T, -1, 1))
                order = np.argsort(away, axis=1)[:, :most]
                for row, nearest, far in zip(rows.tolist(), order, away, strict=True):
                    shards[row] = sorted(nearest[far[nearest] <= far[nearest[0]] + angle].tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.list_(pa.int32()))], names=[*batch.schema.names, "shards"])

    return nodes.mapInArrow(run, f"{', '.join(f'{n} {t}' for n, t in nodes.dtypes)}, shards array<int>")


def graph_lists(members: DataFrame) -> DataFrame:
    """Each vector's neighbours in the graphs of all its shards."""

    def build(rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_numpy()
        graph = build_graph(unit(rows["vector"].combine_chunks()).astype(np.float32))
        lists = [near[near >= 0] for near in graph]
        return pa.table({"node": nodes, "near": pa.array([nodes[near] for near in lists], pa.list_(pa.int64()))})

    found = members.groupBy("family", "shard", "part").applyInArrow(build, "node long, near array<long>")
    return found.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))


def groups_of(hits: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table the first row that it is linked to over any number of links."""
    group, free = np.arange(len(hits)), np.ones(len(hits), bool)
    for first in range(len(hits)):
        todo = [first] if free[first] else []
        free[first] = False
        while todo:
            near = np.flatnonzero(hits[todo.pop()] & free)
            free[near], group[near] = False, first
            todo += near.tolist()
    return group


def search_shards(members: DataFrame, lists: DataFrame, cosine: float, beam: int) -> DataFrame:
    """``node``, its ``links`` found in each of its shards, and ``first_id`` and ``root``, which it is linked to.

    The parts of a shard that is too large for one task meet in pairs.  Two vectors that share several
    shards count in the first one only.
    """

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("first_id")
        nodes, part, shard = rows["node"].to_numpy(), rows["part"].to_numpy(), rows["shard"][0].as_py()
        order = np.argsort(nodes)
        near = rows["near"].combine_chunks()
        sizes = np.diff(near.offsets.to_numpy())
        ids = near.flatten().to_numpy()
        place = order[np.minimum(np.searchsorted(nodes, ids, sorter=order), len(nodes) - 1)]
        graph = np.full((len(nodes), max(sizes.max(), 1)), -1, np.int32)
        graph[np.repeat(np.arange(len(nodes)), sizes), np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.where(nodes[place] == ids, place, -1)
        vectors = unit(rows["vector"].combine_chunks())
        graph[part[graph] != part[:, None]] = -1
        hits = in_range(vectors, graph, entries(vectors, part), cosine, beam)
        if rows["low"][0].as_py() != rows["high"][0].as_py():
            hits &= part[:, None] != part
        root = groups_of(hits)

        shards = rows["shards"].combine_chunks()
        earlier = shards.flatten().to_numpy()
        owner = np.repeat(np.arange(len(nodes)), np.diff(shards.offsets.to_numpy()))[earlier < shard]
        names, column = np.unique(earlier[earlier < shard], return_inverse=True)
        shared = np.zeros((len(nodes), len(names)), np.float32)
        shared[owner, column] = 1
        copies, links = rows["copies"].to_numpy(), np.zeros(len(nodes), np.int64)
        for at in range(0, len(nodes), 256):
            links[at : at + 256] = (hits[at : at + 256] & (shared[at : at + 256] @ shared.T == 0)) @ copies
        first = rows["first_id"].combine_chunks()
        return pa.table({"node": nodes, "links": links, "first_id": first, "root": first.take(pa.array(root))})

    own, other = F.col("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met = members.withColumn("other", other).withColumn("low", F.least(own, "other")).withColumn("high", F.greatest(own, "other"))
    kind = members.schema["first_id"].dataType.simpleString()
    return met.drop("other").join(lists, "node").groupBy("family", "shard", "low", "high").applyInArrow(
        search, f"node long, links long, first_id {kind}, root {kind}"
    )


def recall(nodes: DataFrame, found: DataFrame, cosine: float) -> float:
    """The share of links found, by exact counts for a sample of about ``AUDIT_ROWS`` vectors against all others."""
    drawn = nodes.where(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(max(nodes.count(), 1))) < AUDIT_ROWS)
    sample = drawn.join(found.select("node", "links"), "node").select("node", "family", "vector", "links").toArrow()
    asked = {}
    for family in sample["family"].unique().to_pylist():
        rows = sample.filter(pc.equal(sample["family"], family))
        asked[family] = rows["node"].to_numpy(), unit(rows["vector"].combine_chunks())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: dict[int, int] = {}
        for batch in small_batches(batches, 1024):
            for family in set(batch["family"].to_pylist()).intersection(asked):
                rows = batch.filter(pc.equal(batch["family"], family))
                ids, vectors = asked[family]
                near = (vectors @ unit(rows["vector"]).T >= cosine) & (ids[:, None] != rows["node"].to_numpy())
                for node, more in zip(ids.tolist(), (near @ rows["copies"].to_numpy()).tolist(), strict=True):
                    links[node] = links.get(node, 0) + more
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (links.keys(), links.values())], names=["node", "links"])

    counted = nodes.select("node", "family", "vector", "copies").mapInArrow(count, "node long, links long")
    exact = sum(r.links for r in counted.groupBy("node").agg(F.sum("links").alias("links")).collect())
    return pc.sum(sample["links"]).as_py() / exact if exact else 1.0


def near_vectors(vectors: DataFrame, cosine: float = 0.93, least_recall: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links`` (other rows within ``cosine``), ``component_id`` (the smallest id reachable over
    links) and ``kept`` (whether that is the row's own) for every row.

    Takes ``vec_id``, ``embedding`` and ``label``.  Only vectors of the same label and size are compared; rows
    that can't be compared (see ``vector_rows``) are linked with nothing.  Equal vectors are searched for once.  A
    shard whose vectors are nearly all alike still takes time with the square of their number, in
    parts that each fit a task.  An empty table gives no rows.
    """
    rows = written(vector_rows(vectors), "vectors", "lz4")
    same = rows.where("family IS NOT NULL").groupBy("family", "digest")
    nodes = same.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes", "lz4")
    for effort in (1, 2, 4):
        placed = written(in_shards(nodes, cosine, 4 * effort), "shards", "lz4").withColumn("shard", F.explode("shards"))
        large = placed.groupBy("family", "shard").agg(F.count("*").alias("n")).where(F.col("n") > PART_ROWS)
        parts = F.coalesce(F.ceil(2 * F.col("n") / PART_ROWS), F.lit(1)).cast("int")
        members = placed.join(large, ["family", "shard"], "left").withColumn("parts", parts)
        members = members.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")).drop("n", "digest")
        found = written(search_shards(members, graph_lists(members), cosine, 32 * effort), "links", "lz4")
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        if recall(nodes, links, cosine) >= least_recall:
            break
    groups = connected_components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    named = nodes.join(links, "node", "left").join(groups, nodes.first_id == groups.node, "left").select(
        "family", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id")
    )
    joined = rows.select("vec_id", "family", "digest").join(named, ["family", "digest"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(table(spark, root, "embeddings"))
