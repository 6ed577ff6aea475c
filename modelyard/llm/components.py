"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.staging import stage
from modelyard.sources.storage import Folder

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000

_BATCHES_PER_CHUNK = 100
_ROOT_SALT_BUCKETS = 1024


def connected_components(
    edges: DataFrame, scratch_dir: Folder, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node in a ``node``-``root`` edge list to the smallest node in its component.

    The smallest node has no output row. Each iteration contracts the edges in a partition into
    stars and then applies pointer jumping, so long chains shrink geometrically. Edges are
    partitioned by their larger endpoint to avoid skew on the root of a large component.
    """
    edges = stage(edges, scratch_dir)
    while not _is_star_forest(edges):
        num_partitions = -(-edges.count() // edges_per_task)
        partitioned = (
            edges.repartition(num_partitions, "node")
            .distinct()
            .sortWithinPartitions("node")
        )
        stars = stage(
            partitioned.mapInArrow(_contract_batches, EDGE_SCHEMA), scratch_dir
        )
        edges = stage(jump_pointers(stars), scratch_dir)
    return edges


def jump_pointers(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest parent, if it has one.

    The join key is salted to avoid skew, and each root is looked up once per salt value in use.
    """
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64("node"), F.lit(_ROOT_SALT_BUCKETS))
    )
    parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
    parent_lookup = salted.select("root", "salt").distinct().join(parents, "root")
    joined = salted.join(parent_lookup.hint("merge"), ["root", "salt"], "left")
    return joined.select("node", F.coalesce("above", "root").alias("root"))


def contract_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Contract edges into a star forest, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        yield contract_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each ``node`` has exactly one outgoing edge, to a smaller node that has none."""
    is_ordered = F.col("root") < F.col("node")
    as_node = F.struct(
        F.col("node").alias("id"), F.lit(1).alias("out"), (~is_ordered).alias("hub")
    )
    as_root = F.struct(
        F.col("root").alias("id"), F.lit(0).alias("out"), F.lit(True).alias("hub")
    )
    endpoints = edges.select(F.inline(F.array(as_node, as_root)))
    counts = endpoints.groupBy("id").agg(
        (F.sum("out") + F.max("hub").cast("int")).alias("roles")
    )
    return counts.filter(F.col("roles") > 1).count() == 0
