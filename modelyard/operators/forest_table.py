"""DataFrame-backed forests, for models that are too large to broadcast.

Each tree is partitioned into *branches*, subtrees that fit in a single task, and a *trunk*, the
few splits above them. Every task receives the trunks and uses them to route rows to branches.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.operators.execution import collect_bounded
from modelyard.operators.forest import LEAF, NODE_COLUMNS, Forest
from modelyard.operators.matrices import (
    DerivedColumn,
    compress_arrays,
    decompressed,
    downcast_integers,
    to_matrix,
)
from modelyard.sources.storage import checkpoint

BRANCH_KEY = ("tree_no", "branch_no")
MAX_TRUNK_NODES = 5_000_000
VISITS_PER_TASK = 200_000

NodeKey = tuple[int, int]


@dataclass(frozen=True)
class Trunk:
    """The top of a tree: its terminal nodes (``ends``) and each ancestor's pixel and threshold."""

    ends: set[int] = field(default_factory=set)
    splits: dict[int, tuple[int, float]] = field(default_factory=dict)

    def route(
        self, features: np.ndarray, row_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(node_no, row_indices)`` for each terminal node that the given rows reach."""
        stack = [(0, row_indices)]
        while stack:
            node_no, row_indices = stack.pop()
            if len(row_indices) and node_no in self.ends:
                yield node_no, row_indices
            elif len(row_indices) and node_no in self.splits:
                pixel, threshold = self.splits[node_no]
                goes_left = features[:, pixel][row_indices] <= np.float64(threshold)
                stack += [
                    (2 * node_no + 1, row_indices[goes_left]),
                    (2 * node_no + 2, row_indices[~goes_left]),
                ]


def build_trunks(
    terminal_nodes: Iterable[NodeKey], splits: Mapping[NodeKey, tuple]
) -> dict[int, Trunk]:
    """Build one trunk per ``tree_no`` from its terminal nodes, given as ``(tree_no, node_no)``."""
    trunks = defaultdict(Trunk)
    for tree_no, node_no in terminal_nodes:
        trunks[tree_no].ends.add(node_no)
        while node_no:
            node_no = (node_no - 1) // 2
            trunks[tree_no].splits[node_no] = splits[tree_no, node_no]
    return dict(trunks)


@dataclass(frozen=True, eq=False)
class ForestTable:
    """A forest stored as a DataFrame of ``NODE_COLUMNS`` and ``branch_no``.

    ``branch_no`` is the root of the node's branch, or null for trunk nodes. The children of node
    ``n`` are ``2n + 1`` and ``2n + 2``.
    """

    inputs: int
    nodes: DataFrame

    def cut_at(self, depth: int) -> ForestTable:
        """Return a copy of the forest truncated at the given depth."""
        is_at_max_depth = F.col("node_no") >= 2**depth - 1
        leaf_values = dict.fromkeys(("pixel", "left_no", "right_no"), F.lit(LEAF))
        leaf_values["branch_no"] = F.coalesce("branch_no", "node_no")
        nodes = self.nodes.where(F.col("node_no") < 2 ** (depth + 1) - 1).withColumns(
            {
                name: F.when(is_at_max_depth, value).otherwise(F.col(name))
                for name, value in leaf_values.items()
            }
        )
        return replace(self, nodes=nodes)

    def derive(
        self,
        images_df: DataFrame,
        output_col: str,
        column: DerivedColumn,
        *,
        keep_features: bool,
    ) -> DataFrame:
        """Score ``features`` as ``Forest`` does and add a column derived from the probabilities."""
        num_features, trunks = self.inputs, self._trunks()
        passthrough_schema = (
            images_df if keep_features else images_df.drop("features")
        ).schema
        output_schema = StructType(
            [
                *passthrough_schema,
                *StructType.fromDDL(f"{output_col} {column.sql_type}"),
            ]
        )
        # Timestamps arrive in the session time zone, but a grouped UDF must return them in UTC.
        arrow_schema = to_arrow_schema(output_schema)

        def compress_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                features = compress_arrays(
                    downcast_integers(to_matrix(batch["features"], num_features))
                )
                passthrough = compress_arrays(batch.select(passthrough_schema.names))
                yield pa.record_batch(
                    {"n": [len(batch)], "features": [features], "kept": [passthrough]}
                )

        def route_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_no, payload in zip(
                    batch["block_no"].to_pylist(), batch["features"]
                ):
                    yield from _route_to_branches(
                        trunks, block_no, decompressed(payload)
                    )

        def average_predictions(block: pa.Table, predictions: pa.Table) -> pa.Table:
            sums = None
            for payload in predictions.sort_by("tree_no")["parcel"]:
                row_indices, probabilities = decompressed(payload)
                if sums is None:
                    sums = np.zeros((block["n"][0].as_py(), probabilities.shape[1]))
                sums[row_indices] += probabilities
            passthrough = decompressed(block["kept"][0])
            values = column.compute(sums / len(trunks))
            return pa.table(
                [*passthrough.columns, values], names=output_schema.names
            ).cast(arrow_schema)

        compressed_df = images_df.mapInArrow(
            compress_batches, "n long, features binary, kept binary"
        )
        blocks = checkpoint(
            compressed_df.withColumn("block_no", F.monotonically_increasing_id())
        )
        num_rows = blocks.agg(F.sum("n")).first()[0] or 0
        parallelism = images_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(num_rows * len(trunks) / VISITS_PER_TASK)
        )
        branch_inputs = blocks.select("block_no", "features").mapInArrow(
            route_blocks, "tree_no int, branch_no int, block_no long, parcel binary"
        )
        branch_inputs, branch_nodes = (
            df.repartition(num_partitions, *BRANCH_KEY).groupBy(*BRANCH_KEY)
            for df in (branch_inputs, self.nodes.dropna(subset="branch_no"))
        )
        predictions = branch_inputs.cogroup(branch_nodes).applyInArrow(
            _predict_leaf_probabilities, "tree_no int, block_no long, parcel binary"
        )
        num_partitions = max(parallelism, math.ceil(num_rows / VISITS_PER_TASK))
        blocks, predictions = (
            df.repartition(num_partitions, "block_no").groupBy("block_no")
            for df in (blocks.drop("features"), predictions)
        )
        return blocks.cogroup(predictions).applyInArrow(
            average_predictions, output_schema
        )

    def _trunks(self) -> dict[int, Trunk]:
        trunk_df = self.nodes.where(
            F.coalesce("branch_no", "node_no") == F.col("node_no")
        )
        trunk_df = trunk_df.select(
            "tree_no", "node_no", "branch_no", "pixel", "threshold"
        )
        terminal_nodes, splits = [], {}
        for node in collect_bounded(
            trunk_df, MAX_TRUNK_NODES, "trunk nodes"
        ).to_pylist():
            key = node["tree_no"], node["node_no"]
            if node["branch_no"] is None:
                splits[key] = node["pixel"], node["threshold"]
            else:
                terminal_nodes.append(key)
        return build_trunks(terminal_nodes, splits)


def to_branch_batch(tree_no: int, payloads: Mapping[int, bytes]) -> pa.RecordBatch:
    """Build a batch of ``tree_no``, ``branch_no`` and ``parcel`` from payloads keyed by node."""
    return pa.record_batch(
        {
            "tree_no": pa.array([tree_no] * len(payloads), pa.int32()),
            "branch_no": pa.array(list(payloads), pa.int32()),
            "parcel": pa.array(list(payloads.values()), pa.binary()),
        }
    )


def _route_to_branches(
    trunks: Mapping[int, Trunk], block_no: int, features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for tree_no, trunk in trunks.items():
        assignments = trunk.route(features, np.arange(len(features)))
        batch = to_branch_batch(
            tree_no,
            {
                branch_no: compress_arrays((idx, features[idx]))
                for branch_no, idx in assignments
            },
        )
        yield batch.add_column(2, "block_no", pa.repeat(block_no, len(batch)))


def _predict_leaf_probabilities(visits: pa.Table, nodes: pa.Table) -> pa.Table:
    predictions = []
    if len(visits):
        node_numbers = nodes["node_no"].to_numpy()
        renumbered = pa.array(
            np.where(node_numbers == node_numbers.min(), 0, node_numbers)
        )
        branch_nodes = nodes.select(NODE_COLUMNS).set_column(1, "node_no", renumbered)
        num_features = nodes["pixel"].to_numpy().max() + 1
        num_classes = len(nodes["class_counts"][0])
        branch = Forest.from_nodes(branch_nodes, num_features, num_classes)
        for row_indices, features in map(decompressed, visits["parcel"]):
            predictions.append(
                compress_arrays((row_indices, branch.probabilities(features)))
            )
    block_keys = visits.select(["tree_no", "block_no"])
    return block_keys.append_column("parcel", pa.array(predictions, pa.binary()))
