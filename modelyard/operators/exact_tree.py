"""A Gini decision tree on binarized pixels, with deterministic tie-breaking.

The result is independent of row order and partitioning. It is returned as a DataFrame, so it need
not fit in a single process. Training follows PLANET (Panda et al., 2009): large nodes are split
level by level using counts aggregated across tasks, and once a node is small enough, a single task
builds its entire subtree.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.gini import IMPURITY_TOLERANCE
from modelyard.operators.execution import join_lookup
from modelyard.operators.matrices import (
    DerivedColumn,
    replace_features,
    to_lists,
    to_matrix,
)
from modelyard.sources.storage import checkpoint
from modelyard.sources.tables import arrow_schema, arrow_table

MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 200_000

# Repartition by node after this many levels. Otherwise each task ends up with a few rows from
# every node, and its partial counts grow larger than its input.
LEVELS_PER_REPARTITION = 4

_BATCHES_PER_CHUNK = 20
_UNPACK_BATCH_ROWS = 2_048
_NODE_SCHEMA = (
    "node_path string, pixel int, images long, predicted_label int, correct long"
)
_SPLIT_SCHEMA = f"{_NODE_SCHEMA}, right_images long"


class _Node(NamedTuple):
    path: str
    pixel: int | None
    images: int
    predicted_label: int
    correct: int


class _Counts(NamedTuple):
    """Split statistics for one node.

    ``labels`` is sorted ascending, ``sizes`` holds the row count per label, and ``lit`` holds the
    number of rows above the threshold per label and pixel.
    """

    labels: np.ndarray
    sizes: np.ndarray
    lit: np.ndarray


def grow_exact_tree(
    images: DataFrame,
    threshold: float,
    *,
    max_depth: int = 30,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Train a tree on rows of ``image_id``, an integer ``label`` and complete ``features``.

    Values above the threshold go to the right child. Each node splits on the pixel that minimizes
    impurity, or becomes a leaf if no split reduces it, and predicts its most frequent label. Ties
    go to the lowest pixel index or label.
    """
    bits = DerivedColumn(
        "array<tinyint>", lambda features: _pack_bits(features > threshold)
    )
    examples = images.select("image_id", F.col("label").cast("int"), "features")
    rows = checkpoint(replace_features(examples, {"bits": bits}))
    total_rows = rows.count()
    if rows_per_task is None:
        rows_per_core = (
            total_rows // images.sparkSession.sparkContext.defaultParallelism
        )
        rows_per_task = min(max(rows_per_core, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK)
    in_large_node = F.col("node_rows") > rows_per_task
    rows = rows.withColumns(
        {"node_path": F.lit(""), "node_rows": F.lit(total_rows).cast("long")}
    )

    salt = F.pmod(F.xxhash64("image_id"), F.ceil(F.col("node_rows") / rows_per_task))
    large_nodes = []
    small_node_rows = [rows.filter(~in_large_node)]
    while not (rows := rows.filter(in_large_node)).isEmpty():
        for _ in range(LEVELS_PER_REPARTITION):
            splits = checkpoint(_split_nodes(rows.filter(in_large_node), max_depth))
            if splits.isEmpty():
                break
            large_nodes.append(splits.drop("right_images"))
            rows = _route_to_children(rows, splits)
        rows = checkpoint(rows.repartition("node_path", salt))
        small_node_rows.append(rows.filter(~in_large_node))

    node_schema = arrow_schema(_NODE_SCHEMA)

    def build_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        nodes = _grow_subtree(
            first_batch["node_path"][0].as_py(),
            chain([first_batch], batches),
            max_depth,
        )
        yield from arrow_table(nodes, node_schema).to_batches()

    small_nodes = reduce(DataFrame.unionByName, small_node_rows).groupBy("node_path")
    subtrees = small_nodes.applyInArrow(build_subtree, _NODE_SCHEMA)
    return reduce(DataFrame.unionByName, large_nodes, subtrees)


def _split_nodes(rows: DataFrame, max_depth: int) -> DataFrame:
    """Find each node's best split, aggregating map-side so that only pixel counts are shuffled."""
    split_schema = arrow_schema(_SPLIT_SCHEMA)

    def choose_split(stats: pa.Table) -> pa.Table:
        stats = stats.sort_by([("label", "ascending"), ("pixel", "ascending")])
        labels, offsets = np.unique(stats["label"].to_numpy(), return_index=True)
        pixel_counts = stats["lit"].to_numpy().reshape(len(labels), -1)
        counts = _Counts(labels, stats["size"].to_numpy()[offsets], pixel_counts)
        node = _build_node(stats["node_path"][0].as_py(), counts, max_depth)
        right_images = 0 if node.pixel is None else pixel_counts[:, node.pixel].sum()
        return arrow_table([(*node, right_images)], split_schema)

    return (
        rows.select("node_path", "label", "bits")
        .mapInArrow(
            _count_batches, "node_path string, label int, size long, lit array<long>"
        )
        .select("node_path", "label", "size", F.posexplode("lit").alias("pixel", "lit"))
        .groupBy("node_path", "label", "pixel")
        .agg(F.sum("size").alias("size"), F.sum("lit").alias("lit"))
        .groupBy("node_path")
        .applyInArrow(choose_split, _SPLIT_SCHEMA)
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate counts over chunks of batches, processing one batch at a time to bound memory."""
    for first_batch in batches:
        row_counts, pixel_counts = Counter(), Counter()
        for batch in filter(
            len, chain([first_batch], islice(batches, _BATCHES_PER_CHUNK - 1))
        ):
            labels, bits, order = _batches_to_arrays([batch])
            paths = batch["node_path"].dictionary_encode()
            path_ids = paths.indices.to_numpy()[order]
            for path_id, path in enumerate(paths.dictionary.to_pylist()):
                for label, size, counts in zip(
                    *_count_by_label(labels, bits, order[path_ids == path_id])
                ):
                    row_counts[path, label] += size
                    pixel_counts[path, label] += counts
        if row_counts:
            keys = dict(zip(("node_path", "label"), map(list, zip(*row_counts))))
            counts = {
                "size": list(row_counts.values()),
                "lit": to_lists(np.stack(list(pixel_counts.values()))),
            }
            yield pa.record_batch(keys | counts)


def _route_to_children(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Route rows to their child nodes. Leaf rows are dropped and unmatched rows are unchanged."""
    goes_right = (
        F.bit_get(F.get("bits", F.shiftright("pixel", 3)), F.col("pixel") % 8) == 1
    )
    right_size = F.col("right_images")
    left_size = F.col("images") - F.col("right_images")
    branch = F.when(goes_right, "R").when(~goes_right, "L").otherwise("")
    node_size = (
        F.when(goes_right, right_size)
        .when(~goes_right, left_size)
        .otherwise(F.col("node_rows"))
    )
    return (
        join_lookup(rows, splits, "node_path", "left", salt_by="image_id")
        .filter(F.isnotnull("pixel") | F.isnull("images"))
        .withColumns(
            {"node_path": F.concat("node_path", branch), "node_rows": node_size}
        )
        .select(rows.columns)
    )


def _pack_bits(mask: np.ndarray) -> pa.Array:
    return to_lists(np.packbits(mask, axis=1, bitorder="little").view(np.int8))


def _batches_to_arrays(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the labels, the packed bits, and the row indices that sort them by label."""
    batch_arrays = [
        (batch["label"].to_numpy().copy(), to_matrix(batch["bits"]).astype(np.uint8))
        for batch in filter(len, batches)
    ]
    labels, bits = map(np.concatenate, zip(*batch_arrays))
    return labels, bits, np.argsort(labels, kind="stable").astype(np.int32)


def _count_by_label(
    labels: np.ndarray, bits: np.ndarray, row_indices: np.ndarray
) -> _Counts:
    """Count rows and set pixels per label, unpacking the bits in small batches.

    ``row_indices`` selects the rows to count and must be sorted by label.
    """
    unique_labels, offsets, row_counts = np.unique(
        labels[row_indices], return_index=True, return_counts=True
    )
    pixel_counts = np.zeros((len(unique_labels), 8 * bits.shape[1]), dtype=np.int64)
    for counts, label_rows in zip(pixel_counts, np.split(row_indices, offsets[1:])):
        for start in range(0, len(label_rows), _UNPACK_BATCH_ROWS):
            batch = bits[label_rows[start : start + _UNPACK_BATCH_ROWS]]
            counts += np.unpackbits(batch, axis=1, bitorder="little").sum(
                axis=0, dtype=np.uint16
            )
    return _Counts(unique_labels, row_counts, pixel_counts)


def _build_node(path: str, counts: _Counts, max_depth: int) -> _Node:
    labels, row_counts, pixel_counts = counts
    pixel = (
        _best_split_pixel(row_counts, pixel_counts)
        if len(path) < max_depth and len(labels) > 1
        else None
    )
    return _Node(
        path, pixel, row_counts.sum(), labels[row_counts.argmax()], row_counts.max()
    )


def _best_split_pixel(row_counts: np.ndarray, pixel_counts: np.ndarray) -> int | None:
    child_label_counts = np.stack(
        [pixel_counts, row_counts[:, None] - pixel_counts]
    ).astype(np.float64)
    child_sizes = child_label_counts.sum(axis=1)
    purity = np.square(child_label_counts).sum(axis=1) / np.maximum(child_sizes, 1)
    impurity = 1 - purity.sum(axis=0) / row_counts.sum()
    impurity[child_sizes.min(axis=0) == 0] = np.inf
    min_impurity = impurity.min()
    if (
        1 - np.square(row_counts / row_counts.sum()).sum() - min_impurity
        <= IMPURITY_TOLERANCE
    ):
        return None
    return int(np.argmax(impurity <= min_impurity + IMPURITY_TOLERANCE))


def _grow_subtree(
    path: str, batches: Iterable[pa.RecordBatch], max_depth: int
) -> Iterator[_Node]:
    """Build a subtree depth-first. Nodes hold only row indices into the shared bit-packed data."""
    labels, bits, row_indices = _batches_to_arrays(batches)
    stack = [(path, row_indices)]
    while stack:
        path, row_indices = stack.pop()
        node = _build_node(path, _count_by_label(labels, bits, row_indices), max_depth)
        yield node
        if node.pixel is not None:
            goes_right = (bits[row_indices, node.pixel // 8] >> node.pixel % 8) & 1 == 1
            stack += [
                (path + "R", row_indices[goes_right]),
                (path + "L", row_indices[~goes_right]),
            ]
