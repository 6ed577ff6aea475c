"""SHA-256 digests of texts that span multiple rows, such as the turns of a conversation.

SHA-256 is sequential, so all rows of a group must go through one task. They are sorted with Spark's
external sort and hashed incrementally, so a group is never materialised in memory or in one row.
"""

import hashlib
from collections.abc import Iterator, Mapping
from itertools import groupby, islice
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from modelyard.llm.texts import text_or_empty

_GROUPS_PER_BATCH = 10_000


def digest_groups(
    df: DataFrame,
    key: str,
    order_by: str,
    *,
    texts: Mapping[str, Column],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Group by ``key`` and return hex digests of the concatenated ``texts`` and sums of ``counts``.

    Texts are concatenated in ``order_by`` order, which must be unique within a group. Null keys
    form their own group, null texts are treated as empty and null counts as 0.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key, order_by)
    parts_df = sorted_df.select(
        key,
        *(text_or_empty(text).alias(name) for name, text in texts.items()),
        *(
            F.zeroifnull(count.cast("long")).alias(name)
            for name, count in counts.items()
        ),
    )
    schema = to_arrow_schema(parts_df.schema)
    n_texts = len(texts)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        groups = (
            _digest_group(group, n_texts) for _, group in groupby(rows, itemgetter(0))
        )
        while chunk := list(islice(groups, _GROUPS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    return parts_df.mapInArrow(digest_partition, parts_df.schema)


def _digest_group(rows: Iterator[tuple], n_texts: int) -> tuple:
    """Reduce one group's ``(key, *texts, *counts)`` rows to ``(key, *digests, *sums)``."""
    key, *values = next(rows)
    hashers = [hashlib.sha256(text.encode()) for text in values[:n_texts]]
    sums = values[n_texts:]
    for _, *values in rows:
        for hasher, text in zip(hashers, values):
            hasher.update(text.encode())
        sums = list(map(add, sums, values[n_texts:]))
    return key, *(hasher.hexdigest() for hasher in hashers), *sums
