"""Stateful streaming operators for deduplication and changelog generation.

Spark's stateful operators shuffle every input row by key. Both operators here deduplicate each
Arrow batch before the shuffle, so that a hot key does not overload a single task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Consecutive IDs share one state entry (a page), so Python is called per page rather than per ID.
# A page holds at most 2**PAGE_BITS IDs, regardless of how they are distributed.
PAGE_BITS = 9

_ENTRY_COLUMNS = ["id", "rank", "tiebreak", "payload"]
_PAGE_STATE_SCHEMA = (
    "id array<long>, rank array<long>, tiebreak array<long>, payload array<string>"
)
_MIN_RANK = -(2**63)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by a non-null ``key``, assuming rows with the same key are identical."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def to_changelog(
    stream_df: DataFrame,
    *,
    key: str,
    rank: Column,
    tiebreak: str,
    values: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Convert a stream of versioned rows into a signed changelog that can be summed.

    For each ``scope`` and ``key``, the current version has the highest ``rank`` (nulls lowest),
    then the highest ``tiebreak``. All must be integers. An update emits the new ``values`` with
    ``sign`` 1 and retracts the previous ones with -1. Stale and duplicate versions emit nothing.
    """
    payload_schema = stream_df.select(*values).schema
    entries_df = stream_df.select(
        *scope,
        F.col(key).cast("long").alias("id"),
        F.coalesce(rank.cast("long"), F.lit(_MIN_RANK)).alias("rank"),
        F.col(tiebreak).cast("long").alias("tiebreak"),
        # Serialize to JSON so that nullable 64-bit values do not lose precision in pandas.
        F.to_json(F.struct(*values)).alias("payload"),
    )

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_get_latest_entries(batch, [*scope, "id"]) for batch in batches)

    changelog_df = (
        entries_df.mapInPandas(deduplicate_batches, entries_df.schema)
        .withColumn("page", F.shiftright("id", PAGE_BITS))
        .groupBy(*scope, "page")
        .applyInPandasWithState(
            _update_page,
            outputStructType="payload string, sign int",
            stateStructType=_PAGE_STATE_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    return changelog_df.select(
        F.from_json("payload", payload_schema).alias("row"), "sign"
    ).select("row.*", "sign")


def _get_latest_entries(entries: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    return entries.sort_values(["rank", "tiebreak"]).drop_duplicates(key, keep="last")


def _update_page(
    _page: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_entries = (
        pd.DataFrame(dict(zip(_ENTRY_COLUMNS, state.get))) if state.exists else None
    )
    latest_entries = previous_entries
    for batch in arrivals:
        latest_entries = _get_latest_entries(
            pd.concat([latest_entries, batch[_ENTRY_COLUMNS]]), ["id"]
        )
    state.update(tuple(latest_entries[column].tolist() for column in _ENTRY_COLUMNS))

    changes = latest_entries.assign(sign=1)
    if previous_entries is not None:
        signed_entries = pd.concat([changes, previous_entries.assign(sign=-1)])
        changes = signed_entries.drop_duplicates(["id", "payload"], keep=False)
    yield changes[["payload", "sign"]]
