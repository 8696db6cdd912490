"""Per-key state functions for ``applyInPandasWithState``.

These are the only places where Python keeps state between micro-batches. Each function sees
one key's new rows as pandas frames and its stored state, and returns output rows; Spark stores
the state in its checkpointed state store, so a restart neither loses nor repeats work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import types as T

from starforge.session import ship_with_tasks

ship_with_tasks(__name__)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("collision_id", T.LongType()),
        T.StructField("update_seq", T.LongType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("persons_killed", T.LongType()),
    ]
)
ALERT_STATE = T.StructType([T.StructField("alerted_seq", T.LongType())])

WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("messages", T.LongType()),
        T.StructField("collisions", T.LongType()),
    ]
)
WINDOW_STATE = T.StructType(
    [
        T.StructField("seqs", T.ArrayType(T.LongType())),
        T.StructField("ids", T.ArrayType(T.StringType())),
    ]
)


def first_fatal_alert(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit one alert per crash: its fatal image with the smallest ``update_seq``, once."""
    if state.exists:
        return
    (cid,) = key
    frame = pd.concat(list(batches), ignore_index=True)
    first = frame.sort_values("update_seq").iloc[0]
    state.update((int(first["update_seq"]),))
    yield pd.DataFrame(
        [[cid, int(first["update_seq"]), first["delivered_at"], int(first["number_of_persons_killed"])]],
        columns=ALERT_SCHEMA.fieldNames(),
    )


def window_distinct_counts(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Exact distinct messages and crash ids of one arrival window, updated per micro-batch."""
    (start,) = key
    seqs: set = set()
    ids: set = set()
    if state.exists:
        seqs = set(state.get[0] or [])
        ids = set(state.get[1] or [])
    for frame in batches:
        seqs.update(int(s) for s in frame["update_seq"])
        ids.update(x for x in frame["collision_id"] if x is not None and not pd.isna(x))
    state.update((sorted(seqs), sorted(ids)))
    yield pd.DataFrame([[start, len(seqs), len(ids)]], columns=WINDOW_COUNT_SCHEMA.fieldNames())

