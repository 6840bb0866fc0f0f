"""Incremental loads: watermarks and the ways a batch meets a stored table.

All operators are pure DataFrame transforms; the caller writes the result as the
table's next version (see `lumbung.sources.store`).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.functions.literals import ntz
from lumbung.operators.dedupe import latest_per_key

EPOCH = _dt.datetime(1970, 1, 1)


def watermark(target: DataFrame | None, col: str) -> _dt.datetime:
    """Greatest `col` in the stored table; 1970-01-01 when it is absent or empty.

    One scalar aggregate; Parquet min/max statistics keep it cheap.
    """
    if target is None:
        return EPOCH
    value = target.agg(F.max(col)).first()[0]
    return EPOCH if value is None else value


def rows_after_watermark(
    batch: DataFrame, col: str | Column, mark: _dt.datetime, inclusive: bool = False
) -> DataFrame:
    """Keeps batch rows strictly after the watermark (or at it, if `inclusive`); NULL times drop."""
    c = F.col(col) if isinstance(col, str) else col
    return batch.where(c >= ntz(mark) if inclusive else c > ntz(mark))


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows replace stored rows with the same key; other batch rows are inserted.

    The stored rows that survive are those whose key the batch lacks (a left anti
    join on the key), so the batch is expected to be unique on the key. Keys
    compare with `=`, so NULL keys never replace anything.
    """
    if target is None:
        return batch
    keep = target.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    return keep.unionByName(batch, allowMissingColumns=True)


def replace_matching(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Removes stored rows whose key occurs in the batch, then appends every batch row.

    For tables without a unique key (tickets): repeats within the batch are kept.
    """
    return upsert(target, batch, keys)


def upsert_ranked(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """A batch row replaces the stored row of its key only if it ranks first under `order`.

    The result is the first row per key over stored and batch rows together, so
    the operator is idempotent (replaying a batch changes nothing) and does not
    depend on the order in which batches arrive. Stored rows whose key is absent
    from the batch pass through without being ranked again.
    """
    if target is None:
        return latest_per_key(batch, keys, order)
    batch_keys = batch.select(*keys).distinct()
    untouched = target.join(batch_keys, list(keys), "left_anti")
    contested = target.join(batch_keys, list(keys), "left_semi").unionByName(
        batch, allowMissingColumns=True
    )
    return untouched.unionByName(latest_per_key(contested, keys, order), allowMissingColumns=True)


def insert_if_absent(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Appends batch rows whose key is not stored yet; a stored row always wins.

    Within the batch the first row per key under `order` is the one offered
    first. Rows with a NULL key are never stored.
    """
    offered = latest_per_key(batch.dropna(subset=list(keys)), keys, order)
    if target is None:
        return offered
    fresh = offered.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh)


def upsert_new_columns(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`upsert` that lets the batch bring new columns.

    The stored table gains every new batch column (old rows get NULL) and keeps all
    of its own; stored columns come first, in their order.
    """
    if target is None:
        return batch
    merged = upsert(target, batch, keys)
    ordered = target.columns + [c for c in batch.columns if c not in target.columns]
    return merged.select(*ordered)


def append(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored rows followed by every batch row."""
    return batch if target is None else target.unionByName(batch, allowMissingColumns=True)
