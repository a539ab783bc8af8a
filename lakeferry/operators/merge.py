"""Keyed merges: latest row per key, upserts and change-extract application.

Winners are picked with ``max`` over a struct whose leading fields are the
ordering columns.  ``max`` is a partial aggregate, so a hot key is reduced on
the map side and never gathered into one task, unlike a window function
partitioned by the key.  Struct comparison orders nulls lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _epoch_ntz():
    """Midnight of 1970-01-01 as a wall-clock timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Remaining ties are broken by the full row, so the choice is deterministic.
    """
    payload = [c for c in df.columns if c not in keys]
    top = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], F.struct(*payload).alias("__row")))
    best = df.groupBy(*keys).agg(top.alias("__top"))
    return best.select(*keys, *[F.col(f"__top.__row.`{c}`").alias(c) for c in payload]).select(*df.columns)


def _descending(c: Column, kind: str) -> Column:
    """A key whose ascending order is the descending order of ``c``, nulls last.

    ``max`` over a struct ranks nulls lowest; this mirrors it for ``min``.
    """
    value = -F.timestamp_diff("MICROSECOND", _epoch_ntz(), c.cast("timestamp_ntz")) if kind == "ts" else -c
    return F.struct(c.isNull().alias("null"), value.alias("value"))


def unique_winner_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[tuple[str, str]],
    value_cols: Sequence[str],
    what: str = "update",
) -> DataFrame:
    """One row per key with the greatest ``order``; distinct rows tying at the top fail.

    ``order`` lists ``(column, kind)`` with kind ``"ts"`` (a timestamp) or
    ``"num"``.  Exact copies count once.  One aggregation computes both the
    greatest and the smallest row among those with the top order values; they
    differ only when distinct rows tie, and then the job raises an error.
    """
    row = F.struct(*[F.col(c) for c in value_cols]).alias("__row")
    hi = F.max(F.struct(*[F.col(c).alias(f"__o{i}") for i, (c, _) in enumerate(order)], row))
    neg = [_descending(F.col(c), kind).alias(f"__o{i}") for i, (c, kind) in enumerate(order)]
    lo = F.min(F.struct(*neg, row))
    agg = df.groupBy(key).agg(hi.alias("__hi"), lo.alias("__lo"))
    tie = ~F.col("__hi.__row").eqNullSafe(F.col("__lo.__row"))
    message = F.concat(F.lit(f"distinct {what} rows tie for {key} "), F.col(key).cast("string"))
    # The key itself carries the check, so the optimizer can neither prune
    # nor fold it away: every output row evaluates it.
    checked_key = F.when(tie, F.raise_error(message)).otherwise(F.col(key)).cast(df.schema[key].dataType)
    return agg.select(
        checked_key.alias(key),
        *[F.col(f"__hi.__o{i}").alias(c) for i, (c, _) in enumerate(order)],
        *[F.col(f"__hi.__row.`{c}`").alias(c) for c in value_cols],
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows whose key matches an update and insert the other updates.

    The updates must be unique and non-null per key (see
    ``validate_unique_keys``); then rerunning the upsert changes nothing.
    """
    cols = target.columns
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``n_null_keys`` and ``n_repeated_keys`` (rows beyond the first per key)."""
    k = [F.col(c) for c in keys]
    any_null = F.greatest(*[c.isNull() for c in k]) if len(k) > 1 else k[0].isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("__n"))), F.lit(0)).alias("n_null_keys"),
        F.coalesce(F.sum(F.when(~any_null & (F.col("__n") > 1), F.col("__n") - 1)), F.lit(0)).alias("n_repeated_keys"),
    )


def validate_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when any key is null or repeated (runs one aggregation)."""
    r = key_violations(df, keys).first()
    if r["n_null_keys"] or r["n_repeated_keys"]:
        raise ValueError(f"updates have {r['n_null_keys']} null and {r['n_repeated_keys']} repeated keys on {list(keys)}")
