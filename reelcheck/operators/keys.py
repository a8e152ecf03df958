"""Join helpers shared by the operators.

All lookups in this package are left equi-joins whose right side is unique per
key. Two things keep them safe at scale:

* ``spread_key`` gives rows that cannot match (NULL or empty key) a distinct
  sentinel derived from the row itself. Sentinels start with a space, which no
  normalised key can, so they never match, and the rows no longer pile up in
  the single shuffle partition that NULL hashes to.
* ``left_join`` adds the scope columns (for example ``server``) to the join
  keys, so per-server matching is the same plan with a wider key.

Hot keys that are real (one channel file that holds a large share of all
copies) are left to adaptive execution's skew-join split; the right side is
unique per key, so a hot key never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOAD_ORDER = "load_order"


def spread_key(key: Column, valid: Column | None = None, salt: Column | None = None) -> Column:
    """``key`` where it can match, else a per-row sentinel that matches nothing."""
    ok = key.isNotNull() if valid is None else (key.isNotNull() & valid)
    salt = F.xxhash64(F.col(LOAD_ORDER)) if salt is None else salt
    return F.when(ok, key).otherwise(F.concat(F.lit(" "), salt.cast("string")))


def left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Left join on ``left_key == right_key`` and equal scope columns.

    Column names other than the scope must already differ between the sides.
    """
    renamed = right
    conds = []
    for s in scope:
        renamed = renamed.withColumnRenamed(s, f"_scope_{s}")
        conds.append(F.col(s) == F.col(f"_scope_{s}"))
    conds.append(F.col(left_key) == F.col(right_key))
    cond = reduce(lambda a, b: a & b, conds)
    return left.join(renamed, cond, "left").drop(*[f"_scope_{s}" for s in scope])


def prefixed(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column except ``keep`` with ``prefix``."""
    return df.select(
        *[F.col(c) if c in keep else F.col(c).alias(prefix + c) for c in df.columns]
    )
