"""Reproducible pseudo-random draws as column expressions.

``rand(seed)`` depends on how rows are partitioned, so it changes with the
cluster size. These draws hash the row's own key instead, so they are the
same on any partitioning and can be reproduced in SQL engines with ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_NULL_TOKEN = "∅"


def key_hash(salt: str, *keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Integer in [0, 2^32): the first 8 hex digits of md5('<seed>|<salt>|<k1>|<k2>...').

    Null keys hash as a fixed token, so they still get a stable draw.
    """
    parts = [F.lit(str(seed)), F.lit(salt)]
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        parts.append(F.coalesce(c.cast("string"), F.lit(_NULL_TOKEN)))
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform(salt: str, *keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """A reproducible draw uniform on [0, 1)."""
    return key_hash(salt, *keys, seed=seed) / F.lit(4294967296.0)


def pick(salt: str, options: list[str], *keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """A reproducible uniform choice among ``options``."""
    idx = (key_hash(salt, *keys, seed=seed) % F.lit(len(options))).cast("int") + F.lit(1)
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx)
