"""Keyed uniform draws.

`uniform(seed, purpose, *keys)` is a number in [0, 1) computed from the
MD5 digest of the colon-joined seed, purpose and key values: the first 13 hex
digits read as an integer, divided by 2^52. A draw depends only on its
arguments, never on partitioning, task order or retries, so splits, samples
and synthetic rows come out the same however the data are laid out, and an
executor that is lost and re-run produces the same rows again. Any engine with
MD5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 52)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Uniform draw in [0, 1) keyed by seed, purpose and the key columns."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").cast("double") / F.lit(_SCALE)


def uniform_sql(seed: int, purpose: str, *key_sql: str) -> str:
    """The same draw as a DuckDB expression over SQL key expressions."""
    joined = " || ':' || ".join([f"'{seed}'", f"'{purpose}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sql])
    return f"(CAST(('0x' || substr(md5({joined}), 1, 13)) AS UBIGINT)::DOUBLE / 4503599627370496.0)"
