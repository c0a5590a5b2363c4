"""Keyed, reproducible randomness.

Spark's seeded ``sample`` and ``randomSplit`` depend on partitioning and row
order, so the same seed can give other rows on another cluster. Here the
random draw of a row is a function of its key only: u is the integer value of
the first 8 hex digits of md5(prefix || key), uniform on [0, 2^32).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_u32(prefix: str, key: Column) -> Column:
    """u(prefix) for each key, as a bigint in [0, 2^32)."""
    digest = F.md5(F.concat(F.lit(prefix), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def poisson_thresholds(mean: float) -> list[float]:
    """Poisson CDF values F(0), F(1), ... that a draw x = u / 2^32 can reach:
    those not above the largest draw, (2^32 - 1) / 2^32."""
    top = (TWO_POW_32 - 1) / TWO_POW_32
    out = []
    term = math.exp(-mean)
    cdf = 0.0
    j = 0
    while True:
        cdf += term
        if cdf > top:
            break
        out.append(cdf)
        j += 1
        term = term * mean / j
    return out


def poisson_copies(u: Column, mean: float) -> Column:
    """Number of copies k = #{j >= 0 : F(j) <= u / 2^32}, a Poisson(mean)
    draw determined by u."""
    x = u.cast("double") / F.lit(TWO_POW_32)
    thresholds = F.array(*[F.lit(t) for t in poisson_thresholds(mean)])
    return F.size(F.filter(thresholds, lambda t: t <= x)).cast("int")
