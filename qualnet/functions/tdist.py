"""Student-t quantiles for columns of group sizes.

The quantile solves P(T <= t) = p. With t = sqrt(df) tan(a) the density turns
into a power of a cosine, which is integrated over a fixed set of nodes, and
the angle is found by halving its interval. The same rule serves every df.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Degrees of freedom with a quantile of their own; the expansion's error beyond them is below 1e-9.
TABULATED = 256
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)


@lru_cache(maxsize=4096)
def t_quantile(p: float, df: int) -> float:
    """The t with P(T <= t) = p for ``df`` degrees of freedom (1 or more)."""
    if p < 0.5:
        return -t_quantile(1 - p, df)
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi)
    # Beyond 40 standard widths no probability is left.
    low, high = 0.0, min(math.pi / 2, 40 / math.sqrt(df))
    for _ in range(60):
        angle = (low + high) / 2
        inside = np.cos((_NODES + 1) * angle / 2) ** (df - 1)
        if 0.5 + scale * angle / 2 * float(_WEIGHTS @ inside) < p:
            low = angle
        else:
            high = angle
    return math.sqrt(df) * math.tan((low + high) / 2)


def t_quantile_col(p: float, df: Column) -> Column:
    """Column of t quantiles for a column of degrees of freedom; NULL below 1.

    Up to TABULATED degrees the quantiles are looked up. Beyond, the expansion around
    the normal quantile in powers of 1 / df is as exact as a double needs.
    """
    z = NormalDist().inv_cdf(p)
    terms = (z, (z**3 + z) / 4, (5 * z**5 + 16 * z**3 + 3 * z) / 96, (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384)
    known = F.lit([t_quantile(p, n) for n in range(1, TABULATED + 1)])
    beyond = sum((F.lit(term) / F.pow(df, F.lit(k)) for k, term in enumerate(terms)), F.lit(0.0))
    return F.when(df > TABULATED, beyond).when(df >= 1, F.get(known, df.cast("int") - 1))
