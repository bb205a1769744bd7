"""Correlations between all columns of a wide frame of bounded length."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns in a block; a task compares the columns of two blocks.
BLOCK = 24


def average_ranks(values: np.ndarray) -> np.ndarray:
    """Rank of each value from 1, equal values sharing their mean rank."""
    _, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts - 1) / 2)[place]


def correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    """Pearson correlation; None below two rows or where a side is constant."""
    if len(x) < 2 or x.min() == x.max() or y.min() == y.max():
        return None
    x, y = x - x.mean(), y - y.mean()
    size = np.sqrt((x @ x) * (y @ y))
    return float(np.clip(x @ y / size, -1, 1)) if size > 0 else None


def column_correlations(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson ``r`` and Spearman ``rho`` of every pair of numeric columns: ``i, j, n, r, rho`` with i < j.

    ``i`` and ``j`` are places in ``columns``; ``n`` counts the rows in which
    both have a value, and only these are compared.  A task holds two blocks of
    columns for all rows, so the frame must have a bounded number of rows.
    Ranks of a column are worked out once for all columns that lack the same rows.
    """
    blocks = [list(columns[k : k + BLOCK]) for k in range(0, len(columns), BLOCK)]
    pairs = [(a, b) for a in range(len(blocks)) for b in range(a, len(blocks))]
    schema = "i int, j int, n long, r double, rho double"
    if not pairs:
        return frame.sparkSession.createDataFrame([], schema)

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        a, b = key
        left, right = (np.stack(rows[side].to_numpy()).astype(float).T for side in ("left", "right"))
        present = {id(side): ~np.isnan(side) for side in (left, right)}
        ranks: dict[tuple, np.ndarray] = {}

        def ranked(side: np.ndarray, k: int, both: np.ndarray, lacking: bytes) -> np.ndarray:
            name = (side is left, k, lacking)
            if name not in ranks:
                ranks[name] = average_ranks(side[k][both])
            return ranks[name]

        out = []
        for i in range(len(left)):
            for j in range(i + 1 if a == b else 0, len(right)):
                rows_i, rows_j = present[id(left)][i], present[id(right)][j]
                both = rows_i & rows_j
                x, y, lacking = left[i][both], right[j][both], np.packbits(both).tobytes()
                rho = None if (r := correlation(x, y)) is None else correlation(ranked(left, i, both, lacking), ranked(right, j, both, lacking))
                out.append((a * BLOCK + i, b * BLOCK + j, len(x), r, rho))
        return pd.DataFrame(out, columns=["i", "j", "n", "r", "rho"])

    def block(k: int):
        return F.array(*(F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))) for c in blocks[k]))

    dealt = F.explode(F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), block(a).alias("left"), block(b).alias("right")) for a, b in pairs)))
    return frame.select(dealt.alias("x")).select("x.*").groupBy("a", "b").applyInPandas(compare, schema)
