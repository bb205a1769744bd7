"""Register jobs on small hand-written rows, and correlations against pandas."""

import math
import random

import numpy as np
import pandas as pd

from statgrid.operators.correlate import column_correlations


def test_column_correlations_match_pandas(spark):
    rng = random.Random(4)
    data = pd.DataFrame({f"c.{k}": [rng.choice([None, 1.0, 2.0, 3.0, rng.random()]) if k % 5 else float(i // 40) for i in range(80)] for k in range(30)})
    data["constant"] = 2.0
    data["never"] = [None] * 80
    data["once"] = [1.0] + [None] * 79
    frame = spark.createDataFrame([tuple(None if v is None or math.isnan(v) else float(v) for v in row) for row in data.to_numpy(dtype=float)], ", ".join(f"`{c}` double" for c in data))
    got = {(r.i, r.j): r for r in column_correlations(frame, list(data)).collect()}
    assert len(got) == 33 * 32 // 2
    data = data.astype(float)
    for (i, j), r in got.items():
        both = data.iloc[:, [i, j]].dropna()
        assert r.n == len(both)
        if len(both) < 2 or both.nunique().min() < 2:
            assert r.r is None and r.rho is None
        else:
            assert np.isclose(r.r, both.corr().iloc[0, 1]) and np.isclose(r.rho, both.rank().corr().iloc[0, 1])
