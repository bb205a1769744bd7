"""The in-row Spark cleaning equals a plain-Python version of the same rules on the sample uploads."""

import re

import pandas as pd

from statgrid.plans import ingest

SPLIT = re.compile(r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
NUMBER = re.compile(r"[+-]?\d+(\.\d+)?")


def _marker(line):
    lo = line.lower()
    return (
        '"he provider"' in lo
        or '"ukprn"' in lo
        or '"academic year"' in lo
        or ("provider" in lo and ("ukprn" in lo or "code" in lo))
    )


def clean(body):
    body = re.sub("^\ufeff+", "", body or "")
    lines = re.split(r"\r?\n", body)
    n = len(lines) - (1 if len(lines) > 1 and lines[-1] == "" else 0)
    if lines[0].startswith("#METADATA:"):
        hl = 2
    else:
        hl = next((i + 1 for i, line in enumerate(lines) if _marker(line)), None)
        if hl is None:
            hl = next(
                (
                    i + 1
                    for i, line in enumerate(lines)
                    if i >= 6 and "," in line and '"' in line and len(SPLIT.split(line)) >= 3
                ),
                None,
            )
        if hl is None:
            hl = 11
    if hl > n:
        return []
    header = [c.strip('" ') for c in SPLIT.split(lines[hl - 1])]
    rows = []
    for line in lines[hl:n]:
        if not line.strip():
            continue
        cells = [c.strip('" ') or None for c in SPLIT.split(line)]
        if len(cells) > len(header):
            continue
        rows.append(cells + [None] * (len(header) - len(cells)))
    keep = [i for i, h in enumerate(header) if "UKPRN" not in h and "Code" not in h]
    names = [header[i] for i in keep]
    rows = [[r[i] for i in keep] for r in rows]
    for prefix in ("Total", "Grand Total", "Source:"):
        if rows and rows[-1] and rows[-1][0] is not None and rows[-1][0].startswith(prefix):
            rows.pop()
    rows = [r for r in rows if any(c is not None for c in r)]
    keep2 = [j for j in range(len(names)) if any(r[j] is not None for r in rows)]
    names = [names[j] for j in keep2]
    rows = [[r[j] for j in keep2] for r in rows]
    unique, seen = [], set()
    for r in rows:
        if tuple(r) not in seen:
            seen.add(tuple(r))
            unique.append(r)
    pidx = next((j for j, nm in enumerate(names) if re.search("institution|provider|university|college", nm.lower())), 0)
    out = []
    for i, r in enumerate(unique, 1):
        for j, v in enumerate(r):
            if j != pidx and v is not None:
                s = v.replace(",", "")
                out.append((i, r[pidx], names[j], v, float(s) if NUMBER.fullmatch(s) else None))
    return out


def test_cells_equal_python_version(spark, data_root):
    raw = pd.read_parquet(f"{data_root}/sf0.001/raw_files.parquet")
    raw = raw.sort_values(["file_name", "uploaded_at", "file_id"]).groupby("file_name").tail(1)
    want = set()
    for name, body in zip(raw["file_name"], raw["body"]):
        for cell in clean(body):
            want.add((name, *cell))
    got = {tuple(r) for r in ingest.cells(spark, f"{data_root}/sf0.001", extra=()).collect()}
    assert len(want) > 0
    assert got == want
