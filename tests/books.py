"""Small hand-built books and a brute-force statement of the feature rules."""

from __future__ import annotations

import math

from tickvol import schemas

# Columns of the hand-worked book below, in order.
HAND_COLUMNS = [
    "stock_id", "time_id", "seconds_in_bucket", "bid_price1", "ask_price1", "bid_size1", "ask_size1",
    "bid_price2", "ask_price2", "bid_size2", "ask_size2",
]

# Made-up snapshots for the tests, with WAPs pinned to round numbers (1.0, 1.015, 1.1, 1.05, 1.2).
HAND_ROWS = [
    (0, 5, 0, 0.99, 1.01, 100, 100, 0.98, 1.02, 100, 100),
    (0, 5, 1, 1.00, 1.02, 300, 100, 0.99, 1.03, 100, 300),
    (0, 5, 7, 0.99, 1.01, 100, 100, 0.98, 1.02, 100, 100),
    (0, 11, 0, 1.09, 1.11, 100, 100, 1.08, 1.12, 100, 100),
    (0, 11, 3, 1.09, 1.11, 100, 100, 1.08, 1.12, 100, 100),
    (1, 5, 0, 1.99, 2.01, 50, 50, 1.98, 2.02, 50, 50),
    (2, 5, 0, 0.99, 1.01, 10, 10, 0.98, 1.02, 10, 10),
    (2, 5, 1, 0.99, 1.01, 0, 0, 1.03, 1.07, 10, 10),
    (2, 5, 2, 1.19, 1.21, 10, 10, 1.03, 1.07, 10, 10),
]


def hand_book(spark):
    rows = []
    for i, r in enumerate(HAND_ROWS):
        d = dict(zip(HAND_COLUMNS, r))
        d["seq"] = i + 1
        rows.append(tuple(d[f.name] for f in schemas.BOOK.fields))
    return spark.createDataFrame(rows, schemas.BOOK)


def _wap(bp, ap, bs, a_s):
    if None in (bp, ap, bs, a_s) or any(isinstance(x, float) and math.isnan(x) for x in (bp, ap)):
        return None
    total = bs + a_s
    if total == 0:
        return None
    return (bp * a_s + ap * bs) / total


def _log(w):
    return math.log(w) if w is not None and w > 0 else None


def brute_force_features(rows: list[dict], scope: str = "stock") -> dict[tuple[int, int], tuple[float, float]]:
    """Features by the plain rules: sort each stock's snapshots, difference log-WAPs, sum squares."""
    out: dict[tuple[int, int], list[float]] = {}
    by_stock: dict[int, list[dict]] = {}
    for r in rows:
        by_stock.setdefault(r["stock_id"], []).append(r)
    for stock, snaps in by_stock.items():
        snaps.sort(key=lambda r: (r["time_id"], r["seconds_in_bucket"], r["seq"]))
        prev = {1: None, 2: None}
        prev_bucket = None
        for r in snaps:
            key = (stock, r["time_id"])
            acc = out.setdefault(key, [0.0, 0.0])
            for k in (1, 2):
                lw = _log(_wap(r[f"bid_price{k}"], r[f"ask_price{k}"], r[f"bid_size{k}"], r[f"ask_size{k}"]))
                p = prev[k] if (scope == "stock" or prev_bucket == r["time_id"]) else None
                ret = lw - p if lw is not None and p is not None else 0.0
                acc[k - 1] += ret * ret
                prev[k] = lw
            prev_bucket = r["time_id"]
    return {k: (math.sqrt(v[0]), math.sqrt(v[1])) for k, v in out.items()}
