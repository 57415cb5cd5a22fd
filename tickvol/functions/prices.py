"""Column expressions for order-book prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def wap(bid_price: str, ask_price: str, bid_size: str, ask_size: str) -> Column:
    """Weighted average price: each price weighted by the opposite side's size.

    ``(bid_price * ask_size + ask_price * bid_size) / (bid_size + ask_size)``.
    Sizes are widened to BIGINT before they are added, so sizes near 2^31 do
    not overflow. NULL if an input is NULL (or NaN) or the size total is 0.
    """
    bp, ap = nan_to_null(bid_price), nan_to_null(ask_price)
    bs, a_s = F.col(bid_size).cast("long"), F.col(ask_size).cast("long")
    total = bs + a_s
    numerator = bp * a_s.cast("double") + ap * bs.cast("double")
    return F.when(total != 0, numerator / total.cast("double"))


def wap_level(level: int) -> Column:
    """The WAP of book level 1 or 2 from the standard snapshot columns."""
    return wap(f"bid_price{level}", f"ask_price{level}", f"bid_size{level}", f"ask_size{level}")


def log_price(price: Column | str) -> Column:
    """Natural log of a price; NULL when the price is NULL or not positive.

    A NULL log price turns the return into and out of that snapshot into 0.
    """
    p = F.col(price) if isinstance(price, str) else price
    return F.when(p > 0, F.log(p))


def row_id(stock_id: str = "stock_id", time_id: str = "time_id") -> Column:
    """The bucket's text key ``<stock_id>-<time_id>`` in plain decimal."""
    return F.concat_ws("-", F.col(stock_id).cast("string"), F.col(time_id).cast("string"))
