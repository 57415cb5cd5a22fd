"""Aggregate expressions for regression metrics.

All of them skip rows where the label or the prediction is NULL. They are
plain aggregate expressions, so one ``groupBy(...).agg(...)`` scores every
group (a stock, a split, a fold) in a single pass with map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
EPSILON_R2 = 1e-7
MAPE_FLOOR = 1e-7


def _pair(y: str, p: str) -> tuple[Column, Column]:
    both = F.col(y).isNotNull() & F.col(p).isNotNull()
    return F.when(both, F.col(y)), F.when(both, F.col(p))


def rmspe(y: str = "target", p: str = "prediction", weight: str | None = None) -> Column:
    """``sqrt(mean(((p - y) / y)^2))`` as a fraction.

    A term with ``y = 0`` and ``p = 0`` is skipped; any ``y = 0`` with
    ``p != 0`` makes the score positive infinity; NULL when no term remains.
    With ``weight`` each row counts as that many identical rows.
    """
    yy, pp = _pair(y, p)
    term = F.when(yy != 0, F.pow((pp - yy) / yy, 2))
    w = F.col(weight) if weight else F.lit(1.0)
    blow_up = F.count_if((yy == 0) & (pp != 0) & (w > 0)) > 0
    mean = F.sum(w * term) / F.sum(F.when(term.isNotNull(), w))
    return F.when(blow_up, F.lit(INF)).otherwise(F.sqrt(mean))


def mae(y: str = "target", p: str = "prediction") -> Column:
    yy, pp = _pair(y, p)
    return F.avg(F.abs(yy - pp))


def mse(y: str = "target", p: str = "prediction") -> Column:
    yy, pp = _pair(y, p)
    return F.avg(F.pow(yy - pp, 2))


def _ss_res(y: str, p: str) -> Column:
    yy, pp = _pair(y, p)
    return F.sum(F.pow(yy - pp, 2))


def _ss_tot(y: str, p: str) -> Column:
    yy, _ = _pair(y, p)
    return F.var_pop(yy) * F.count(yy)


def r2(y: str = "target", p: str = "prediction") -> Column:
    """``1 - SS_res / SS_tot``; for a constant label 1 if the fit is perfect, else 0."""
    res, tot = _ss_res(y, p), _ss_tot(y, p)
    yy, _ = _pair(y, p)
    return (
        F.when(tot.isNull(), F.lit(None).cast("double"))
        .when(F.min(yy) == F.max(yy), F.when(res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - res / tot)
    )


def r2_epsilon(y: str = "target", p: str = "prediction") -> Column:
    """``1 - SS_res / (SS_tot + 1e-7)`` over the whole group."""
    return 1 - _ss_res(y, p) / (_ss_tot(y, p) + F.lit(EPSILON_R2))


def mape(y: str = "target", p: str = "prediction") -> Column:
    """``100 * mean(|y - p| / max(|y|, 1e-7))``, in percent."""
    yy, pp = _pair(y, p)
    return 100 * F.avg(F.abs(yy - pp) / F.greatest(F.abs(yy), F.lit(MAPE_FLOOR)))


ALL = {"mae": mae, "mse": mse, "r2": r2, "r2_epsilon": r2_epsilon, "rmspe": rmspe, "mape": mape}
