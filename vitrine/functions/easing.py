"""Easing of extreme values, used by scoring rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import col_

EASE_METHODS = ("sqrt", "log")


def ease(x: Column | str, method: str = "sqrt", asymmetric: bool = False) -> Column:
    """sign(x) * f(|x|), f being sqrt or ln(1 + .).

    With ``asymmetric``, negative values are penalised harder: 1 - exp(-x).
    Null stays null.
    """
    if method not in EASE_METHODS:
        raise ValueError(f"Method {method} is not valid")
    x = col_(x)
    mag = F.sqrt(F.abs(x)) if method == "sqrt" else F.log1p(F.abs(x))
    out = F.signum(x) * mag
    if asymmetric:
        out = F.when(x < 0, F.lit(1.0) - F.exp(-x)).otherwise(out)
    return out
