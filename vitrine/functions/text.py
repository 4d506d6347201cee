"""Column -> Column helpers for the French text the site writes.

Everything here is a built-in Spark expression, so it stays inside
whole-stage codegen and never enters a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (NBSP included), as Python's str.strip/split see it.
_EDGE_WS = r"(?U)^\s+|\s+$"
_RUN_WS = r"(?U)\s+"

# A plain decimal: optional sign, digits with an optional fraction. Rejects
# exponents, 'NaN', 'Infinity' and anything holding letters or inner spaces.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner runs stay."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def plain_decimal(c: Column | str) -> Column:
    """Read text as a double only when it is a plain decimal number, else null."""
    c = col_(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def plain_integer(c: Column | str) -> Column:
    """Read text as an int only when it is a plain integer, else null."""
    c = col_(c)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("int"))


def loose_decimal(c: Column | str) -> Column:
    """Plain decimal after stripping white space at both ends."""
    return plain_decimal(strip_ws(c))


def loose_integer(c: Column | str) -> Column:
    """Plain integer after stripping white space at both ends."""
    return plain_integer(strip_ws(c))


def token(c: Column | str, i: int) -> Column:
    """Zero-based white-space token of a text (Python ``split()`` semantics)."""
    parts = F.split(strip_ws(c), _RUN_WS)
    return F.get(parts, i)


def parse_price(c: Column | str) -> Column:
    """'1 299,90€' -> 1299.9.

    Strip every euro sign at both ends, drop ordinary spaces (U+0020) anywhere,
    turn the decimal comma into a dot and read a plain decimal. A no-break
    space or letters leave the text unreadable, which gives null.
    """
    t = F.btrim(col_(c), F.lit("€"))
    t = F.translate(F.replace(t, F.lit(" "), F.lit("")), ",", ".")
    return plain_decimal(t)


def clean_label(c: Column | str) -> Column:
    """Spec label: newline to space, then strip Unicode white space."""
    return strip_ws(F.translate(col_(c), "\n", " "))


def label_name(clean: Column | str) -> Column:
    """Normalised column name of a cleaned label.

    Lower case, space to '_', and '(', ')' and '.' removed. Accents, hyphens
    and apostrophes stay.
    """
    return F.translate(F.lower(col_(clean)), " ().", "_")


def clean_value(c: Column | str) -> Column:
    """Spec value: newline, no-break space and tab to space, then strip."""
    return strip_ws(F.translate(col_(c), "\n\u00a0\t", "   "))


def canonical_url(href: Column | str, root: str) -> Column:
    """Site root followed by the part of the link after its last '/'."""
    return F.concat(F.lit(root), F.substring_index(col_(href), "/", -1))
