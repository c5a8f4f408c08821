"""Status of a signal: the two status texts the service recognises.

The match is exact and case-sensitive: ``NaN``, ``none``, ``None `` and NULL
are neither functional nor failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status texts: "None" means the item works, "Nan" means it failed.
FUNCTIONAL = "None"
FAILED = "Nan"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_functional(detected: str | Column = "id_detected") -> Column:
    """True when the status is exactly ``None``; never NULL."""
    return _col(detected).eqNullSafe(F.lit(FUNCTIONAL))


def is_failed(detected: str | Column = "id_detected") -> Column:
    """True when the status is exactly ``Nan``; never NULL."""
    return _col(detected).eqNullSafe(F.lit(FAILED))


def is_recognised(detected: str | Column = "id_detected") -> Column:
    """True for either recognised status; never NULL."""
    return is_functional(detected) | is_failed(detected)


def classify_status(detected: str | Column = "id_detected") -> Column:
    """``'functional'``, ``'failed'`` or NULL for any other status."""
    return F.when(is_functional(detected), F.lit("functional")).when(
        is_failed(detected), F.lit("failed")
    )


def functional_count(detected: str | Column = "id_detected") -> Column:
    """Aggregate: rows whose status is exactly ``None`` (0 when none)."""
    return F.count_if(is_functional(detected))


def failed_count(detected: str | Column = "id_detected") -> Column:
    """Aggregate: rows whose status is exactly ``Nan`` (0 when none)."""
    return F.count_if(is_failed(detected))
