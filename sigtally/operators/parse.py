"""Turning landed lines into signal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigtally.functions.signal import (
    CORRUPT_FIELD,
    SIGNAL_FIELDS,
    encode_signal_json,
    is_json_object,
    parse_signal_json,
)

_PARSED = "__signal"


def parse_lines(
    lines: DataFrame,
    fields: Sequence[str] = SIGNAL_FIELDS,
    keep: Sequence[str] = (),
    value_col: str = "value",
    with_validity: bool = False,
) -> DataFrame:
    """Parse ``value`` into the signal ``fields``, keeping the ``keep`` columns.

    Only the requested fields are parsed, which keeps the JSON step cheap on
    wide scans; every line yields exactly one row.  With ``with_validity`` a
    boolean ``is_object`` column says whether the line was one JSON object.
    """
    parsed = parse_signal_json(value_col, fields, with_corrupt=with_validity)
    out = lines.select(*keep, parsed.alias(_PARSED))
    cols = [F.col(c) for c in keep] + [F.col(f"{_PARSED}.{f}").alias(f) for f in fields]
    if with_validity:
        cols.append(is_json_object(F.col(_PARSED)).alias("is_object"))
    return out.select(*cols)


def flatten_signal(parsed: DataFrame, struct_col: str) -> DataFrame:
    """Expand a parsed signal struct into the six text columns, dropping
    everything else."""
    return parsed.select(*[F.col(f"{struct_col}.{f}").alias(f) for f in SIGNAL_FIELDS])


def encode_signals(signals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One compact JSON ``value`` per signal row, keeping the ``keep`` columns."""
    return signals.select(*keep, encode_signal_json(*SIGNAL_FIELDS).alias("value"))


__all__ = ["parse_lines", "flatten_signal", "encode_signals", "CORRUPT_FIELD"]
