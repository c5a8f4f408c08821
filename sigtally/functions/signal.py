"""Signal JSON: the fixed six-field schema, parsing and encoding.

A signal is one JSON object with six text keys.  Parsing uses Spark's
``from_json`` in permissive mode, which already has the semantics the service
needs: keys match exactly, unknown keys are ignored, the last of repeated keys
wins, text after a complete object is ignored, numbers and nested values come
back as compact JSON text, and anything that is not one JSON object yields
NULL fields instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six signal keys, in schema order.
SIGNAL_FIELDS = (
    "id_sample",
    "num_id",
    "id_location",
    "id_signal_par",
    "id_detected",
    "id_class_det",
)

CORRUPT_FIELD = "_corrupt_record"


def signal_schema(fields: Sequence[str] = SIGNAL_FIELDS, with_corrupt: bool = False) -> T.StructType:
    """Struct schema of a signal restricted to ``fields`` (all text).

    Parsing only the fields a job reads keeps the parse cheap; the outcome for
    those fields is the same as with the full schema.
    """
    cols = [T.StructField(f, T.StringType(), True) for f in fields]
    if with_corrupt:
        cols.append(T.StructField(CORRUPT_FIELD, T.StringType(), True))
    return T.StructType(cols)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_signal_json(
    value: str | Column,
    fields: Sequence[str] = SIGNAL_FIELDS,
    with_corrupt: bool = False,
) -> Column:
    """Parse a JSON text column into a struct of the given signal fields.

    With ``with_corrupt`` the struct carries ``_corrupt_record``, which is
    filled when the text is not one JSON object.  Empty or blank text gives a
    NULL struct.  Single quotes and bare ``NaN`` or ``Infinity`` are not JSON.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    if with_corrupt:
        options["columnNameOfCorruptRecord"] = CORRUPT_FIELD
    return F.from_json(_col(value), signal_schema(fields, with_corrupt), options)


def is_json_object(parsed: Column) -> Column:
    """True when a struct from ``parse_signal_json(..., with_corrupt=True)``
    came from one complete JSON object (leading white space and trailing text
    allowed).  Never NULL."""
    return parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull()


def signal_columns(
    value: str | Column, fields: Sequence[str] = SIGNAL_FIELDS
) -> list[Column]:
    """The parsed ``fields`` of a JSON text column as separate columns."""
    parsed = parse_signal_json(value, fields)
    return [parsed[f].alias(f) for f in fields]


def encode_signal_json(*cols: str | Column) -> Column:
    """Compact JSON object of the six signal fields, in schema order.

    ``cols`` are the six field columns (defaults to the columns of those
    names).  NULL is written as ``null`` and the key is kept; strings are
    escaped so the line has no raw line break and parses back exactly.
    """
    if not cols:
        cols = SIGNAL_FIELDS
    if len(cols) != len(SIGNAL_FIELDS):
        raise ValueError("encode_signal_json needs the six signal fields")
    struct = F.struct(*[_col(c).cast("string").alias(f) for c, f in zip(cols, SIGNAL_FIELDS)])
    return F.to_json(struct, {"ignoreNullFields": "false"})
