"""Update-request URLs: building them and reading them back.

The running-count job sends each changed count to the service as
``/api/updateaggregation?id_location=L&id_detected=D&count=N``.  Values are
percent-encoded as UTF-8 so that decoding the query gives back the exact
text.  Reading a logged request splits its query on ``&`` and ``=`` with
Spark's higher-order array functions and decodes values with
``try_url_decode``, so a malformed escape becomes NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path of the count-update endpoint.
UPDATE_PATH = "/api/updateaggregation"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_encode(value: str | Column) -> Column:
    """Percent-encode text as UTF-8 for a query value.

    Letters, digits, ``-``, ``.``, ``_`` and ``~`` stay as they are, a space
    becomes ``+`` and everything else, non-ASCII included, becomes ``%XX``.
    """
    # url_encode escapes '~' too; a literal '%' is always written as %25, so
    # every '%7E' in its output stands for a '~'.
    return F.regexp_replace(F.url_encode(_col(value)), "%7E", "~")


def build_update_url(
    location: str | Column = "id_location",
    detected: str | Column = "id_detected",
    count: str | Column = "count",
    path: str = UPDATE_PATH,
) -> Column:
    """The update request for one (location, status, count); NULL when the
    location or status is NULL."""
    loc, det = _col(location), _col(detected)
    url = F.concat(
        F.lit(path + "?id_location="),
        percent_encode(loc),
        F.lit("&id_detected="),
        percent_encode(det),
        F.lit("&count="),
        _col(count).cast("string"),
    )
    return F.when(loc.isNotNull() & det.isNotNull(), url)


def url_path(target: str | Column) -> Column:
    """The part of a request target before the first ``?``."""
    return F.substring_index(_col(target), "?", 1)


def url_query(target: str | Column) -> Column:
    """The part of a request target after the first ``?``; NULL without one."""
    t = _col(target)
    pos = F.instr(t, "?")
    return F.when(pos > 0, t.substr(pos + 1, F.length(t)))


def query_pairs(query: str | Column) -> Column:
    """Array of ``struct(k, v)`` for each ``name=value`` pair of a query.

    The query splits on ``&``; each pair splits at its first ``=``; a pair
    without ``=`` is ignored.  Names and values are still encoded."""
    parts = F.split(_col(query), "&")
    with_eq = F.filter(parts, lambda p: F.instr(p, "=") > 0)
    return F.transform(
        with_eq,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("k"),
            p.substr(F.instr(p, "=") + 1, F.length(p)).alias("v"),
        ),
    )


def first_param(pairs: Column, name: str) -> Column:
    """Raw (still encoded) value of the first pair named exactly ``name``;
    NULL when there is none."""
    matches = F.filter(pairs, lambda p: p["k"] == F.lit(name))
    return F.get(matches, 0)["v"]


def url_decode(value: str | Column) -> Column:
    """Percent-decode as UTF-8 with ``+`` as space; NULL for a malformed
    escape (and for NULL input)."""
    return F.try_url_decode(_col(value))
