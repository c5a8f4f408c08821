"""Arrival batches and their labels.

The service buffers posted signals and flushes them every five seconds into a
file named by the flush time.  Here a batch is the epoch-aligned, half-open
interval that holds the arrival time, and its flush time is the interval's
end.  Times are wall-clock ``TIMESTAMP_NTZ`` values; no time-zone shift is
applied anywhere.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flush interval of the landing service, and the layout of batch labels.
FLUSH_SECONDS = 5
LABEL_FORMAT = "yyyy-MM-dd-HH-mm-ss"
# A landed file name ends with its batch label, e.g. 2026-03-05-07-04-10.txt.
LABEL_IN_PATH = r"(\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2})\.txt$"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flush_time(ts: str | Column, every_seconds: int = FLUSH_SECONDS) -> Column:
    """End of the epoch-aligned ``every_seconds`` window holding ``ts``.

    A time exactly on a boundary belongs to the window that starts there, so
    12:00:05 flushes at 12:00:10.  Plain arithmetic keeps NULL rows (a
    ``window`` expression would filter them out)."""
    step = F.lit(every_seconds * 1_000_000).cast("bigint")
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts).cast("timestamp_ntz"))
    end = micros - F.pmod(micros, step) + step
    return F.timestamp_add("MICROSECOND", end, F.expr(_EPOCH))


def batch_label(ts: str | Column) -> Column:
    """Flush time as ``yyyy-MM-dd-HH-mm-ss`` text (fractions dropped).

    Built from the time's own text: formatting would go through the session
    time zone, which skips and repeats hours."""
    return F.translate(F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19), " :", "--")


def label_time(label: str | Column) -> Column:
    """A ``yyyy-MM-dd-HH-mm-ss`` label back as a wall-clock time; NULL when
    it is not a valid time."""
    lab = _col(label)
    return F.when(
        F.try_to_timestamp(lab, F.lit(LABEL_FORMAT)).isNotNull(),
        F.to_timestamp_ntz(lab, F.lit(LABEL_FORMAT)),
    )


def file_name_time(file_path: str | Column) -> Column:
    """Flush time encoded in a landed file's name; NULL when absent."""
    label = F.regexp_extract(_col(file_path), LABEL_IN_PATH, 1)
    return F.when(label != "", label_time(label))


def wall_clock(moment: datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a wall-clock moment.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it."""
    text = moment.isoformat(sep=" ") if isinstance(moment, datetime) else moment
    return F.lit(text).cast("timestamp_ntz")
