"""Jobs that mend what went wrong: refused posts, lost updates and misspelt lookups."""

import datetime as dt
import os

import pytest
from sigtally.plans import  service


class Unreliable:
    """Refuses updates of failed counters."""

    def open(self, partition_id, epoch_id):
        pass

    def send(self, row):
        if row["id_detected"] == "Nan":
            raise ConnectionError("no answer")

    def close(self):
        pass


def test_repairs_that_fail_come_up_again(spark, scratch):
    update = spark.createDataFrame(
        [("A", "None", 7, dt.datetime(2026, 3, 1), 5), ("gone", "Nan", 9, dt.datetime(2026, 3, 2), 3)], service.WINNERS_SCHEMA
    )
    service.commit_version(update, f"{scratch}/status")
    counted = spark.createDataFrame([("A", 4, 0), ("new", 0, 0), (None, 8, 8)], "id_location string, functional long, failed long")

    def repair(run, make_sender=None):
        sent = service.repair_status(counted, f"{scratch}/status", f"{scratch}/sent/{run}", make_sender)
        return sorted((r.id_location, r.id_detected, r["count"], r.error) for r in sent.collect())

    failure = "ConnectionError: no answer"
    assert repair(1, Unreliable) == [("A", "None", 4, None), ("gone", "Nan", 0, failure), ("new", "Nan", 0, failure), ("new", "None", 0, None)]
    # The new location is published now, and its failed counter reads 0 already.
    assert repair(2) == [("gone", "Nan", 0, None)]
    assert repair(3) == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def suggested(lookups, status):
    """The same report by comparing every lookup with every location."""
    found = set()
    for text in {t for _, t in lookups} - {s[0] for s in status}:
        near = [(edits(fold(text), fold(s)), -f - x, s.encode(), s) for s, f, x in status]
        best = min((n for n in near if n[0] <= 2), default=None)
        found.add((text, sum(t == text for _, t in lookups), best and best[3], best and best[0]))
    return found
