"""Web archives (WARC 1.1) written and read by Spark, and their merged index."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigtally.llm.url_filter import url_parts
from sigtally.llm.work import stored
from sigtally.session import ship_package

BREAK = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK
CAPTURE = (
    "page_id long, url string, captured_at string, record_type string, "
    "payload_bytes long, payload_digest string, refers_to long"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, upper case, from 20 bits at a time."""
    figures, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    part = lambda i: F.lpad(F.conv(F.substring("_sha1", 5 * i + 1, 5), 16, 32), 4, "0")
    whole = F.concat(*[part(i) for i in range(8)])
    return F.translate(whole, figures, letters)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` as gzipped WARC files under ``path``.

    ``pages`` needs page_id, url, html and captured_at (a timestamp).  Of pages
    with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    largest page_id is stored and the others become revisits that name it.  A
    null html is an empty payload, a null url or time leaves its header out, and
    line breaks in a url become spaces.  A record ends with two line breaks,
    so Spark's text sink writes the files with that as its line separator, on
    any storage that it can write to."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "captured_at", html.alias("html"), F.sha1(html.cast("binary")).alias("_sha1"))
    copies = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("_sha1").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")
    )
    copies = stored(copies.where("n > 1").drop("n"), "equal-payloads")
    pages = pages.join(copies, "_sha1", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    head = lambda name, value: F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value.cast("string")), F.lit(""))
    content = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1"),
        head("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        head("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        head("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        head("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        head("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(F.col("html")))),
        head("WARC-Payload-Length", F.octet_length("html")),
        head("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%d>", "first"))),
        head("Content-Type", F.lit("application/http; msgtype=response")),
        head("Content-Length", F.octet_length(content)),
        F.lit(BREAK),
        content,
    )
    pages.select(record.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``.

    Digest and length of a response are computed from the payload that was
    read; a revisit holds no payload and gives those of its header."""
    ship_package(spark)
    return spark.read.option("lineSep", BREAK).text(path).select(F.col("value").cast("binary")).mapInPandas(_records, CAPTURE)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut records by their length from the bytes that the reader split at double line breaks."""
    names = [column.split()[0] for column in CAPTURE.split(", ")]
    end, data, head = BREAK.encode(), bytearray(), None
    for batch in batches:
        found = []
        for piece in batch["value"]:
            data += piece + end
            if head is None:
                data = data.lstrip(b"\r\n")
                if not data:
                    continue
                block, _, data = data.partition(end)
                head = dict(line.split(": ", 1) for line in block.decode("utf-8", "replace").split("\r\n")[1:])
            size = int(head["Content-Length"])
            if len(data) >= size + len(end):
                found.append(_capture(head, bytes(data[:size])))
                data, head = data[size + len(end) :], None
        yield pd.DataFrame(found, columns=names).astype(dict.fromkeys(("page_id", "payload_bytes", "refers_to"), "Int64"))


def _capture(head: dict[str, str], content: bytes) -> tuple:
    page = lambda name: int(head[name][len("<urn:page:") : -1]) if name in head else None
    payload = content.partition(BREAK.encode())[2]
    digest, size = head["WARC-Payload-Digest"].removeprefix("sha1:"), int(head["WARC-Payload-Length"])
    if head["WARC-Type"] == "response":
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    return page("WARC-Record-ID"), head.get("WARC-Target-URI"), head.get("WARC-Date"), head["WARC-Type"], size, digest, page("WARC-Refers-To")


def url_key(url: Column) -> Column:
    """Host labels from the top domain down, then the path: captures of a site sort together."""
    host, path = url_parts(url)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


ORDER = ["url_key", "captured_at", "page_id"]


def capture_histories(captures: DataFrame) -> DataFrame:
    """The index of all captures in the order of URL key, time and page.

    Each task first writes its captures as a sorted run.  The runs are then dealt
    out by ranges of the order, so one much-visited address may span many
    ranges, and each range merges its slices of the runs with a loser tree.
    The partitions of the result are in order, and so are the rows in each.
    Captures without a url or time come first; without captures there is no row."""
    ship_package(captures.sparkSession)
    keyed = captures.select(url_key(F.col("url")).alias("url_key"), *captures.columns)
    runs = stored(keyed.withColumn("captured_at", F.coalesce("captured_at", F.lit(""))).sortWithinPartitions(*ORDER), "capture-runs")
    return runs.repartitionByRange(*ORDER).mapInPandas(_merge_runs, runs.schema)


def _merge_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the runs of one range; a run ends where the order falls back."""
    parts = list(batches)
    if not parts:
        return
    whole = pd.concat(parts, ignore_index=True)
    keys = list(whole[ORDER].itertuples(index=False, name=None))
    cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    runs = [iter(range(a, b)) for a, b in zip(cuts, cuts[1:], strict=False)]
    order = list(loser_tree(runs, keys))
    for start in range(0, len(order), 10_000):
        yield whole.iloc[order[start : start + 10_000]]


def loser_tree(runs: list[Iterator[int]], keys: list[tuple]) -> Iterator[int]:
    """Merge ascending runs of positions in ``keys``.

    Every inner node keeps the loser of its match, so that the next winner is
    found by replaying only the matches on the last winner's way to the root."""
    k = len(runs)
    heads = [next(run, None) for run in runs]
    beats = lambda a, b: heads[b] is None or (heads[a] is not None and (keys[heads[a]], a) < (keys[heads[b]], b))
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2
