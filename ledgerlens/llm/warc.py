"""Web archives: write captures as WARC records, read them back, and merge
their index into capture histories.

A page whose payload equals that of an earlier page becomes a revisit record
without a payload.  Reading an archive gives one sorted run of index entries.
The runs are merged externally: each is cut at common range borders, and
every range merges its pieces of all runs with a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.near_duplicates import written
from ledgerlens.llm.vectors import groups
from ledgerlens.operators.lookup import lookup

#: Payload bytes per archive file, before compression.
ARCHIVE_BYTES = 32 << 20
#: Index entries per merged range, and sampled keys per range that place its borders.
RANGE_ROWS, RANGE_SAMPLE = 200_000, 40
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

ENTRY = ("url_key string, captured_at string, page_id bigint, url string, record_type string, "
         "payload_bytes bigint, payload_digest string, refers_to bigint")


def sha1_base32(column: str) -> F.Column:
    """SHA-1 of a string column in upper-case base 32, as WARC digests are written."""
    digest, letters = F.sha1(F.col(column).cast("binary")), []
    for at in range(1, 41, 5):
        value = F.conv(F.substring(digest, at, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(value, s).bitwiseAND(31) + 1, F.lit(1))
                    for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> None:
    """Write one record per page to gzip-compressed WARC files in ``folder``.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``captured_at`` (WARC
    date text).  Among equal payloads of at least ``least_revisit_bytes`` the
    page with the smallest id is the response and the others revisit it.  A
    NULL payload is empty; a NULL url leaves its header out.  Repeated pages are
    records of their own.  A page without an id is always a response, as no other
    record could name it.
    """
    pages = pages.select("page_id", "url", "captured_at", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"digest": sha1_base32("html"), "bytes": F.octet_length("html").cast("bigint")})
    slim = pages.where("page_id is not null").select("page_id", "digest", "bytes")
    firsts = written(slim.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")), "payloads")
    types = lookup(slim, firsts, "digest", "n", "page_id").select("page_id", "digest", "first_id").distinct()
    archives = max(1, -(-(pages.agg(F.sum("bytes")).first()[0] or 0) // ARCHIVE_BYTES))
    typed = (pages.repartition(archives, "page_id", "digest")
             .join(types.repartition(archives, "page_id", "digest").hint("shuffle_hash"), ["page_id", "digest"])
             .unionByName(pages.where("page_id is null"), allowMissingColumns=True))
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    payload = F.when(revisit, "").otherwise(F.col("html"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "captured_at"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("Payload-Length: "), "bytes"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first_id", F.lit(">"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(payload)))
    # The writer ends every row with the blank lines that close a record.
    typed.select(F.concat(head, F.lit("\r\n\r\n"), payload)).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def url_key(url: str | None) -> str:
    """Sortable form of a URL: host labels reversed, without scheme, ``www``, port 80/443 or fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return (url or "").lower()
    labels = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return f"{labels}){parts.path.lower() or '/'}" + (f"?{parts.query.lower()}" if parts.query else "")


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record of a gzip-compressed archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            yield headers, stream.read(int(headers["content-length"]))


#: Sorts pages without an id before all others while the index is merged.
NO_ID = -2 ** 63


def _entry(headers: dict[str, str], content: bytes) -> tuple:
    number = lambda name: int(re.sub(r"\D*(-?\d+)>?$", r"\1", headers[name])) if name in headers else None
    size, digest = int(headers["payload-length"]), headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response":
        size, found = len(content), base64.b32encode(hashlib.sha1(content).digest()).decode()
        if found != digest:
            raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
    url = headers.get("warc-target-uri")
    page = number("warc-record-id")
    return (url_key(url), headers["warc-date"], NO_ID if page is None else page, url, headers["warc-type"], size, digest,
            number("warc-refers-to"))


class LoserTree:
    """Merges sorted lists: every inner node remembers the loser of its match, so the
    next smallest entry costs one match per level."""

    def __init__(self, lists: list[list[tuple]]):
        self.sources = [iter(x) for x in lists]
        self.heads = [next(s, None) for s in self.sources]
        self.losers = [-1] * len(lists)
        for source in range(len(lists)):
            self._play(source)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x[:3], a) <= (y[:3], b))

    def _play(self, winner: int) -> None:
        node = (winner + len(self.losers)) // 2
        while node:
            if self.losers[node] < 0:  # still being built: wait here for the other side
                self.losers[node] = winner
                return
            if self._before(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.losers and (entry := self.heads[top := self.losers[0]]) is not None:
            yield entry
            self.heads[top] = next(self.sources[top], None)
            self._play(top)


def _arrow_type() -> pa.StructType:
    return pa.struct([(c.split()[0], pa.int64() if c.split()[1] == "bigint" else pa.string())
                      for c in ENTRY.split(", ")])


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archives in ``folder`` into one index, ordered by URL key, time and page.

    Returns one row per record: ``url_key``, ``captured_at``, ``page_id``,
    ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` of the
    full payload, and ``refers_to``, the page that a revisit refers to.
    """
    kind = _arrow_type()

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                run = sorted((_entry(*r) for r in records(archive.as_buffer().to_pybytes())), key=lambda e: e[:3])
                for lo in range(0, len(run), 4096):
                    entries = [dict(zip(kind.names, e)) for e in run[lo:lo + 4096]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([run[0][2]]), pa.array([lo]), pa.array([entries], pa.list_(kind))],
                        ["run", "part", "entries"])

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    runs = written(archives.mapInArrow(runs_of, f"run bigint, part bigint, entries array<struct<{_struct(ENTRY)}>>"),
                   "runs")
    rows = runs.agg(F.sum(F.size("entries"))).first()[0] or 0
    ranges = max(spark.sparkContext.defaultParallelism, -(-rows // RANGE_ROWS))
    key = F.struct("url_key", "captured_at", "page_id")
    sample = (runs.select(F.inline("entries")).where(
        F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, RANGE_SAMPLE * ranges / max(1, rows)))
        .select(key.alias("key")).collect())
    sample = sorted(tuple(r["key"]) for r in sample)
    borders = [sample[len(sample) * k // ranges] for k in range(1, ranges)] if sample else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, part, entries in zip(*(batch[c].to_pylist() for c in ("run", "part", "entries"))):
                keys = [tuple(e.values())[:3] for e in entries]
                cuts = [0, *(bisect_left(keys, b) for b in borders), len(keys)]
                pieces = [(k, entries[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in pieces], pa.int64()), pa.array([run] * len(pieces), pa.int64()),
                     pa.array([part] * len(pieces), pa.int64()), pa.array([p for _, p in pieces], pa.list_(kind))],
                    ["place", "run", "part", "entries"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groups(batches, "place"):
            merged = LoserTree([[tuple(e.values()) for e in part] for part in group["entries"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*merged), kind)], [f.name for f in kind])

    placed = runs.mapInArrow(
        cut, f"place bigint, run bigint, part bigint, entries array<struct<{_struct(ENTRY)}>>")
    return (placed.repartitionByRange(ranges, "place").sortWithinPartitions("place", "run", "part")
            .mapInArrow(merge, ENTRY).withColumn("page_id", F.nullif("page_id", F.lit(NO_ID))))


def _struct(columns: str) -> str:
    return ",".join(c.replace(" ", ":") for c in columns.split(", "))
