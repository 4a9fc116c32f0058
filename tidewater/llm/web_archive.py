"""WARC archives: store web pages as records, and read records back from files that are split over tasks.

Pages with equal payloads are stored once.  The one with the smallest id is a ``response`` record; the others are
``revisit`` records, which keep their HTTP headers and name the response that holds the payload.

A reader that starts inside a file sees text that looks like the start of a record, but a payload can hold such text
too, even a whole archive.  So every task lists the candidates of its part of the file, each with the position at
which its successor has to start.  Inside a part these links are followed at once; from part to part, pointer jumping
follows them from the start of the file, doubling the distance each round.  Only candidates on that chain are
records.  A chain that does not reach the end of its file means a damaged archive and raises an error.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import staged, staging_path
from tidewater.sources.tables import read_table

START = b"WARC/1."
BOUNDARY = b"\n" + START                     # no header line can begin like this
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.I)

_PARTS = "file string, split long, size long, starts binary, nexts binary"
_LINKS = "file string, split long, position long, last long, next long"
RECORDS = ("file string, position long, record_type string, record_id string, refers_to string, target_uri string, "
           "payload_digest string, payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# ---- writing -----------------------------------------------------------------------------------

def record(page_id: int | None, uri: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record without its two closing line ends; a revisit of ``first`` unless that is null."""
    own = f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if first is None else http
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri or own.strip("<>"))
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {own}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives under ``path``.

    A null page is empty.  Payloads under ``min_bytes`` are never stored as revisits.  Rows that repeat the smallest id
    of a payload are all responses, and so are rows with a payload whose copies all lack an id.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("key", F.when(F.octet_length("payload") >= min_bytes, F.sha2("payload", 256)))
    # only payloads with copies are looked up; written out, their number is known before the join is planned
    copies = rows.filter("key is not null").groupBy("key").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    first = staged(copies.filter("n > 1").select("key", "first"), "copied-payloads")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, uri, payload, first = (column[i].as_py() for column in batch.columns)
                yield pa.RecordBatch.from_arrays([pa.array([record(page_id, uri, payload, first, date)], pa.binary())], ["value"])

    # the text writer stores the bytes as they are and ends each record with two line ends
    (rows.join(first, "key", "left").select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
     .mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").text(path))


# ---- finding the records -----------------------------------------------------------------------

def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at everything that looks like the start of a record, in order within each split."""
    return spark.read.option("lineSep", BOUNDARY.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("value"))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], int, int, bytes, list]]:
    """File and split, start and end counted from the split's first boundary, text, and further columns of each piece.

    A piece starts with its boundary, except the first of a file, so that the pieces of a file tile it without gaps.
    """
    key, at, more = None, 0, []
    for batch in batches:
        for i in range(batch.num_rows):
            now = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
            value = batch.column(2)[i].as_py()
            if now != key:
                more = [column[i].as_py() for column in batch.columns[3:]]
            if now == key or now[1] > 0:
                value = BOUNDARY + value
            key, at = now, at if now == key else 0
            yield key, at, at + len(value), value, more
            at += len(value)


def successor(value: bytes) -> int:
    """Where the record at the start of ``value`` says that the next one starts, or -1 if this is no record."""
    end = value.find(b"\r\n\r\n")
    if end < 0 and value.endswith(b"\r\n\r"):      # the last line end belongs to the next boundary
        end = len(value) - 3
    length = _LENGTH.search(value, 0, end + 2) if end >= 0 and value.startswith(START) else None
    return end + 4 + int(length[1]) + 4 if length else -1


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part of a file: its size, where records may start in it, and where their successors would."""
    def part() -> pa.RecordBatch:
        blobs = [pa.array([np.array(x, np.int64).tobytes()], pa.binary()) for x in (starts, nexts)]
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([size]), *blobs], [c.split()[0] for c in _PARTS.split(", ")])

    key, size, starts, nexts = None, 0, [], []
    for now, start, end, value, _ in _placed(batches):
        if now != key:
            if key:
                yield part()
            key, starts, nexts = now, [], []
        skip = value.startswith(b"\n")              # the line end before a record belongs to its predecessor
        jump = successor(value[skip:])
        starts.append(start + skip)
        nexts.append(start + skip + jump if jump > 0 else -1)
        size = end
    if key:
        yield part()


def _follow_inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each candidate, where its chain leaves the part, and the last record before that."""
    for batch in batches:
        for row in batch.to_pylist():
            starts, nexts = (np.frombuffer(row[c], np.int64) for c in ("starts", "nexts"))
            place = {p: i for i, p in enumerate(starts.tolist())}
            out, last = np.where(nexts < row["size"], -1, nexts), starts.copy()
            for i in range(len(starts) - 1, -1, -1):
                if nexts[i] in place:
                    out[i], last[i] = out[place[nexts[i]]], last[place[nexts[i]]]
            n, known = len(starts), out >= 0
            columns = [pa.array([row["file"]] * n), pa.array(np.full(n, row["split"])), *(pa.array(x + row["base"]) for x in (starts, last, out))]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _LINKS.split(", ")]).filter(pa.array(known))


def _reached(links: DataFrame, rounds: int) -> DataFrame:
    """All positions that the links of each file lead to from its start, itself included, by pointer jumping."""
    here = links.select("file").distinct().withColumn("position", F.lit(0).cast("long"))
    jumps = links.select("file", "position", "next")
    for _ in range(rounds):
        more = here.join(jumps, ["file", "position"]).select("file", F.col("next").alias("position"))
        here = staged(here.union(more).distinct(), "reached")
        onward = jumps.select("file", F.col("position").alias("next"), F.col("next").alias("onward"))
        jumps = staged(jumps.join(onward, ["file", "next"]).select("file", "position", F.col("onward").alias("next")), "jumps")
    return here


def _locate(lines: DataFrame) -> DataFrame:
    """For every part of every file its position, its first record (-1 if it has none), the record that reaches into it, and
    whether it shares a record with another part."""
    parts = staged(lines.mapInArrow(_find_candidates, _PARTS), "archive-parts")
    by_file = Window.partitionBy("file").orderBy("split")
    places = parts.select("file", "split", "size", (F.sum("size").over(by_file) - F.col("size")).alias("base"))
    links = parts.drop("size").join(places, ["file", "split"]).mapInArrow(_follow_inside, _LINKS)
    # a chain can enter a part only where another part's chain leads, or at the start of the file
    targets = links.select("file", F.col("next").alias("position")).distinct()
    links = staged(links.filter("position = 0").union(links.filter("position > 0").join(targets, ["file", "position"], "left_semi").select(*links.columns)), "links")
    sizes = parts.groupBy("file").agg(F.sum("size").alias("position"), F.count("*").alias("parts"))
    most = sizes.agg(F.max("parts")).first()[0] or 1
    reached = _reached(links, most.bit_length())
    broken = sizes.join(reached, ["file", "position"], "left_anti").select("file").limit(5).collect()
    if broken:
        raise ValueError(f"damaged archives, whose records do not reach the end of the file: {', '.join(r[0] for r in broken)}")
    entered = links.join(reached, ["file", "position"]).select("file", "split", F.col("position").alias("entry"), "last")
    begins_inside = ~F.col("entry").eqNullSafe(F.col("base") + F.when(F.col("base") > 0, 1).otherwise(0))
    found = places.join(entered, ["file", "split"], "left").select(
        "file", "split", "base", F.coalesce("entry", F.lit(-1)).alias("entry"),
        F.coalesce(F.last("last", ignorenulls=True).over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1)).alias("before"),
        (begins_inside | F.coalesce(F.lead(begins_inside).over(by_file), F.lit(False))).alias("shared"))
    return staged(found, "archive-entries")


# ---- reading -----------------------------------------------------------------------------------

def parse(value: bytes) -> dict:
    """Headers and payload of a record; for HTTP messages, the payload is the body without its headers."""
    end = value.index(b"\r\n\r\n") if b"\r\n\r\n" in value else len(value) - 3
    head = dict((name.strip().lower(), text.strip()) for name, _, text in
                (line.partition(":") for line in value[:end].decode("utf-8", "replace").split("\r\n")[1:]))
    payload = value[end + 4:end + 4 + int(head["content-length"])]
    size = None
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _LENGTH.search(http)
    kind, digest = head.get("warc-type"), head.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":                           # the payload is elsewhere; the headers describe it
        return {"record_type": kind, "record_id": head.get("warc-record-id"), "refers_to": head.get("warc-refers-to"), "target_uri": head.get("warc-target-uri"),
                "payload_digest": digest or None, "payload_bytes": int(size[1]) if size else None, "payload": None}
    found = payload_digest(payload)
    if "warc-payload-digest" in head and len(digest) == 32 and digest != found:
        raise ValueError(f"payload of {head.get('warc-record-id')} does not match its digest")
    return {"record_type": kind, "record_id": head.get("warc-record-id"), "refers_to": head.get("warc-refers-to"), "target_uri": head.get("warc-target-uri"),
            "payload_digest": found, "payload_bytes": len(payload), "payload": payload}


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bool, bytes]]:
    """File and position of a record, position of these bytes, whether they are all of it, and the bytes."""
    key, record, started, expected, at, held = None, -1, False, -1, 0, []
    for now, start, end, value, (base, entry, before) in _placed(batches):
        if now != key:
            if held:
                yield key[0], record, at, False, b"".join(held)
            key, record, started, expected, at, held = now, before, False, entry, base, []
        skip = value.startswith(b"\n")
        if base + start + skip == expected:
            if held:
                yield key[0], record, at, False, b"".join(held)
            record, started, at, held = expected, True, expected, []
            value = value[skip:]
            expected += successor(value)
        held.append(value)
        if started and base + end >= expected - 1:     # the last line end may belong to the next boundary
            yield key[0], record, at, True, b"".join(held)
            held = []
    if held:
        yield key[0], record, at, False, b"".join(held)


_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, RECORDS.split(", "))])


def _batch(file: str, position: int, value: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"file": file, "position": position, **parse(value)}], _SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed archives under ``path``, with the columns of ``RECORDS``.

    Revisits have no payload of their own; their size and digest are those of the page that they stand for.
    """
    lines = _lines(spark, path)
    # one short row per part: at 128 MB a part, about a millionth of the archives
    entries = F.broadcast(_locate(lines))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_batch(file, record, value) for file, record, _, complete, value in _assembled(batches) if complete)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, record, at, complete, value in _assembled(batches):
            if not complete:
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([record]), pa.array([at]), pa.array([value], pa.binary())],
                                                 ["file", "record", "at", "value"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_batch(*(column[i].as_py() for column in batch.columns)) for batch in batches for i in range(batch.num_rows))

    columns = ["file", "split", "value", "base", "entry", "before"]
    located = lines.join(entries, ["file", "split"])
    pieces = located.filter("shared").select(*columns).mapInArrow(shared, "file string, record long, at long, value binary")
    cut = pieces.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("at", F.col("value").cast("string").alias("value")))).alias("cut"))
    return located.select(*columns).mapInArrow(whole, RECORDS).union(
        cut.select("file", "record", F.array_join("cut.value", "").cast("binary").alias("value")).mapInArrow(joined, RECORDS))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives, read these back and tell how each page is stored."""
    path = os.path.join(staging_path(spark, "web-archive"), "records")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                             number("refers_to").alias("refers_to"))
