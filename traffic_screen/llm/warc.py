"""Web archives: pages written as WARC records, and records read back from any split of an archive.

The record magic may also occur inside a payload, so a task that starts in the
middle of an archive can't tell which of its candidates are records.  Each
task reports every candidate with the offset of the record that would follow
it.  Candidates that follow each other form runs; runs are linked by their
last record's successor, and pointer jumping from the start of each file finds
the runs that a reader of the whole file would enter, and where.  Only records
on that chain are kept.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traffic_screen.session import run_folder

MAGIC = b"WARC/1.1\r\n"
_END = "\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32."""
    code = F.sha1(data)  # five hexadecimal digits are four of base 32
    parts = [F.lpad(F.conv(F.substring(code, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to uncompressed archives in ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    smallest id becomes a response record, the others revisit it.  A null html
    is an empty payload; a null url is left empty.  Pages without an id are
    always response records, named ``urn:page:none``.
    """
    spark = pages.sparkSession
    work = run_folder(spark, "archives")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("bytes"))
    digests = rows.select("page_id", "bytes", base32_sha1(F.encode("html", "UTF-8")).alias("digest")).where(F.col("bytes") >= least_bytes)
    digests.write.parquet(f"{work}/digests")
    digests = spark.read.parquet(f"{work}/digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Saved on its own, so that Spark knows its size: as a rule it is small enough to spare the pages a shuffle.
    digests.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct().write.parquet(f"{work}/revisits")
    revisits = spark.read.parquet(f"{work}/revisits")

    lines = lambda *parts: F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts))
    revisit = F.col("refers_to").isNotNull()
    http = lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", F.col("bytes").cast("string"), _END)
    body = F.when(revisit, "").otherwise(F.col("html"))
    record = lines(
        MAGIC.decode(),
        "WARC-Type: ", F.when(revisit, "revisit").otherwise("response"),
        "\r\nWARC-Record-ID: <urn:page:", F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
        ">\r\nWARC-Target-URI: ", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A"),
        "\r\nWARC-Payload-Digest: sha1:", base32_sha1(F.encode("html", "UTF-8")),
        F.when(revisit, lines("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:", F.col("refers_to").cast("string"), ">")).otherwise(""),
        "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ", (F.octet_length(http) + F.octet_length(body)).cast("string"),
        _END, http, body, "\r\n",
    )
    rows.join(revisits, "page_id", "left").select(record.alias("value")).write.option("lineSep", "\r\n").text(folder)


_CANDIDATE = (
    "path string, block long, at long, run long, size long, next long, whole boolean, "
    "id string, type string, refers_to string, digest string, bytes long"
)


def parse(record: bytes) -> dict | None:
    """Fields of the record that starts after its magic; None if it can't be one."""
    head, found, block = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if colon:
            fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not found or not length.isascii() or not length.isdigit():
        return None
    end = len(head) + 4 + int(length)
    out = {"end": end + 4, "whole": len(record) == end + 4, "id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "refers_to": fields.get("warc-refers-to")}
    if out["whole"]:
        http, _, payload = block[: int(length)].partition(b"\r\n\r\n")
        if out["type"] == "revisit":  # what it revisits is described, not repeated
            out["digest"] = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            sizes = [x.partition(b":")[2].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            out["bytes"] = int(sizes[0]) if sizes and sizes[0].isdigit() else None
        else:
            out["digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            out["bytes"] = len(payload)
    return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """(path, block, at, chunk): what lies between two magics, and where it starts, counted from the split's first chunk."""
    split, at = None, 0
    for batch in batches:
        for value, path, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (path, block) != split:
                split, at = (path, block), 0
            yield path, block, at, value
            at += len(value) + len(MAGIC)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}[t]) for n, t in (x.split() for x in _CANDIDATE.split(", "))])
    rows, last, run = [], None, 0
    for path, block, at, chunk in _chunks(batches):
        found = parse(chunk) or {}
        if last != (path, block, at):
            run = at
        row = {"path": path, "block": block, "at": at, "run": run, "size": len(chunk)} | found
        if found:
            row["next"] = at + found["end"] + len(MAGIC)
        last = (path, block, row.get("next"))
        rows.append(row)
        if len(rows) == 4096:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed archives: id, type, refers_to, digest and bytes of the payload.

    Splits are read independently.  Magic inside a payload starts no record,
    and a damaged record ends its archive's chain, as nothing tells where the
    next one starts.
    """
    work = run_folder(spark, "records")
    chunks = spark.read.option("lineSep", MAGIC.decode()).text(path).select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start")
    chunks.mapInArrow(_candidates, _CANDIDATE).write.parquet(f"{work}/candidates")
    found = spark.read.parquet(f"{work}/candidates")

    # A split's first chunk starts where the chunks of the splits before it end.
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy("path", "block").agg(F.max(F.col("at") + F.col("size") + len(MAGIC)).alias("total"))
    bases = sizes.select("path", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    found = found.join(bases, ["path", "block"]).select("*", *((F.col(c) + F.col("base")).alias(f"{c}_abs") for c in ("at", "run", "next")))

    ends = found.groupBy("path", F.col("run_abs").alias("run")).agg(F.max_by("next_abs", "at_abs").alias("exit"))
    latest = F.last("head", ignorenulls=True).over(Window.partitionBy("path").orderBy("at", F.col("head").isNull()))
    heads = ends.select("path", F.col("run").alias("at"), F.col("run").alias("head"), F.lit(None).cast("long").alias("from"))
    exits = ends.where("exit is not null").select("path", F.col("exit").alias("at"), F.lit(None).cast("long").alias("head"), F.col("run").alias("from"))
    start = ends.select("path").distinct().select("path", F.lit(len(MAGIC)).cast("long").alias("at"), F.lit(None).cast("long").alias("head"), F.lit(-1).cast("long").alias("from"))
    placed = heads.union(exits).union(start).withColumn("to", latest).where("head is null").select("path", "from", "to", "at")
    placed.write.parquet(f"{work}/jumps-0")
    jumps = spark.read.parquet(f"{work}/jumps-0").where("to <> from")
    reached, count, step = jumps.where("from = -1").select("path", "to", "at"), -1, 0
    while True:
        then = jumps.select("path", F.col("from").alias("to"), F.col("to").alias("to_2"), F.col("at").alias("at_2"))
        more = reached.join(then, ["path", "to"]).select("path", F.col("to_2").alias("to"), F.col("at_2").alias("at"))
        reached.union(more).distinct().write.parquet(f"{work}/reached-{step}")
        reached = spark.read.parquet(f"{work}/reached-{step}")
        now = reached.count()
        if now == count:
            break
        count, step = now, step + 1
        jumps.join(then, ["path", "to"]).select("path", "from", F.col("to_2").alias("to"), F.col("at_2").alias("at")).write.parquet(f"{work}/jumps-{step}")
        jumps = spark.read.parquet(f"{work}/jumps-{step}")

    entered = reached.groupBy("path", F.col("to").alias("run_abs")).agg(F.min("at").alias("entry"))
    records = found.join(entered, ["path", "run_abs"]).where("at_abs >= entry and next is not null")
    whole = records.where("whole")
    broken = records.where("not whole").select("path", "at_abs", "next_abs")
    if broken.isEmpty():
        return whole.select("id", "type", "refers_to", "digest", "bytes")

    # Payloads with magic inside came in several chunks; read those chunks again and put them together.
    owner = F.last("owner", ignorenulls=True).over(Window.partitionBy("path").orderBy("at_abs"))
    owners = found.join(records.select("path", "at_abs", F.col("at_abs").alias("owner")), ["path", "at_abs"], "left").withColumn("owner", owner)
    pieces = owners.join(broken.select("path", F.col("at_abs").alias("owner")), ["path", "owner"]).select("path", "block", "at", "owner")
    again = chunks.mapInArrow(_raw, "path string, block long, at long, chunk binary")
    joined = again.join(pieces, ["path", "block", "at"]).groupBy("path", "owner").applyInArrow(_together, "id string, type string, refers_to string, digest string, bytes long")
    return whole.select("id", "type", "refers_to", "digest", "bytes").union(joined)


def _raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _chunks(batches):
        yield pa.RecordBatch.from_pylist([dict(zip(("path", "block", "at", "chunk"), row, strict=True))], pa.schema([("path", pa.string()), ("block", pa.int64()), ("at", pa.int64()), ("chunk", pa.binary())]))


def _together(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by([("block", "ascending"), ("at", "ascending")])
    found = parse(MAGIC.join(pieces["chunk"].to_pylist())) or {}
    names = ("id", "type", "refers_to", "digest", "bytes")
    kinds = [pa.string()] * 4 + [pa.int64()]
    rows = [found] if found.get("whole") else []
    return pa.Table.from_pylist([{n: r.get(n) for n in names} for r in rows], pa.schema(list(zip(names, kinds, strict=True))))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives and read them back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    folder = f"{run_folder(pages.sparkSession, 'warc')}/archives"
    write_archives(pages, folder)
    page = lambda name: F.regexp_extract(name, r"urn:page:(-?\d+)", 1).try_cast("long")
    return read_archives(pages.sparkSession, folder).select(
        page("id").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
