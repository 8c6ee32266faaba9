"""Writing pages as WARC archives in a fixed order, and reading them back.

Pages are range-partitioned by key at boundaries that follow from the keys
alone, so the same pages always give the same files.  Each task compresses
its records one by one and starts a new file when the current one has reached
its size.  A payload that an earlier page has already stored becomes a short
revisit record.

Files are written under temporary names that no other attempt of the task
uses.  Spark's commit of the pending manifest picks one attempt of each task;
only its files get their final names, and readers follow the manifest.  A lost
executor therefore leaves neither missing nor doubled records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm.batches import map_stream
from strata.sources.sinks import ensure_checkpoint_dir, run_location
from strata.sources.tables import read_table

DATE = "2025-01-01T00:00:00Z"
MANIFEST = "shard int, file_no int, file string, records long, bytes long"
RECORDS = ("key long, record_type string, url string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")
BOUNDS_PER_SHARD = 20


def _shard_of(key: Column, bounds: list[int]) -> Column:
    """The number of ``bounds`` (ascending) at or below ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    edges = F.array(*map(F.lit, bounds))
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        (at + step <= len(bounds)) & (F.get(edges, at + step - 1) <= key), step).otherwise(0))


def _shard_bounds(keys: DataFrame, key: str, rows: int, shards: int) -> list[int]:
    """Keys that part the rows into about equal shards.  The keys considered
    are chosen by their hash: some twenty a shard, the same in every run."""
    one_in = max(1, rows // (BOUNDS_PER_SHARD * shards))
    chosen = sorted(row[0] for row in keys.where(
        F.col(key).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(one_in)) == 0)).select(key).distinct().collect())
    return sorted({chosen[len(chosen) * i // shards] for i in range(1, shards)}) if chosen else []


def _record(key, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record: the whole HTTP response, or a revisit with its head only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = head.encode() + (b"" if refers_to is not None else payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {url} {digest}')}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
        "Page-Key": "" if key is None else key,
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "Refers-To-Page-Key": refers_to}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str, url: str, payload: str,
                   shard_bytes: int = 64 << 20, file_bytes: int = 16 << 20, revisit_from: int = 100) -> DataFrame:
    """Write one record per page under ``folder`` and return the manifest.

    ``payload`` is text, stored as UTF-8 (null as empty).  Of pages with equal
    payloads of at least ``revisit_from`` bytes, the one with the smallest key
    (a whole number) is a response and the others revisit it; of repeated rows
    with that key, one is the response.  Pages without a key revisit a page
    that has one, else they are responses.  ``shard_bytes`` of payload make a
    task; a file ends once it holds ``file_bytes`` compressed bytes.  An empty
    table gives an empty manifest."""
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    pages = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"),
                         F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    digests = pages.select("key", F.sha2("payload", 256).alias("digest"),
                           F.octet_length("payload").alias("bytes")).checkpoint()
    rows, total = digests.agg(F.count(F.lit(1)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    shards = max(1, math.ceil(total / shard_bytes))
    bounds = _shard_bounds(digests, "key", rows, shards)

    # A short notice for each page that repeats an earlier payload travels to
    # the page's shard and sorts before the page, so pages move only once.
    firsts = (digests.where(F.col("bytes") >= revisit_from).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
              .where((F.col("copies") > 1) & F.col("first").isNotNull()).drop("copies"))
    notices = (digests.join(firsts, "digest").where(F.col("key").isNull() | (F.col("key") > F.col("first")))
               .select("key", "digest", "first").distinct())
    shard = F.when(F.col("key").isNull(), F.pmod(F.hash("digest"), F.lit(shards))).otherwise(
        _shard_of(F.col("key"), bounds))
    records = (pages.select("key", F.sha2("payload", 256).alias("digest"), F.lit(None).cast("long").alias("first"),
                            "url", "payload")
               .unionByName(notices, allowMissingColumns=True).withColumn("shard", shard))
    ordered = (records.repartitionById(shards, "shard")
               .sortWithinPartitions("shard", "key", "digest", F.col("first").desc_nulls_last(), "url"))

    target = folder.rstrip("/")
    waiting = f"{target}/_temporary"

    def write(stream: Iterator[tuple]) -> Iterator[tuple]:
        system, root = fs.FileSystem.from_uri(waiting)
        system.create_dir(root, recursive=True)
        out, name, count, size, file_no, at = None, "", 0, 0, 0, None
        place = earlier = None
        for key, digest, first, url, payload, shard in stream:
            if first is not None:
                place, earlier = (key, digest), first
                continue
            if (key, digest) != place:
                place, earlier = (key, digest), None
            if out and (shard != at or size >= file_bytes):
                out.close()
                yield at, file_no, name, count, size
                file_no, out = (file_no + 1 if shard == at else 0), None
            if out is None:
                name, count, size, at = f"{uuid.uuid4().hex}.warc.gz", 0, 0, shard
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            packed = gzip.compress(_record(key, url, payload, digest, earlier), 6, mtime=0)
            out.write(packed)
            count, size = count + 1, size + len(packed)
            if earlier is None and key is not None and len(payload) >= revisit_from:
                earlier = key  # further rows with this key and payload revisit this one
        if out:
            out.close()
            yield at, file_no, name, count, size

    def publish(stream: Iterator[tuple]) -> Iterator[tuple]:
        system, root = fs.FileSystem.from_uri(target)
        for shard, file_no, name, count, size in stream:
            final = f"pages-{shard:06d}-{file_no:04d}.warc.gz"
            try:
                system.move(f"{root}/_temporary/{name}", f"{root}/{final}")
            except FileNotFoundError:  # an earlier attempt of this task has moved it
                if system.get_file_info(f"{root}/{final}").type == fs.FileType.NotFound:
                    raise
            yield shard, file_no, final, count, size

    columns = ordered.select("key", "digest", "first", "url", "payload", "shard")
    map_stream(columns, MANIFEST, write).write.parquet(f"{target}/pending")
    map_stream(spark.read.parquet(f"{target}/pending"), MANIFEST, publish).write.parquet(f"{target}/manifest")
    return spark.read.parquet(f"{target}/manifest")


def _parse(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive, each checked against its digests."""
    def fields() -> dict[str, str]:
        pairs = (line.decode().rstrip("\r\n").partition(": ") for line in iter(archive.readline, b"\r\n"))
        return {name: value for name, _, value in pairs}

    while archive.readline():
        record = fields()
        body = archive.read(int(record["Content-Length"]))
        archive.read(4)
        head, _, payload = body.partition(b"\r\n\r\n")
        digest = record["WARC-Payload-Digest"].removeprefix("sha256:")
        revisit = record["WARC-Type"] == "revisit"
        if f"sha256:{hashlib.sha256(body).hexdigest()}" != record["WARC-Block-Digest"] or (
                not revisit and hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"digest mismatch in record {record['WARC-Record-ID']}")
        yield (int(record["Page-Key"]) if record["Page-Key"] else None, record["WARC-Type"],
               record["WARC-Target-URI"], int(head.rpartition(b"Content-Length: ")[2]), digest,
               int(record["Refers-To-Page-Key"]) if revisit else None, None if revisit else payload)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives that the manifest under ``folder`` names.

    payload_bytes and payload_digest describe the full payload, also for
    revisits; ``payloads=False`` leaves the payload column null."""
    target = folder.rstrip("/")
    manifest = spark.read.parquet(f"{target}/manifest")

    def read(stream: Iterator[tuple]) -> Iterator[tuple]:
        system, root = fs.FileSystem.from_uri(target)
        for (file,) in stream:
            with system.open_input_stream(f"{root}/{file}", compression=None) as packed, \
                    gzip.GzipFile(fileobj=packed) as archive:
                for record in _parse(archive):
                    yield record if payloads else (*record[:-1], None)

    files = manifest.select("file").repartition(max(1, manifest.count()))
    return map_stream(files, RECORDS, read, rows_per_batch=512)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, then list what the archives hold, page by page."""
    archives = run_location(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), archives, "page_id", "url", "html")
    records = read_archives(spark, archives, payloads=False)
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          "refers_to")
