"""WARC archives: a writer with revisit records, and a splittable reader.

Archives hold one gzip member per record, so they can be read from any member.  The reader deals
out byte ranges: a task looks for gzip magic from the start of its range, takes a candidate for a
record if it inflates to a valid record header, then follows the members one by one and stops at
the first that starts beyond its range.  Each record thus belongs to the range it starts in,
however far it reaches.  Members that aren't records are passed over.  Paths may be in any storage
that ``pyarrow.fs`` opens; one without a scheme is in the session's default file system, as for Spark.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.llm.storage import stored
from calendula.sources.tables import new_run_folder

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def default_storage(spark: SparkSession) -> str:
    """Address of the file system in which Spark looks for paths without a scheme."""
    return spark._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration()).toString()


def open_storage(path: str, default: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it."""
    address = path if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) else default.rstrip("/") + path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))


def _line(value: str | None) -> str:
    return " ".join((value or "").split())


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit (payload None) that refers to one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {_line(url)}", f"WARC-Page-ID: {'' if page_id is None else page_id}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if payload is None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes] | None:
    """Headers (lower-case names) and block of a record; None if it isn't one."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not gap or not lines[0].startswith("WARC/"):
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    if not {"warc-type", "warc-record-id", "content-length"} <= fields.keys() or not fields["content-length"].isdigit():
        return None
    return fields, rest[:int(fields["content-length"])]


def with_references(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``pages`` with payload_bytes, payload_digest and refers_to.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest page_id
    stands for the others, whose refers_to names it.  A null html is an empty payload.  A null
    page_id stands for no other page; repeated rows of a page that stands for others all keep
    their payload.  Only page numbers and digests are grouped by digest.  What they refer to then
    joins the payloads by page and digest, so many copies of one page don't gather in a task.
    """
    sized = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    sized = sized.select("*", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    large = stored(sized.where(F.col("payload_bytes") >= least_bytes).select(F.col("page_id").alias("page"), F.col("payload_digest").alias("digest")), "page-digests")
    shown = large.groupBy("digest").agg(F.max("page").alias("kept"), F.count("*").alias("copies")).where("copies > 1 and kept is not null").drop("copies")
    others = large.join(shown, "digest").where("not page <=> kept").distinct()
    joined = sized.join(others, F.col("page_id").eqNullSafe(F.col("page")) & (F.col("payload_digest") == F.col("digest")), "left")
    return joined.select("page_id", "url", "payload_bytes", "payload_digest", F.col("kept").alias("refers_to"),
                         F.when(F.col("kept").isNull(), F.col("payload")).alias("payload"))


def write_archives(pages: DataFrame, folder: str, level: int = 6, most_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (as ``with_references`` gives them) to archives; return path, size, records.

    Each task attempt writes files of its own, and the list of files is committed by Spark with
    the task that wrote them, so files of lost or repeated attempts are never read.
    """
    columns = ["page_id", "url", "payload", "payload_digest", "payload_bytes", "refers_to"]
    default = default_storage(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_storage(folder, default)
        out, path, size, count, done = None, "", 0, 0, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, size, count = f"part-{uuid.uuid4().hex}.warc.gz", 0, 0
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                pack = zlib.compressobj(level, zlib.DEFLATED, 31)
                data = pack.compress(record(*row)) + pack.flush()
                out.write(data)
                size, count = size + len(data), count + 1
                if size >= most_bytes:
                    out.close()
                    done.append((f"{folder}/{path}", size, count))
                    out = None
        if out:
            out.close()
            done.append((f"{folder}/{path}", size, count))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["path", "size", "records"])

    listed = pages.select(*columns).mapInArrow(run, "path string, size long, records long")
    listed.write.parquet(f"{folder}/files.parquet")
    return pages.sparkSession.read.parquet(f"{folder}/files.parquet")


def _members(file, size: int, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and blocks of records that start in [start, end), the first found by its magic."""
    at, found = start, False
    while at < end:
        if not found:
            file.seek(at)
            window = file.read(min(BLOCK, end - at) + len(MAGIC) - 1)
            place = window.find(MAGIC)
            if place < 0:
                at += max(1, len(window) - len(MAGIC) + 1)
                continue
            at += place
        file.seek(at)
        inflate, data, used, sound = zlib.decompressobj(31), [], 0, True
        while not inflate.eof and at + used < size:
            raw = file.read(4096 if not used and not found else BLOCK // 8)
            try:
                data.append(inflate.decompress(raw))
            except zlib.error:
                sound = False
                break
            used += len(raw)
            if not found and not b"".join(data[:1]).startswith(b"WARC/"[:len(data[0])]):
                sound = False
                break
        sound = sound and inflate.eof
        held = parse(b"".join(data)) if sound else None
        if held:
            yield held
        if held or sound and found:
            at, found = at + used - len(inflate.unused_data), True
        elif found:
            found, at = False, at + 1
        else:
            at += 1


def _number(value: str | None) -> int | None:
    return int(value) if re.fullmatch(r"-?[0-9]{1,18}", value or "") else None


def _digest(value: str) -> str | None:
    """A SHA-1 in lower-case hexadecimal digits, from these or base 32; None for other digests."""
    kind, _, code = value.rpartition(":")
    if kind.lower() not in ("", "sha1"):
        return None
    if re.fullmatch("[A-Za-z2-7]{32}", code):
        return base64.b32decode(code.upper()).hex()
    return code.lower() if re.fullmatch("[0-9A-Fa-f]{40}", code) else None


def _row(fields: dict[str, str], block: bytes) -> tuple:
    """A record as ``read_archives`` returns it; headers that say nothing usable are null."""
    body, stated = block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, body = block.partition(b"\r\n\r\n")
        stated = next((_number(x[15:].strip().decode("latin-1")) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
    return (fields["warc-type"], _number(fields.get("warc-page-id")), fields.get("warc-target-uri"), _number(fields.get("warc-refers-to-page-id")),
            _digest(fields.get("warc-payload-digest", "")), len(body) if stated is None else stated, None if fields["warc-type"] == "revisit" else body)


def read_archives(files: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """All records of the listed archives (path, size), one row each, in ranges dealt over tasks.

    Damaged stretches are passed over up to the next sound record, and so are gzip members that
    hold something else.  Columns: record_type, page_id, url, refers_to, payload_digest and
    payload_bytes as the headers state them, and payload (null for revisits).
    """
    names = ["record_type", "page_id", "url", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    default = default_storage(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = open_storage(path, default)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for fields, block in _members(file, size, start, min(size, start + range_bytes)):
                        rows.append(_row(fields, block))
                        held += len(block)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    ranges = files.where("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(parts).mapInArrow(run, "record_type string, page_id long, url string, refers_to long, payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records.

    For responses, size and digest are taken anew from the payload that was read; a revisit has
    those of the payload it refers to.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    files = write_archives(with_references(pages), new_run_folder(spark, "warc"))
    records = read_archives(files)
    held = F.col("payload").isNotNull()
    return records.select("page_id", F.when(held, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                          F.when(held, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
                          "record_type", "refers_to")
