"""Write web pages as WARC records in ZIP packages, and read them by range.

A package holds two stored (uncompressed) members: the records, each a gzip
member of its own, and an index of their places.  The reader finds the
members from the ZIP directories, 64-bit ones included, reads the index, and
then fetches single records by their byte ranges; nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.llm.text import read_columns, saved
from dashprep.session import fresh_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 64 << 20    # payload after which a task starts another package
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local, hdfs, gs or s3 address; Spark's s3a and s3n mean s3."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/*", "/", path)))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the HTTP headers of its page and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",             # the table has no time of capture
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "urn:page:none"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write every page to ZIP packages below ``folder``, and return their paths.

    Of pages with equal payloads, the one with the largest id is a response
    and the others revisit it.  Null pages have an empty payload.  Rows
    without an id are left out; rows that repeat id and payload are written
    each.  A task that is run again writes new files, and only those of its
    successful run are returned.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    pages = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
        F.sha1(html).alias("digest"))
    keys = pages.select("id", "digest").distinct()
    responses = keys.groupBy("digest").agg(F.max("id").alias("response"))
    originals = keys.join(responses, "digest").where("id <> response")
    placed = pages.join(originals, ["id", "digest"], "left").select("id", "url", "html", "response")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, rows = [], ((i, u, h, r) for b in batches for i, u, h, r in zip(*(c.to_pylist() for c in b.columns)))
        row = next(rows, None)
        while row is not None:
            name = f"{folder}/{uuid.uuid4().hex}.wacz"
            system, path = _open(name)
            system.create_dir(path.rpartition("/")[0], recursive=True)
            index, offset, size = [], 0, 0
            with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and size < PACKAGE_BYTES:
                        record = gzip.compress(warc_record(*row), 4, mtime=0)
                        index.append(json.dumps({"id": row[0], "offset": offset, "length": member.write(record)}))
                        offset, size = offset + len(record), size + len(row[2])
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            paths.append(name)
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return saved(placed.mapInArrow(write, "path string"), "packages")


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member of a ZIP file, by name.

    ``file`` needs ``seek`` and ``read``.  Raises ValueError if there is no
    directory; compressed members are left out, as they cannot be read by range.
    """
    def at(offset: int, n: int) -> bytes:
        file.seek(offset)
        return file.read(n)

    tail_start = max(0, size - 22 - 0xFFFF)              # a comment of up to 65,535 bytes may follow
    tail = at(tail_start, size - tail_start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = tail_start + end - 20
    if locator >= 0 and (found := at(locator, 20))[:4] == b"PK\6\7":
        record = at(struct.unpack_from("<Q", found, 8)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, out, p = at(start, length), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, p + 10)
        packed, full = struct.unpack_from("<II", directory, p + 20)
        n_name, n_extra, n_comment = struct.unpack_from("<HHH", directory, p + 28)
        header, = struct.unpack_from("<I", directory, p + 42)
        name = directory[p + 46:p + 46 + n_name].decode()
        extra = directory[p + 46 + n_name:p + 46 + n_name + n_extra]
        while len(extra) >= 4:                           # 64-bit values stand in for those that are all ones
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == zipfile.ZIP_STORED:
            local = at(header, 30)
            out[name] = header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed
        p += 46 + n_name + n_extra + n_comment
    return out


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one uncompressed record."""
    head, _, block = record.partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def read_packages(paths: DataFrame) -> DataFrame:
    """All records of the packages in a one-column table of paths.

    Returns (page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload).  The payload of a revisit is null; its size and
    digest are those of the page.  Raises ValueError for a damaged package or
    a payload that does not match its digest.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            system, at = _open(path)
            with system.open_input_file(at) as file:
                found = members(file, file.size())
                file.seek(found[INDEX][0])
                index = [json.loads(x) for x in file.read(found[INDEX][1]).decode().split("\n")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(index), pa.string()), pa.array([found[RECORDS][0] + x["offset"] for x in index]),
                 pa.array([x["length"] for x in index])], ["path", "offset", "length"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for path, offset, length in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                    if path != opened:
                        system, at = _open(path)
                        opened, file = path, system.open_input_file(at)
                    file.seek(offset)
                    warc, http, payload = parse_record(gzip.decompress(file.read(length)))
                    original = re.search(r"-?\d+|$", warc.get("WARC-Refers-To", ""))[0]
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    if not original and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record {warc['WARC-Record-ID']} in {path}")
                    rows.append({
                        "page_id": int(warc["WARC-Record-ID"][10:-1]), "url": warc["WARC-Target-URI"],
                        "record_type": warc["WARC-Type"], "refers_to": int(original) if original else None,
                        "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
                        "payload": None if original else payload})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]))

    each = paths.repartition(max(1, paths.count()))      # a task for each package
    ranges = each.mapInArrow(locate, "path string, offset bigint, length bigint")
    return ranges.mapInArrow(fetch, "page_id bigint, url string, record_type string, refers_to bigint, "
                                    "payload_bytes bigint, payload_digest string, payload binary")


def web_archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the packages back, and list the records."""
    pages = read_columns(spark, base_dir, "pages", "page_id", "url", "html")
    return read_packages(write_packages(pages, fresh_folder(spark, "web-archive"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
