"""Converting ARC archives of crawled pages to WARC, and reading WARC back.

An ARC file starts with a version block that names the fields of its header
lines; each record is such a line and as many bytes as it declares. The WARC
record made from it gets an identifier, a timestamp, a type and a digest, and
of equal payloads only the first is kept, the others refer to it.

WARC files are written by Spark's text writer, whose row separator is the end
of a WARC record, and read whole, a file a row.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"  # after the headers of a record, and after its content
LEAST_SHARED = 100  # bytes of a payload from which copies are only referred to
#: Fields of a header line after the address, by the version in the version block.
ARC_FIELDS = {
    "1": ("ip", "date", "mime", "length"),
    "2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORD_TYPE = "source_key long, url string, date string, record_id string, http string, payload binary, size long, digest string"


def read_arc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record after the version block; ``at`` is the place of its header line.

    A header line is read from its end, as old addresses may hold spaces. A
    content that is cut off, or a line with too few fields, is an error.
    """
    at, fields = 0, None
    while at < len(content):
        if content[at : at + 1] == b"\n":  # between records
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        names = fields or ARC_FIELDS["1"]  # the version block's own line always has the first form
        parts = line.rsplit(" ", len(names))
        if end < 0 or len(parts) != len(names) + 1 or not parts[-1].isdigit():
            raise ValueError(f"not an ARC header line at byte {at}: {line[:100]!r}")
        header = dict(zip(("url", *names), parts, strict=True))
        body = content[end + 1 : end + 1 + int(header["length"])]
        if len(body) < int(header["length"]):
            raise ValueError(f"an ARC record is cut off at byte {at}")
        header["at"], at = str(at), end + 1 + len(body)
        if fields is None:
            version = body[:1].decode()
            if not header["url"].startswith("filedesc:") or version not in ARC_FIELDS:
                raise ValueError("an ARC file must start with a version block of version 1 or 2")
            fields = ARC_FIELDS[version]
        else:
            yield header, body


def parse_archives(archives: DataFrame, content: str = "content", key_header: str = "X-Source-Key") -> DataFrame:
    """One row for each record of ARC files, with what its WARC record needs.

    ``source_key`` is the number in the record's HTTP header of that name, if any.
    The digest is the payload's SHA-256. A record's identifier also follows from
    its place and its archive, so that repeated records have different ones.
    Null and empty files have no records.
    """
    number = re.compile(rf"^{re.escape(key_header)}: *(-?\d+)", re.MULTILINE | re.IGNORECASE)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows, archive = [], hashlib.sha256(bytes(data or b"")).hexdigest()
                for header, body in read_arc(bytes(data or b"")):
                    http, _, payload = body.partition(END.encode())
                    head = http.decode("utf-8", "replace")
                    found, digest = number.search(head), hashlib.sha256(payload).hexdigest()
                    d = header["date"].ljust(14, "0")
                    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{header['url']} {date} {archive} {header['at']}")
                    rows.append((int(found[1]) if found else None, header["url"], date, f"<urn:uuid:{name}>", head, payload, len(payload), digest))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_TYPE.split(", ")]).astype({"source_key": "Int64"})

    return archives.select(F.col(content).alias("content")).mapInPandas(parse, RECORD_TYPE)


def write_warc(records: DataFrame, path: str) -> None:
    """Write parsed records as compressed WARC files into the new folder ``path``.

    Of equal payloads of LEAST_SHARED bytes or more, the one with the smallest
    key, then identifier, is a response; the others are revisits without content.
    """
    large = records.where(F.col("size") >= LEAST_SHARED)
    firsts = large.groupBy("digest").agg(F.min(F.struct("source_key", "record_id")).alias("first"), F.count("*").alias("copies"))
    rows = records.join(firsts.where("copies > 1").select("digest", "first"), "digest", "left")
    again = F.coalesce((F.col("size") >= LEAST_SHARED) & (F.col("first.record_id") != F.col("record_id")), F.lit(False))
    block = F.concat(F.col("http"), F.lit(END), F.when(again, F.lit("")).otherwise(F.col("payload").cast("string")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    text = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.col("first.record_id")),
            F.coalesce(line("X-Refers-To-Key", F.col("first.source_key")), F.lit("")),
        )).otherwise(""),
        F.coalesce(line("X-Source-Key", F.col("source_key")), F.lit("")),
        line("X-Payload-Length", F.col("size")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(END), F.col("block"),
    )
    rows.withColumn("block", block).select(text.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``source_key, record_type, payload_bytes, payload_digest, refers_to`` of each record.

    Sizes and digests of responses are those of the content read, which must
    agree with the record's header.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                content, at, rows = zlib.decompress(bytes(data), 31), 0, []
                while at < len(content):
                    end = content.index(END.encode(), at)
                    header = dict(x.split(": ", 1) for x in content[at:end].decode("utf-8", "replace").split("\r\n")[1:])
                    start = end + len(END)
                    at = start + int(header["Content-Length"])
                    if content[at : at + len(END)] != END.encode():
                        raise ValueError("a WARC record doesn't end where it declares")
                    payload = content[start:at].partition(END.encode())[2]
                    at += len(END)
                    size, digest = int(header["X-Payload-Length"]), header["WARC-Payload-Digest"].removeprefix("sha256:")
                    if header["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"the content of {header['WARC-Record-ID']} differs from its digest")
                    rows.append((header.get("X-Source-Key"), header["WARC-Type"], size, digest, header.get("X-Refers-To-Key")))
                yield pd.DataFrame(rows, columns=["source_key", "record_type", "payload_bytes", "payload_digest", "refers_to"], dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt.gz").load(path).select("content")
    rows = files.mapInPandas(parse, "source_key string, record_type string, payload_bytes long, payload_digest string, refers_to string")
    return rows.withColumns({k: F.col(k).cast("long") for k in ("source_key", "refers_to")})
