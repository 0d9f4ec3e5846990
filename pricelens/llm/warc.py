"""Web archives: pages written as WARC records, and whole-file gzip archives made seekable.

Spark's text writer puts many records into one gzip stream per file. The
normaliser inflates each stream once, rewrites every record as a gzip member
of its own and writes an index of their offsets beside the archive, so that a
reader can fetch any record without inflating the others.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import new_work_dir, store

END = b"\r\n\r\n"
CHUNK = 1 << 20
RECORD_URI = "urn:page:"
CAPTURED = "1970-01-01T00:00:00Z"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, archive string, offset long")


def sha1_base32(data: Column) -> Column:
    """The digest as archives write it: 20 bits of the hexadecimal digits give four base-32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def as_records(pages: DataFrame, min_revisit_bytes: int = 0, captured: str = CAPTURED) -> DataFrame:
    """One text column ``value`` with a WARC record for each page, without its closing empty lines.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest page_id carries the payload and the others refer to it.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", sha1_base32(F.col("payload").cast("binary")))
    size = F.octet_length("payload")
    named = pages.where((size >= min_revisit_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    shared = named.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
    revisits = store(named.join(shared.where("first < original"), "digest").where("page_id < original")
                     .select("page_id", "digest", "original").distinct(), "revisits")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size.cast("string"), F.lit("\r\n\r\n"))
    again = F.col("original").isNotNull()
    uri = F.concat(F.lit(f"<{RECORD_URI}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), uri,
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        F.lit(f"\r\nWARC-Date: {captured}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit(f"\r\nWARC-Refers-To: <{RECORD_URI}"), F.col("original").cast("string"), F.lit(">"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(again, 0).otherwise(size)).cast("string"), F.lit("\r\n\r\n"))
    return (pages.join(revisits, ["page_id", "digest"], "left")
            .select(F.concat(header, http, F.when(again, "").otherwise(F.col("payload"))).alias("value")))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write archives of one gzip stream each."""
    (as_records(pages, min_revisit_bytes).write.option("lineSep", END.decode())
     .option("compression", "gzip").text(folder))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if "://" in uri or uri.startswith("file:")
                                  else f"file://{uri}")


def read_header(stream) -> tuple[bytes, dict[str, str]] | None:
    """The raw header of the next record and its fields; None at the end."""
    raw = b""
    while not raw.endswith(END):
        line = stream.readline()
        if not line:
            return None
        if raw or line.strip():
            raw += line
    fields = (line.split(": ", 1) for line in raw.decode().split("\r\n")[1:] if ": " in line)
    return raw, {name.lower(): value for name, value in fields}


def rewrite(source, target) -> Iterator[dict]:
    """Copy each record of an inflated stream into a gzip member of its own; yields index entries."""
    offset = 0
    while found := read_header(source):
        raw, fields = found
        left = int(fields["content-length"])
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        size = target.write(member.compress(raw))
        while left:
            data = source.read(min(CHUNK, left))
            if not data:
                raise EOFError(f"record {fields['warc-record-id']} is cut short")
            size += target.write(member.compress(data))
            left -= len(data)
        size += target.write(member.compress(END) + member.flush())
        yield {"id": fields["warc-record-id"], "offset": offset, "length": size}
        offset += size


def files_in(spark: SparkSession, folder: str) -> DataFrame:
    """The archives of a folder, one to a task."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    return files.repartition(max(1, files.count()))


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every archive of ``source`` into ``target``; one row (archive, index, records) for each.

    A task that runs twice writes two archives of different names; the
    returned table names the complete ones.
    """

    def normalise(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = open_folder(target)
        system.create_dir(folder, recursive=True)
        for path in (p for batch in batches for p in batch["path"]):
            name = f"{posixpath.basename(path).split('.')[0]}-{TaskContext.get().taskAttemptId()}"
            archive, index = f"{name}.warc.gz", f"{name}.index.jsonl"
            origin, origin_path = open_folder(path)
            records = 0
            with (origin.open_input_stream(origin_path, compression=None) as packed, gzip.open(packed) as stream,
                  system.open_output_stream(f"{folder}/{archive}", compression=None) as out,
                  system.open_output_stream(f"{folder}/{index}", compression=None) as entries):
                for entry in rewrite(stream, out):
                    entries.write(json.dumps(entry).encode() + b"\n")
                    records += 1
            yield pd.DataFrame({"archive": [archive], "index": [index], "records": [records]})

    return store(files_in(spark, source).mapInPandas(normalise, "archive string, index string, records long"),
                 "archives")


def page_of(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(RECORD_URI)
    return int(number) if number else None


def read_record(member: bytes) -> dict:
    """Fields of one record; digest and size of a payload are taken from the payload itself."""
    head, _, block = gzip.decompress(member).partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(END)
    revisit = fields["WARC-Type"] == "revisit"
    stated = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = (fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
    return {"page_id": page_of(fields["WARC-Record-ID"]), "payload_bytes": stated if revisit else len(payload),
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": page_of(fields.get("WARC-Refers-To")), "url": fields["WARC-Target-URI"]}


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of normalised archives, each fetched by its index entry."""

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        for batch in batches:
            for archive, index in zip(batch["archive"], batch["index"], strict=True):
                with system.open_input_stream(f"{path}/{index}", compression=None) as entries:
                    wanted = [json.loads(line) for line in entries.read().splitlines()]
                rows = []
                with system.open_input_file(f"{path}/{archive}") as packed:
                    for entry in wanted:
                        packed.seek(entry["offset"])
                        record = read_record(packed.read(entry["length"]))
                        rows.append(record | {"archive": archive, "offset": entry["offset"]})
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.repartition(max(1, archives.count())).mapInPandas(read, RECORDS)


def archive_pages(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write pages to seekable archives and read every record back.

    One row per page: page_id, payload_bytes, payload_digest, record_type,
    refers_to, url, archive and offset. A null html is an empty payload. A
    page without page_id is always a response. Repeated rows are archived
    each, with the same record type. Other columns are ignored.
    """
    spark = pages.sparkSession
    streams, folder = new_work_dir(spark, "gzip-streams"), new_work_dir(spark, "warc")
    write_archives(pages, streams, min_revisit_bytes)
    return read_archives(normalise_archives(spark, streams, folder), folder)
