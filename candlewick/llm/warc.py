"""WARC archives as a Spark data source, and archiving pages without repeated payloads.

``spark.read.format("warc")`` plans one partition per archive file. A reader
parses a record's headers first. Predicates on header columns are given as
options, such as ``option("record_type", "response")``: records that fail them
are skipped unread, and so are payloads that are not wanted
(``option("payload", "false")``). Options are used because Spark 4.1 keeps a
filter pushed into a Python source for later queries on the same DataFrame,
which would then miss rows. Writing goes through the same source. Register it
once per session with ``register(spark)``.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from candlewick.llm import corpus
from candlewick.session import new_run_dir

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
WRITTEN = 4_000_000  # bytes gathered before they are written out

# WARC header of each column that comes from one.
_HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
            "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
_DATE = "1970-01-01T00:00:00Z"  # archives of the same pages are equal byte for byte


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    temporary: str
    final: str


class WarcSource(DataSource):
    """Options: ``path``, the folder of the archives; ``payload``, "false" to leave payloads unread;
    the name of a header column with the value that its records must have."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA if self.options.get("payload", "true") == "true" else SCHEMA.replace(", payload binary", "")

    def reader(self, schema) -> WarcReader:
        wanted = {c: self.options[c] for c in _HEADERS if c in self.options}
        return WarcReader(self.options["path"], schema.names, wanted)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str], wanted: dict[str, str]):
        self.path, self.columns, self.wanted = path, columns, wanted

    def partitions(self) -> list[ArchiveFile]:
        system, root = _open(self.path)
        files = system.get_file_info(fs.FileSelector(root, recursive=False))
        return [ArchiveFile(f.path) for f in sorted(files, key=lambda f: f.path)
                if f.type == fs.FileType.File and f.path.endswith(".warc")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.path)
        schema = pa.schema([(c, pa.binary() if c == "payload" else pa.int64() if c == "payload_bytes" else pa.string())
                            for c in self.columns])
        rows, size = [], 0
        with system.open_input_file(partition.path) as stream:
            for row in records(stream, self.wanted, "payload" in self.columns):
                rows.append(row)
                size += 200 + len(row.get("payload") or b"")
                if size > WRITTEN:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def records(stream, wanted: dict[str, str], with_payload: bool) -> Iterator[dict]:
    """The records of an open archive that match ``wanted``; other payloads are skipped over."""
    lines = _Lines(stream)
    while (first := lines.headers()) is not None:
        length = int(first["content-length"])
        row = {column: first.get(name) for column, name in _HEADERS.items()}
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
        end = lines.at + length
        if all(row[c] == value for c, value in wanted.items()):
            http = lines.headers() or {}
            row["payload_bytes"] = int(http.get("content-length", end - lines.at))
            row["payload"] = lines.take(end - lines.at) if with_payload and row["record_type"] != "revisit" else None
            yield row
        lines.skip_to(end + 4)  # two line ends close a record


class _Lines:
    """Reads header lines and payloads from a stream through one buffer."""

    def __init__(self, stream, chunk: int = 1 << 20):
        self.stream, self.chunk, self.buffer, self.start, self.at = stream, chunk, b"", 0, 0

    def headers(self) -> dict[str, str] | None:
        """The next header lines up to the empty one, by lower-case name; None at the end."""
        while (end := self.buffer.find(b"\r\n\r\n", self.at - self.start)) < 0:
            if not (more := self.stream.read(self.chunk)):
                return None
            self.buffer = self.buffer[self.at - self.start:] + more
            self.start = self.at
        lines = self.buffer[self.at - self.start:end].decode("utf-8").split("\r\n")
        self.at = self.start + end + 4
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}

    def take(self, size: int) -> bytes:
        begin = self.at - self.start
        missing = begin + size - len(self.buffer)
        if missing > 0:
            self.buffer += self.stream.read(missing)
        self.at += size
        return self.buffer[begin:begin + size]

    def skip_to(self, place: int) -> None:
        if place > self.start + len(self.buffer):
            self.stream.seek(place)
            self.buffer, self.start = b"", place
        self.at = place


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a temporary name; the commit gives it its final name."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        name = uuid.uuid4().hex
        made = Written(posixpath.join(root, f"_{name}.part"), posixpath.join(root, f"{name}.warc"))
        with system.open_output_stream(made.temporary, buffer_size=WRITTEN) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(record(row))
        return made

    def commit(self, messages: list[Written | None]) -> None:
        system, _ = _open(self.path)
        for m in filter(None, messages):
            system.move(m.temporary, m.final)

    def abort(self, messages: list[Written | None]) -> None:
        system, _ = _open(self.path)
        for m in filter(None, messages):
            system.delete_file(m.temporary)


def record(row: dict) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers, which hold the payload's length, and no payload."""
    revisit = row["record_type"] == "revisit"
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    body = http if revisit else http + (row["payload"] or b"")
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {row['record_id']}",
             f"WARC-Date: {_DATE}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{row['payload_digest']}", f"Content-Length: {len(body)}"]
    if row["target_uri"]:
        lines.append("WARC-Target-URI: " + "".join(row["target_uri"].split()))
    if revisit:
        lines += [f"WARC-Refers-To: {row['refers_to']}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def register(spark: SparkSession) -> None:
    spark.dataSource.register(WarcSource)


def base32_sha1(payload):
    """The SHA-1 of a binary column in upper-case base 32: five hex digits are four base-32 digits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id):
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records for pages (page_id, url, html): equal payloads are stored once.

    Of equal payloads of at least ``least_bytes`` bytes the one with the
    largest page_id is the response and the others revisit it. A null page is
    an empty payload, a null url leaves the target out. Rows that repeat a
    whole page_id and payload are responses each.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = (pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
            .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
            .withColumn("payload_digest", base32_sha1(F.col("payload"))))
    # Only digests, partly counted before the shuffle: a payload with many copies costs no more than another.
    repeated = (rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies"))
                .where("copies > 1").select("payload_digest", "kept_id"))
    revisit = F.col("kept_id").isNotNull() & (F.col("kept_id") != F.col("page_id")) & (
        F.col("payload_bytes") >= least_bytes)
    return rows.join(repeated, "payload_digest", "left").select(
        _record_id(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, _record_id(F.col("kept_id"))).alias("refers_to"), "payload_digest", "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write pages as archives into ``folder`` and return the records read back from there, without payloads."""
    spark = pages.sparkSession
    register(spark)
    page_records(pages, least_bytes).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").option("payload", "false").load(folder)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold for each."""
    found = archive(corpus.table(spark, base_dir, "pages"), new_run_dir(spark, "archives"))
    page = r"urn:page:(-?\d+)"
    return found.select(
        F.regexp_extract("record_id", page, 1).cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.expr(f"try_cast(regexp_extract(refers_to, r'{page}', 1) as long)").alias("refers_to"))
