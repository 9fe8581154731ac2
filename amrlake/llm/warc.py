"""Write web pages to WARC archives with an index, and read records back by byte range.

Each task writes its pages to an archive file of its own, one gzip member a record, and
returns an index row a record: file, offset, length, URL and digest. The index is the
result; a file that a lost task left behind has no index rows and is never read. To
read, index rows are selected first, sorted by file and offset and dealt out in ranges;
records that lie close together are fetched in one read.

Pages with the same content are archived once. The others become revisit records, which
have only headers and name the record that holds the content.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.llm.tables import broadcast_if_small, stored
from amrlake.sources.storage import new_run_root

# Archive files are closed beyond this size.
FILE_BYTES = 1 << 30
# Records with at most GAP_BYTES between them are fetched together, up to READ_BYTES at once.
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23
COMPRESSION = 6
# Bytes of an archive that one task reads.
TASK_BYTES = 1 << 24
INDEX = "id {}, url string, record_type string, payload_digest string, file string, offset bigint, length bigint"
RECORDS = "id {}, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page: object) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def warc_record(page: object, url: str | None, payload: bytes, refers_to: object, date: str) -> tuple[bytes, str, str]:
    """A record's bytes, type and payload digest. ``refers_to`` is None for a response."""
    kind = "response" if refers_to is None else "revisit"
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_name(page),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else record_name(refers_to),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", kind, digest


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(warc["Content-Length"])]
    http_head, _, payload = block.partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http_head.decode().split("\r\n")[1:]), payload


def write_archive(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0
) -> DataFrame:
    """Archive all pages as files in ``folder`` and return the stored index.

    Of the pages with equal content of at least ``min_bytes`` bytes, the one with the
    largest id is a response and the others revisit it; smaller ones are all responses.
    Rows that share the largest id are all responses, as are rows without an id. NULL
    content is empty. ``folder`` must be storage that all executors reach.
    """
    kind = pages.schema[id_col].dataType.simpleString()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        file = None
        for batch in batches:
            rows = []
            for page in batch.select(["id", "url", "payload", "refers_to"]).to_pylist():
                if file is None or offset >= FILE_BYTES:
                    if file is not None:
                        file.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    file = store.open_output_stream(f"{root}/{name}", compression=None)
                record, record_type, digest = warc_record(page["id"], page["url"], page["payload"], page["refers_to"], date)
                member = gzip.compress(record, COMPRESSION, mtime=0)
                file.write(member)
                rows.append((record_type, digest, name, offset, len(member)))
                offset += len(member)
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            made = [pa.array(values, type) for values, type in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), *made],
                ["id", "url", "record_type", "payload_digest", "file", "offset", "length"],
            )
        if file is not None:
            file.close()

    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("content", F.when(F.octet_length("payload") >= min_bytes, F.sha1("payload")))
    copies = rows.groupBy("content").agg(F.max("id").alias("response"), F.count("*").alias("pages"))
    copies = stored(copies.where("pages > 1 AND content IS NOT NULL").select("content", "response"), "copies")
    judged = rows.join(broadcast_if_small(copies), "content", "left").select(
        "id", "url", "payload", F.when(F.col("id") < F.col("response"), F.col("response")).alias("refers_to")
    )
    return stored(judged.mapInArrow(write, INDEX.format(kind)), "index")


def read_ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Group index rows, sorted by file and offset, so that each group is fetched in one read."""
    group: list[dict] = []
    for row in rows:
        if group and (
            row["file"] != group[-1]["file"]
            or row["offset"] - group[-1]["offset"] - group[-1]["length"] > GAP_BYTES
            or row["offset"] + row["length"] - group[0]["offset"] > READ_BYTES
        ):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Return (id, record_type, refers_to, payload_bytes, payload_digest, payload) of the indexed records.

    ``index`` is any selection of rows of the index. Size and digest are those of the full
    content: of a response they are computed from the bytes read, of a revisit they are
    taken from its headers. ``refers_to`` is the id of the revisited page, as text.
    ``payload`` is NULL for revisits, and for all records unless ``with_payload`` is set.
    """
    kind = index.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        schema = None
        for batch in batches:
            schema = schema or pa.schema(
                [batch.schema.field("id"), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
            )
            for group in read_ranges(batch.to_pylist()):
                start = group[0]["offset"]
                with store.open_input_file(f"{root}/{group[0]['file']}") as file:
                    data = file.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
                records = []
                for row in group:
                    member = data[row["offset"] - start : row["offset"] - start + row["length"]]
                    warc, http, payload = parse_record(gzip.decompress(member))
                    whole = warc["WARC-Type"] == "response"
                    records.append(
                        {
                            "id": row["id"],
                            "record_type": warc["WARC-Type"],
                            "refers_to": None if whole else warc["WARC-Refers-To"][len("<urn:page:") : -1],
                            "payload_bytes": len(payload) if whole else int(http["Content-Length"]),
                            "payload_digest": payload_digest(payload) if whole else warc["WARC-Payload-Digest"].partition(":")[2],
                            "payload": payload if whole and with_payload else None,
                        }
                    )
                yield pa.RecordBatch.from_pylist(records, schema)

    chosen = index.select("id", "file", "offset", "length")
    # Index rows are small and what they point to is not, so tasks are sized by the latter.
    tasks = 1 + (chosen.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    ordered = chosen.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, RECORDS.format(kind))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read every record back and report what it holds."""
    archive = f"{new_run_root(spark, 'warc')}/archive"
    index = write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    records = read_records(index, archive, with_payload=False)
    return records.select(
        F.col("id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(index.schema["id"].dataType).alias("refers_to"),
    )
