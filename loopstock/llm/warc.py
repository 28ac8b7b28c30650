"""WARC archives that store each payload once.

``write_archive`` turns web pages into WARC 1.1 records.  Pages are addressed
by the SHA-256 digest of their payload: of all pages with the same payload the
one with the smallest id becomes a ``response`` record that carries the bytes,
and the others become ``revisit`` records, which are headers only and name the
response they repeat.  ``read_archive`` parses the records back and verifies
every digest; ``restore`` joins revisits to the response that has their payload.

Spark's text writer writes the files: a record ends with two line ends, which
is the writer's line separator here.  So archives can lie in any store that
Spark can write to.  Payloads pass through one shuffle; only digests and ids
are grouped, so a page copied a million times costs its group one row a task.

Null payloads count as empty.  Rows that repeat a page (same id, same payload)
each get a record of the same type.  Payloads shorter than ``min_shared``
bytes always become responses, since a revisit would save nothing.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.llm.expressions import bind

END = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit("")) for name, value in fields])


def write_archive(pages: DataFrame, path: str, captured_at: str, min_shared: int = 100) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) to gzipped WARC files in ``path``.

    ``captured_at`` is the capture time of all pages, as ``2025-01-31T00:00:00Z``.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    shared = (
        pages.select("page_id", payload.alias("payload"))
        .filter(F.octet_length("payload") >= min_shared)
        .groupBy(F.sha2(F.col("payload").cast("binary"), 256).alias("digest"))
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    repeats = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}"),
        lines(("Content-Type", F.lit("text/html; charset=UTF-8")), ("Content-Length", F.octet_length("payload").cast("string"))),
        F.lit(END),
    )
    about = lines(
        ("WARC-Record-ID", record_uri(F.col("page_id"))),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Target-URI", F.regexp_replace("url", "[\\r\\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
    )
    revisit = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: revisit{END}"),
        about,
        lines(("WARC-Refers-To", record_uri(F.col("original"))), ("WARC-Profile", F.lit(REVISIT)), ("Content-Length", F.lit("0"))),
        F.lit(END),
    )
    response = bind(
        F.concat(http, F.col("payload")),
        lambda block: F.concat(
            F.lit(f"WARC/1.1{END}WARC-Type: response{END}"),
            about,
            lines(("Content-Length", F.octet_length(block).cast("string"))),
            F.lit(END),
            block,
        ),
    )
    records = rows.join(shared, "digest", "left").select(F.when(repeats, revisit).otherwise(response).alias("value"))
    records.write.option("lineSep", END + END).option("compression", "gzip").text(path)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Fields, exact header bytes and block of each record of an uncompressed WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at) + 4
        header = content[at:end]
        fields = dict(line.split(": ", 1) for line in header.decode().split(END)[1:-2])
        at = end + int(fields["Content-Length"])
        yield fields, header, content[end:at]
        if content[at : at + 4] != b"\r\n\r\n":
            raise ValueError(f"no record end at byte {at}")
        at += 4


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``: ``page_id, record_type, refers_to, payload_digest, header, payload``.

    ``header`` holds the exact bytes of the record header.  A revisit has no
    payload of its own (null).  A payload that does not match its digest fails the job.
    """

    def page(uri: str | None) -> int | None:
        number = re.fullmatch("<urn:page:(-?[0-9]+)>", uri or "")
        return int(number[1]) if number else None

    def records(batches):
        for b in batches:
            for file in b.column(0):
                rows, held = [], 0
                for fields, header, block in parse_records(gzip.decompress(file.as_py())):
                    digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha256:"), None
                    if fields["WARC-Type"] == "response":
                        payload = block[block.index(b"\r\n\r\n") + 4 :]
                        if hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
                    rows.append((page(fields["WARC-Record-ID"]), fields["WARC-Type"], page(fields.get("WARC-Refers-To")), digest, header, payload))
                    held += len(block)
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["page_id", "record_type", "refers_to", "payload_digest", "header", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.binary()]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(
        records, "page_id bigint, record_type string, refers_to bigint, payload_digest string, header binary, payload binary"
    )


def restore(records: DataFrame, *values: str) -> DataFrame:
    """``records`` with the named columns of each revisit taken from the response that it repeats."""
    originals = (
        records.filter("record_type = 'response'")
        .join(records.filter("record_type = 'revisit'").select("payload_digest").distinct(), "payload_digest", "left_semi")
        .dropDuplicates(["payload_digest"])
        .select("payload_digest", *[F.col(v).alias(f"_original_{v}") for v in values])
    )
    joined = records.join(originals, "payload_digest", "left")
    return joined.withColumns({v: F.coalesce(v, f"_original_{v}") for v in values}).select(records.columns)
