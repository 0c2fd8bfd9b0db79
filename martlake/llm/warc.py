"""Web archives: writing pages as WARC records, and reading records back by byte range.

Archives are gzip files with a member for each record, so a record can be read
and unpacked alone. Writing returns the index: archive, offset, length, URL
and digest of each record. Readers take the records they want from the index
and fetch neighbouring ones with one read.

Every attempt of a task writes files of its own, and the index names only
those of attempts that succeeded. What a lost executor leaves behind is never
read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.session import fresh_dir, stored

_LINE = "\r\n"
_END = "\r\n\r\n"
#: Payloads with fewer bytes are always stored in full.
REVISIT_BYTES = 100
ARCHIVE_BYTES = 32 << 20
#: One read fetches records at most this far apart, and about this many bytes.
READ_GAP = 64 << 10
READ_BYTES = 4 << 20


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(_LINE))


def _stored_bytes() -> Column:
    return F.when(F.col("refers_to").isNotNull(), F.lit(0)).otherwise(F.col("payload_bytes"))


def _head() -> Column:
    """All of a record but its payload, from the columns that ``write_archives`` prepares."""
    response = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}"),
        _header("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit(_LINE),
    )
    revisited = F.col("refers_to").isNotNull()
    http = F.when(revisited, F.lit(f"HTTP/1.1 200 OK{_END}")).otherwise(response)
    return F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        F.when(revisited, F.lit(f"WARC-Type: revisit{_LINE}")).otherwise(F.lit(f"WARC-Type: response{_LINE}")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        F.coalesce(_header("WARC-Target-URI", F.col("url")), F.lit("")),
        _header("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _header("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        F.coalesce(
            F.concat(
                _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
                F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_LINE}"),
            ),
            F.lit(""),
        ),
        F.lit(f"Content-Type: application/http; msgtype=response{_LINE}"),
        _header("Content-Length", (F.octet_length(http) + _stored_bytes()).cast("string")),
        F.lit(_LINE),
        http,
    )


def _write(folder: str):
    """Appends each record to its archive and returns where it lies; archives come one after the other."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        current = file = name = None
        try:
            for batch in batches:
                archives, offsets, lengths = [], [], []
                for archive, head, payload in zip(*(batch.column(i) for i in range(3)), strict=True):
                    if archive.as_py() != current:
                        if file is not None:
                            file.close()
                        current, name = archive.as_py(), f"{archive.as_py():06d}-{uuid.uuid4().hex}.warc.gz"
                        file = system.open_output_stream(f"{base}/{name}", compression=None)
                    record = zlib.compress(head.as_py() + payload.as_py() + _END.encode(), wbits=31)
                    archives.append(f"{folder}/{name}")
                    offsets.append(file.tell())
                    lengths.append(len(record))
                    file.write(record)
                places = [pa.array(archives, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
                columns = [*batch.columns[3:], *places]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[3:], "archive", "offset", "length"])
        finally:
            if file is not None:
                file.close()

    return write


def write_archives(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every page and return the index: ``page_id``, ``url``, ``payload_digest``, ``archive``, ``offset``, ``length``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of equal payloads with at
    least ``REVISIT_BYTES``, that of the least page id is stored, and the
    others refer to it. A NULL page counts as empty; a NULL URL leaves out its
    header; line ends in a URL are percent-encoded. Pages go to archives by a
    hash of their id, so no site or payload fills one; an archive holds about
    ``archive_bytes`` before compression. Rows that repeat a page id each get
    a record.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    url = F.replace(F.replace(F.col("url").cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(
        "page_id",
        url.alias("url"),
        html.alias("html"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        F.sha2(html.cast("binary"), 256).alias("payload_digest"),
    )
    long_enough = rows.filter(F.col("payload_bytes") >= REVISIT_BYTES).select("page_id", "payload_digest")
    first = long_enough.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"))
    repeats = (
        long_enough.join(first, "payload_digest")
        .filter(F.col("page_id") != F.col("refers_to"))
        .select("page_id", "payload_digest", "refers_to")
        .distinct()
    )
    total = rows.agg(F.coalesce(F.sum("payload_bytes"), F.lit(0))).first()[0]
    archives = int(total) // archive_bytes + 1
    # What a page refers to travels with the pages to its archive, so that payloads are shuffled once.
    marked = rows.withColumn("_page", F.lit(True)).unionByName(
        repeats.withColumn("_page", F.lit(False)), allowMissingColumns=True
    )
    order = ["page_id", "payload_digest"]
    records = (
        marked.withColumn("archive", F.pmod(F.xxhash64("page_id"), F.lit(archives)).cast("int"))
        .repartition(archives, "archive")
        .withColumn("refers_to", F.max("refers_to").over(Window.partitionBy("archive", *order)))
        .filter("_page")
    )
    payload = F.when(F.col("refers_to").isNull(), F.col("html")).otherwise(F.lit(""))
    kind = pages.schema["page_id"].dataType.simpleString()
    index = records.select(
        "archive", _head().cast("binary").alias("head"), payload.cast("binary").alias("payload"), *order, "url"
    ).mapInArrow(
        _write(fresh_dir(pages.sparkSession, "warc")),
        f"page_id {kind}, payload_digest string, url string, archive string, offset long, length long",
    )
    return stored(index, "warc-index").select("page_id", "url", "payload_digest", "archive", "offset", "length")


def _ranges(index: DataFrame) -> DataFrame:
    """``archive``, ``start`` and the ``records`` (offset, length) of each read: sorted, close together, of bounded size."""
    in_order = Window.partitionBy("archive").orderBy("offset")
    previous_end = F.lag(F.col("offset") + F.col("length")).over(in_order)
    apart = F.coalesce(F.col("offset") - previous_end > READ_GAP, F.lit(True))
    runs = index.select("archive", "offset", "length", apart.cast("int").alias("_apart")).withColumn(
        "_run", F.sum("_apart").over(in_order)
    )
    record = F.struct("offset", F.col("length").cast("long").alias("length"))
    return (
        runs.groupBy("archive", "_run", F.floor(F.col("offset") / READ_BYTES).alias("_part"))
        .agg(F.array_sort(F.collect_list(record)).alias("records"))
        .select("archive", "records")
    )


def _parse(member: bytes) -> dict[str, str | bytes | None]:
    """The fields of one record. Fails when its payload is not the one that was written."""
    record = gzip.decompress(member).removesuffix(_END.encode())
    head, _, block = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split(_LINE)
    if version != "WARC/1.1":
        raise ValueError(f"no record starts here: {version[:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines)
    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["WARC-Payload-Length"])
    if payload is not None and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {
        "page": fields["WARC-Record-ID"][10:-1],
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "digest": digest,
        "bytes": size,
        "refers": fields["WARC-Refers-To"][10:-1] if "WARC-Refers-To" in fields else None,
        "payload": payload,
    }


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema(
        [
            ("page", pa.string()),
            ("url", pa.string()),
            ("record_type", pa.string()),
            ("digest", pa.string()),
            ("bytes", pa.int64()),
            ("refers", pa.string()),
            ("payload", pa.binary()),
        ]
    )
    for batch in batches:
        for archive, records in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            system, path = FileSystem.from_uri(archive)
            start = records[0]["offset"]
            end = records[-1]["offset"] + records[-1]["length"]
            with system.open_input_file(path) as file:
                data = file.read_at(end - start, start)
            cut = (data[r["offset"] - start : r["offset"] - start + r["length"]] for r in records)
            yield pa.RecordBatch.from_pylist([_parse(record) for record in cut], kind)


def read_records(spark: SparkSession, index: DataFrame, page_id: str = "bigint") -> DataFrame:
    """The records that ``index`` lists: ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``payload_bytes``, ``refers_to``, ``payload``.

    ``page_id`` names the type of page ids. The payload of a revisit is NULL;
    its digest and size are those of the page it refers to. Archives are
    opened by their URI, so any store that Arrow reads will do.
    """
    kind = "page string, url string, record_type string, digest string, bytes long, refers string, payload binary"
    return (
        _ranges(index)
        .mapInArrow(_read, kind)
        .select(
            F.col("page").cast(page_id).alias("page_id"),
            "url",
            "record_type",
            F.col("digest").alias("payload_digest"),
            F.col("bytes").alias("payload_bytes"),
            F.col("refers").cast(page_id).alias("refers_to"),
            "payload",
        )
    )
