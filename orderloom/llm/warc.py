"""Write pages to WARC archives, and read archives of any size in parallel byte ranges.

Tasks open the archives through ``pyarrow.fs``, so the folder must be accessible to it from every
executor: a shared mount, HDFS, S3 or GCS.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, length, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.frames import project, use_small_batches, to_utf8_bytes
from orderloom.llm.warc_records import (
    CorruptArchiveError,
    Record,
    compress_record,
    format_message,
    parse_message,
    iter_records_in_range,
)
from orderloom.operators.skew import lookup
from orderloom.scratch import cut_lineage, temporary_tables
from orderloom.sources.files import list_files, make_folder, matches, qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 * 1024**2
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "warc_fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page into an empty folder, as one ``.warc.gz`` file per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a response record and its duplicates get revisit records. The ids are stored in the ``Page-Id``
    and ``Refers-To-Page-Id`` fields. Each file is written to a temporary path and renamed when
    complete, so task retries do not produce duplicates.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL
    characters are percent-encoded. A null id sorts last and is omitted from the headers. Rows tied
    for the smallest id are all responses. Other columns are ignored; empty input writes no files.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if matches(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    digest = sha2(to_utf8_bytes(html), 256)
    df = project(
        pages,
        id=col(id_column),
        url=to_utf8_bytes(url),
        payload=to_utf8_bytes(html),
        digest=digest,
    )
    revisits = _find_revisits(df, min_revisit_bytes)
    records = lookup(df, revisits, ["id", "digest"], "left", match_nulls=True)
    use_small_batches(spark)
    archives = records.mapInArrow(
        lambda batches: _write(batches, folder, date), "archive string"
    )
    archives.write.format("noop").mode("overwrite").save()


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 32 * 1024**2
) -> DataFrame:
    """Read the ``.warc.gz`` files under a folder, returning one row per record (gzip member).

    Each task takes a split of ``split_bytes``, scans for gzip magic bytes, validates candidates by
    decompressing their headers, and reads the records that start in its split. The result does not
    depend on ``split_bytes``. Corrupt data fails the read so that no record is silently dropped.

    The columns are ``archive``, the record's ``offset`` and ``length``, ``record_type``, ``url``,
    the ``warc_fields`` and ``http_fields`` maps with lowercase keys, and ``payload``. For non-HTTP
    records, the payload is the whole content block. An empty file or folder produces no rows.
    """
    files = list_files(spark, folder).where(
        "endswith(file_path, '.warc.gz') AND size_bytes > 0"
    )
    starts = expr(f"explode(sequence(0L, size_bytes - 1, {split_bytes}L)) AS start")
    splits = files.select("file_path", "size_bytes", starts)
    splits = splits.withColumn("end", least(col("start") + split_bytes, "size_bytes"))
    partitioned_splits = splits.repartitionByRange(
        max(splits.count(), 1), "file_path", "start"
    )
    return partitioned_splits.mapInArrow(_read, from_arrow_schema(_RECORD_SCHEMA))


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each revisit's ``id`` and ``digest`` to its ``original`` id, shuffling no payloads."""
    with temporary_tables(df.sparkSession) as materialize:
        candidates = materialize(
            df.where(length("payload") >= min_bytes).select("id", "digest")
        )
        digest_stats = candidates.groupBy("digest").agg(
            F.min("id").alias("original"), count("*").alias("n")
        )
        duplicates = lookup(
            candidates, digest_stats.where("n > 1").drop("n"), ["digest"]
        )
        return cut_lineage(duplicates.where("NOT id <=> original").distinct())


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    task = TaskContext.get()
    name = f"part-{task.partitionId():06d}.warc.gz"
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{name}.{task.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as archive:
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                archive.write(_build_page_record(page, date))
    fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"archive": [f"{folder}/{name}"]})


def _build_page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: object) -> str:
        name = f"{page_id}/{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"

    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=_URL_SAFE_CHARS) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-Id": page["id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(page["original"])
        fields["Refers-To-Page-Id"] = page["original"]
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    body = b"" if is_revisit else page["payload"]
    return compress_record(fields, format_message("HTTP/1.1 200 OK", headers, body))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_range(**split):
            rows.append(_record_to_row(split["file_path"], record))
            buffered_bytes += len(record.block) + record.end - record.start
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_range(
    file_path: str, size_bytes: int, start: int, end: int
) -> Iterator[Record]:
    fs, path = _resolve_filesystem(file_path)
    with io.BufferedReader(fs.open_input_file(path), _BATCH_BYTES) as archive:
        try:
            yield from iter_records_in_range(archive, start, end, size_bytes)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{file_path}: {error}") from None


def _record_to_row(file_path: str, record: Record) -> dict:
    is_http = record.fields.get("content-type", "").startswith("application/http")
    http_fields, payload = (
        parse_message(record.block) if is_http else ({}, record.block)
    )
    return {
        "archive": file_path,
        "offset": record.start,
        "length": record.end - record.start,
        "record_type": record.fields["warc-type"],
        "url": record.fields.get("warc-target-uri"),
        "warc_fields": record.fields,
        "http_fields": http_fields,
        "payload": payload,
    }
