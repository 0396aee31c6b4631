"""Write pages to WARC archives and read them back, recovering valid records from corrupt files."""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote_from_bytes

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, length, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from shelfshare.llm.frames import SLICE_BYTES, iter_slices, text_bytes
from shelfshare.llm.warc_format import (
    BLANK_LINE,
    MAX_RECORD_BYTES,
    ArchiveReader,
    Record,
    serialize,
    sha1_base32,
)
from shelfshare.operators.joins import broadcast_if_small, join_lookup
from shelfshare.sources.files import StoragePath
from shelfshare.sources.task_files import new_file, open_file
from shelfshare.workspace import store

ARCHIVE_GLOB = "*.{warc,warc.gz}"
# The WARC 1.1 profile URI for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + BLANK_LINE
)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_RECORD_FIELDS = {
    "record_type": pa.string(),
    "record_id": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "date": pa.string(),
    "original_id": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "payload": pa.binary(),
}
# Each row is a record, or a gap if ``reason`` is set. ``stretch`` is the offset of the record,
# or of the record preceding the gap.
_SCAN_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        **dict.fromkeys(("split", "stretch", "offset", "length"), pa.int64()),
    }
    | {"reason": pa.string(), **_RECORD_FIELDS}
)


@dataclass(frozen=True)
class ArchiveReadResult:
    """Parsed records and unreadable gaps, which together cover every byte of every archive."""

    # Columns: archive, offset, length, record_type, record_id, page_id, url, date, original_id, payload_digest,
    # payload_bytes, payload. A revisit record has its original's digest, and a null payload size and payload.
    records: DataFrame
    # Columns: archive, offset, length, reason (the validation check that failed).
    gaps: DataFrame


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, with one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes
    a response record, and the others become revisit records that refer to it. Returns the index: ``page_id``,
    ``archive``, ``offset`` and ``length``.

    Null HTML is treated as empty, and HTML is never truncated. A null URL becomes ``about:blank``, and invalid URL
    characters are percent-encoded. Null IDs sort last, and rows with the same ID are distinguished by a hash.
    Duplicate rows produce duplicate records. Other columns are ignored, and empty input produces no archives.
    """
    output_path = StoragePath(pages_df.sparkSession, folder)
    if output_path.children():
        raise FileExistsError(f"{folder} is not empty")
    page_id = col("page_id").cast("bigint")
    url = col("url").cast("binary")
    df = pages_df.select(
        page_id.alias("page_id"), url.alias("url"), text_bytes("html").alias("payload")
    )
    df = df.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    df = df.selectExpr(
        "*", "left(sha2(to_json(struct(page_id, url, content)), 256), 32) AS key"
    )
    originals_df = (
        df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            expr("min(struct(page_id IS NULL, page_id, key)).key AS original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    records_df = join_lookup(
        df, broadcast_if_small(originals_df), ["content"], "left"
    ).selectExpr(
        "page_id", "url", "payload", "key", "nullif(original, key) AS original"
    )
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archive, output_path.absolute(), compress, timestamp
    )
    index_df = store(
        records_df.mapInArrow(
            write_partition,
            "page_id bigint, archive string, offset bigint, length bigint",
        )
    )
    StoragePath(pages_df.sparkSession, f"{folder}/_SUCCESS").write_text("")
    return index_df


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = 2**26,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> ArchiveReadResult:
    """Recursively read files matching ``ARCHIVE_GLOB``, skipping corrupt data up to the next valid record.

    A record is valid if its gzip checksum, version line, required fields, length and digest pass validation.
    Records larger than ``max_record_bytes`` are also reported as gaps. A folder without archives yields no rows.

    Reading can start at any offset, so archives of any size are divided into splits of ``split_bytes``. A split
    that starts mid-record may find records embedded in that record's payload; these are filtered out afterwards.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=ARCHIVE_GLOB, recursiveFileLookup=True
    )
    splits_df = files_df.where("length > 0").selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes:d}L))"
    )
    agg_exprs = F.sum(ceil(col("length") / split_bytes)), F.sum("length")
    n_splits, total_bytes = files_df.agg(*map(zeroifnull, agg_exprs)).first()
    n_tasks = max(
        min(n_splits, 4 * spark.sparkContext.defaultParallelism),
        total_bytes // split_bytes,
        1,
    )
    scan_partition = partial(_scan_splits, split_bytes, max_record_bytes)
    scanned_df = store(
        splits_df.repartition(n_tasks).mapInArrow(
            scan_partition, from_arrow_schema(_SCAN_SCHEMA)
        )
    )

    end_offsets_df = (
        scanned_df.where("reason IS NULL")
        .groupBy("archive", "split")
        .agg(expr("max(offset + length) AS reach"))
    )
    window_spec = "PARTITION BY archive ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    coverage_df = broadcast_if_small(
        end_offsets_df.selectExpr(
            "archive", "split", f"max(reach) OVER ({window_spec}) AS covered"
        )
    )
    top_level_df = join_lookup(
        scanned_df, coverage_df, ["archive", "split"], "left"
    ).where("stretch >= coalesce(covered, 0)")
    return ArchiveReadResult(
        top_level_df.where("reason IS NULL").select(
            "archive", "offset", "length", *_RECORD_FIELDS
        ),
        top_level_df.where("reason IS NOT NULL").select(
            "archive", "offset", "length", "reason"
        ),
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Populate each revisit with its original's ``payload``, ``payload_bytes`` and page ID (as ``refers_to``).

    All three are null if the original is missing. Other records pass through unchanged.
    """
    is_revisit = col("record_type") == "revisit"
    revisits_df = records_df.where(is_revisit).drop("payload", "payload_bytes")
    non_revisits_df = records_df.where(~is_revisit)
    referenced_ids_df = broadcast_if_small(revisits_df.select("original_id").distinct())
    originals_df = non_revisits_df.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "payload_bytes", "payload"
    )
    originals_df = join_lookup(
        originals_df, referenced_ids_df, ["original_id"], "left_semi"
    ).dropDuplicates(["original_id"])
    return non_revisits_df.unionByName(
        join_lookup(revisits_df, originals_df, ["original_id"], "left"),
        allowMissingColumns=True,
    )


def _write_archive(
    folder: str, compress: bool, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition's archive. A task retry overwrites the previous attempt, so no records are duplicated."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    archive = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    with new_file(archive) as file:
        for pages in chain([first_chunk], chunks):
            offsets, lengths = [], []
            for page in pages.to_pylist():
                record = _serialize_page_record(date, **page)
                offsets.append(file.tell())
                lengths.append(
                    file.write(
                        gzip.compress(record, compresslevel=6, mtime=0)
                        if compress
                        else record
                    )
                )
            locations = {
                "archive": [archive] * len(pages),
                "offset": offsets,
                "length": lengths,
            }
            yield pa.record_batch({"page_id": pages["page_id"], **locations})


def _serialize_page_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    key: str,
    original: str | None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(key),
        "WARC-Date": date,
        "WARC-Target-URI": (
            "about:blank" if url is None else quote_from_bytes(url, _URL_SAFE_CHARS)
        ),
        "WARC-Page-ID": page_id,
        "WARC-Profile": original and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original and _format_record_id(original),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize(
        fields, _HTTP_HEADERS % len(payload) + (b"" if original else payload)
    )


def _format_record_id(key: str) -> str:
    return f"<{uuid.UUID(key, version=5).urn}>"


def _scan_splits(
    split_bytes: int, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive, split_start in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with open_file(archive) as file:
            segments = ArchiveReader(file, max_record_bytes).salvage(
                split_start, split_start + split_bytes
            )
            for start, end, records, resume_offset, reason in segments:
                location = {"archive": archive, "split": split_start, "stretch": start}
                rows += (
                    {
                        **location,
                        "offset": start,
                        "length": end - start,
                        **_record_to_row(record),
                    }
                    for record in records
                )
                if resume_offset > end:
                    rows.append(
                        {
                            **location,
                            "offset": end,
                            "length": resume_offset - end,
                            "reason": reason,
                        }
                    )
                buffered_bytes += (
                    end - start + sum(len(record.block) for record in records)
                )
                if buffered_bytes >= 8 * SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _record_to_row(record: Record) -> dict[str, object]:
    fields = record.fields
    page_id = fields.get("warc-page-id", "")
    is_int64 = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    metadata = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": int(page_id) if is_int64 else None,
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "original_id": fields.get("warc-refers-to"),
    }
    if fields["warc-type"] == "revisit":
        return {
            **metadata,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            or None,
        }
    payload = record.payload
    return {
        **metadata,
        "payload_digest": sha1_base32(payload),
        "payload_bytes": len(payload),
        "payload": payload,
    }
