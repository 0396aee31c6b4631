"""All pages and archives in these tests are synthetic, and any corruption is deliberate."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfshare.llm import warc_format
from shelfshare.llm.warc import read_archives, resolve_revisits, write_archives
from shelfshare.llm.warc_format import ArchiveReader, serialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, sort_rows, edge_case_documents

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(page_id: int, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:n:{page_id}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return serialize(
        {**fields, "WARC-Page-ID": page_id},
        block or random.Random(page_id).randbytes(40 + page_id),
    )


def recover_ids_and_gaps(
    data: bytes, **limits: int
) -> tuple[list[str], list[tuple[int, int, str]]]:
    """Return the page IDs of the recovered records and the (start, end, reason) of each unreadable byte range."""
    segments = list(
        ArchiveReader(pa.BufferReader(data), **limits).salvage(0, len(data))
    )
    assert [segment.start for segment in segments] + [len(data)] == [0] + [
        segment.resumes for segment in segments
    ]
    gaps = [
        (segment.end, segment.resumes, segment.reason)
        for segment in segments
        if segment.resumes > segment.end
    ]
    return [
        record.fields.get("warc-page-id")
        for segment in segments
        for record in segment.records
    ], gaps


@pytest.mark.parametrize(("compress", "least"), [(True, 0), (False, 4)])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, compress, least):
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in edge_case_documents()
    ]
    rows += [
        (200 + n, "http://example.org/copy", "\r\n\r\nWARC/1.1\r\n") for n in (3, 1, 2)
    ] + [(204, "u", "one")]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {name: lit(1) for name in [*CONFLICTING_COLUMN_NAMES, "payload"]}
    )
    output_dir = str(tmp_path / "100% é")
    index_df = write_archives(pages_df, output_dir, least, compress)
    result = read_archives(spark, output_dir, split_bytes=200_000)

    def build_expected_row(page_id: int | None, url: str, html: str | None) -> tuple:
        payload = (html or "").encode()
        original_id = min(
            (
                row[0]
                for row in rows
                if (row[2] or "") == (html or "") and row[0] is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", original_id)
            if original_id != page_id and len(payload) >= least
            else ("response", None)
        )
        return (
            page_id,
            url,
            payload,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    columns = (
        "page_id",
        "url",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert collect_sorted_rows(resolve_revisits(result.records), *columns) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    assert (
        collect_sorted_rows(result.records, *index_df.columns)
        == collect_sorted_rows(index_df)
        and result.gaps.isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_archive_is_standard_gzip_and_urls_cannot_inject_headers(spark, tmp_path):
    rows = [(1, "http://example.org/a b\r\nWARC-Type: x", "é"), (2, None, "é")]
    write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1), str(tmp_path / "out")
    )
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    _, response, revisit = gzip.decompress(archive.read_bytes()).split(b"WARC/1.1\r\n")
    header, block = response.split(b"\r\n\r\n", 1)
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4)) and block.endswith(
        "\r\n\r\né\r\n\r\n".encode()
    )
    assert (
        b"WARC-Target-URI: http://example.org/a%20b%0D%0AWARC-Type:%20x\r\n" in header
    )
    assert (
        b"WARC-Target-URI: about:blank\r\n" in revisit and "é".encode() not in revisit
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out")
    ).isEmpty()
    result = read_archives(spark, str(tmp_path / "out"))
    assert resolve_revisits(result.records).collect() == result.gaps.collect() == []


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"<html>502 Bad Gateway</html>", "no_record"),
        (make_warc_record(1)[:50], "bad_header"),
        (make_warc_record(1).replace(b"WARC-Date", b"WARC-Data"), "bad_header"),
        (make_warc_record(1).replace(b"Length: 41", b"Length: 71"), "bad_length"),
        (make_warc_record(1).replace(b"Length: 41", b"Length: 4x"), "bad_length"),
        (make_warc_record(1).replace(b"Length: 41", b"Length: 410000"), "cut_short"),
        (make_warc_record(1, b"abc").replace(b"abc", b"abd"), "bad_digest"),
        (gzip.compress(make_warc_record(1))[:-8] + bytes(8), "bad_member"),
        (
            gzip.compress(make_warc_record(1, b"abc").replace(b"abc", b"abd")),
            "bad_digest",
        ),
        (gzip.compress(make_warc_record(1, bytes(10**6))), "too_large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_each_validation_failure_reports_one_gap_between_valid_records(damaged, reason):
    first_record = make_warc_record(0)
    actual = recover_ids_and_gaps(
        first_record
        + damaged
        + make_warc_record(2)
        + gzip.compress(make_warc_record(3)),
        max_record_bytes=10**5,
    )
    assert actual == (
        ["0", "2", "3"],
        [(len(first_record), len(first_record + damaged), reason)],
    )


def test_reads_records_from_third_party_writers():
    digest = hashlib.sha256(b"hi").hexdigest()
    header = "WARC/1.0\r\nwarc-type:response\r\nWARC-RECORD-ID: <a>\r\nWARC-Date: 2020\r\nWARC-Page-ID:\r\n\t7\r\n"
    data = f"{header}WARC-Payload-Digest: sha256:{digest}\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n".encode()
    assert recover_ids_and_gaps(gzip.compress(data + data)) == (["7", "7"], [])
    assert recover_ids_and_gaps(data.replace(b"\nhi", b"\nho")) == (
        [],
        [(0, len(data), "bad_digest")],
    )


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(),
    st.floats(0, 1),
    st.integers(0, 400),
    st.binary(max_size=30),
    st.sampled_from([16, 2**22]),
)
def test_recovers_all_records_outside_corrupted_range(
    compress, relative_offset, num_deleted, inserted_bytes, window_bytes
):
    records = [
        gzip.compress(make_warc_record(i)) if compress else make_warc_record(i)
        for i in range(8)
    ]
    data = b"".join(records)
    bounds = [0, *accumulate(map(len, records))]
    offset = int(relative_offset * len(data))
    intact_ids = [
        str(i)
        for i in range(8)
        if bounds[i + 1] <= offset or bounds[i] >= offset + num_deleted
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc_format, "_WINDOW_BYTES", window_bytes)
        recovered_ids, _ = recover_ids_and_gaps(
            data[:offset] + inserted_bytes + data[offset + num_deleted :]
        )
    assert set(intact_ids) <= set(recovered_ids) and len(recovered_ids) <= 8


@pytest.mark.parametrize("split_bytes", [10**6, 150])
def test_results_are_independent_of_split_size_and_embedded_records_are_ignored(
    spark, tmp_path, split_bytes
):
    outer_record = make_warc_record(
        1,
        b"x" * 200
        + make_warc_record(90)
        + b"junk"
        + gzip.compress(make_warc_record(91))
        + make_warc_record(92),
    )
    parts = [
        b"start",
        make_warc_record(0),
        outer_record,
        bytes(400),
        make_warc_record(2),
        make_warc_record(3)[:-9],
    ]
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a.warc").write_bytes(b"".join(parts))
    (tmp_path / "b.warc.gz").write_bytes(bytes(500))
    (tmp_path / "empty.warc").touch()
    result = read_archives(spark, str(tmp_path), split_bytes)
    offsets = [0, *accumulate(map(len, parts))]
    assert collect_sorted_rows(result.records, "page_id", "offset") == [
        (0, offsets[1]),
        (1, offsets[2]),
        (2, offsets[4]),
    ]
    assert sorted(
        (Path(archive).name, *gap) for archive, *gap in collect_sorted_rows(result.gaps)
    ) == [
        ("a.warc", 0, 5, "no_record"),
        ("a.warc", offsets[3], 400, "no_record"),
        ("a.warc", offsets[5], len(parts[5]), "cut_short"),
        ("b.warc.gz", 0, 500, "no_record"),
    ]


def test_revisit_with_missing_original_resolves_to_null(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "same"), (2, "v", "same")], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "out"), compress=False)
    (archive,) = (tmp_path / "out").glob("*.warc")
    archive.write_bytes(archive.read_bytes().replace(b"same", b"sane"))
    result = read_archives(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(
        resolve_revisits(result.records), "page_id", "refers_to", "payload"
    ) == [(2, None, None)]
    assert collect_sorted_rows(result.gaps, "offset", "reason") == [(0, "bad_digest")]
