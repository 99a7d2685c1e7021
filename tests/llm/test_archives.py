"""Tests for converting ARC v1 and v2 files, including corrupt ones, to WARC and reading them back. All captures are synthetic."""

import gzip
import hashlib
import io

import pytest

from outfall.llm import archives
from outfall.llm.archive_formats import arc_records, warc_records
from tests.builders import values

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
PAGE = "<p>é</p>\r\n\r\n".encode() * 20


def arc_record(version, url, block, date="19961104142103", content_type="text/html"):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode(
            "latin-1"
        )
        + block
        + b"\n"
    )


def arc(version, *captures):
    file_header = arc_record(
        version, "filedesc://old.arc", f"{version} 0 test\nURL IP-address\n".encode()
    )
    return file_header + b"".join(arc_record(version, *capture) for capture in captures)


def convert_and_read(spark, tmp_path, files, target="new warc", **options):
    for name, content in files.items():
        path = tmp_path / "old arc" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    report = archives.convert_archives(
        spark, str(tmp_path / "old arc"), str(tmp_path / target), **options
    )
    return values(report), archives.read_warc(spark, str(tmp_path / target)).filter(
        "record_type != 'warcinfo'"
    )


@pytest.mark.parametrize("version", [1, 2])
def test_record_boundaries_use_declared_length_not_content(version):
    embedded_record = arc_record(version, "http://decoy.example/", b"\x00\xff")
    captures = [
        (
            "http://a.example/a b/é",
            HTTP_HEADERS + embedded_record,
            "199611041421",
            "text/html; charset=x",
        ),
        ("dns:a.example", b"", "19961399"),
    ]
    _, page, dns_lookup = arc_records(io.BytesIO(arc(version, *captures)), "old.arc")
    assert (page.url, page.date, page.content_type) == (
        "http://a.example/a%20b/%E9",
        "1996-11-04T14:21:00Z",
        "text/html; charset=x",
    )
    assert (page.record_type, page.http_header, page.payload) == (
        "response",
        HTTP_HEADERS,
        embedded_record,
    )
    assert (dns_lookup.record_type, dns_lookup.payload, dns_lookup.date) == (
        "resource",
        b"",
        "1970-01-01T00:00:00Z",
    )


def test_parses_concatenated_files_with_different_versions():
    content = arc(2, ("http://a.example/", b"x")) + arc(1, ("http://b.example/", b"y"))
    assert [
        capture.content_type for capture in arc_records(io.BytesIO(content), "old.arc")
    ] == ["text/plain", "text/html"] * 2


@pytest.mark.parametrize(
    "parse, content",
    [
        (arc_records, b"plain text\n"),
        (arc_records, arc(3)),
        (warc_records, b"junk"),
        (warc_records, b"WARC/1.0\r\nContent-Length: 9\r\n\r\nx"),
    ],
)
def test_invalid_format_error_includes_file_name(parse, content):
    with pytest.raises(ValueError, match="some/file"):
        list(parse(io.BytesIO(content), "some/file"))


def test_preserves_payloads_and_links_duplicates_to_earliest_capture(spark, tmp_path):
    small_payload = PAGE[:99]
    large_payload = bytes(range(256)) * 20_000
    files = {
        "a.arc.gz": arc(
            1,
            ("http://later/", HTTP_HEADERS + PAGE, "19990101"),
            ("http://small/1", HTTP_HEADERS + small_payload),
            ("http://empty/", HTTP_HEADERS),
        ),
        "deep/b.arc": arc(
            2,
            *[("http://first/", HTTP_HEADERS + PAGE)] * 2,
            ("http://small/2", HTTP_HEADERS + small_payload),
            ("ftp://large/", large_payload),
        ),
    }
    report, records = convert_and_read(spark, tmp_path, files)
    assert report == [("a.arc.gz", 4, 1, 0, 0), ("deep/b.arc", 5, 1, 0, 0)]
    resolved_df = archives.with_originals(records, ["url", "payload"])
    actual_rows = values(
        resolved_df.selectExpr(
            "url",
            "record_type",
            "original.url AS first",
            "ifnull(original.payload, payload)",
            "payload_digest",
        )
    )
    assert [row[:4] for row in actual_rows] == [
        ("ftp://large/", "resource", None, large_payload),
        ("http://empty/", "response", None, b""),
        ("http://first/", "response", None, PAGE),
        ("http://first/", "revisit", "http://first/", PAGE),
        ("http://later/", "revisit", "http://first/", PAGE),
        ("http://small/1", "response", None, small_payload),
        ("http://small/2", "response", None, small_payload),
    ]
    assert all(
        digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        for *_, payload, digest in actual_rows
    )
    assert values(records, "intact") == [True] * 7

    _, reconverted_df = convert_and_read(
        spark, tmp_path, {}, "by address", precedence="url != 'http://later/'"
    )
    assert values(reconverted_df, "record_id") == sorted(
        set(values(records, "record_id"))
    )
    assert (
        values(reconverted_df.filter("record_type = 'revisit'"), "url")
        == ["http://first/"] * 2
    )


def test_reports_corruption_and_keeps_subsequent_records(spark, tmp_path):
    content = (
        arc(1, ("http://a/", HTTP_HEADERS + PAGE))
        + b"torn line\n"
        + arc_record(1, "http://b/", HTTP_HEADERS + PAGE + b"lost end")[:-9]
    )
    report, records = convert_and_read(spark, tmp_path, {"torn.arc": content})
    assert (
        report == [("torn.arc", 3, 0, 1, 10)]
        and values(records, "payload") == [PAGE] * 2
    )
    warc_path = tmp_path / "new warc" / "torn.warc"
    assert warc_path.read_bytes().count(b"WARC-Truncated") == 1

    warc_path.write_bytes(warc_path.read_bytes().replace(b"<p>", b"<b>", 1))
    assert values(records, "url", "intact") == [
        ("http://a/", False),
        ("http://b/", True),
    ]


def test_directory_without_archives_yields_no_records(spark, tmp_path):
    report, records = convert_and_read(
        spark, tmp_path, {"notes.txt": b"no archive", "empty.arc": b""}
    )
    assert report == [] and records.isEmpty()
