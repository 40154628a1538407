import gzip
import json
import zipfile
from base64 import b32encode
from collections import Counter
from datetime import datetime, timezone
from hashlib import sha1, sha256

import pyarrow as pa
import pytest

from footfall.llm import queries
from footfall.llm.package_reader import list_members, read_packages
from footfall.llm.package_writer import write_packages
from footfall.llm.zip_directory import iter_members, open_member
from tests.llm.corpus import create_df, prose, read_rows, write_corpus

NOON = datetime(2026, 1, 2, 12, tzinfo=timezone.utc)

# Synthetic pages, some containing WARC or ZIP markers that could break the container format.
PAGES = [
    (5, "http://a.example/5", "<p>same</p>"),
    (3, "http://a.example/3 é\r\nWARC-Type: forged", "<p>same</p>"),
    (3, "http://a.example/3 é\r\nWARC-Type: forged", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (6, "", None),
    (7, "http://b.example/", ""),
    (8, "http://b.example/8", "\r\n\r\nWARC/1.1\r\n\r\nPK\x05\x06 \U0001f600"),
    (9, "http://b.example/9", prose(9, 500_000)),
]


def test_round_trip_preserves_pages(spark, tmp_path):
    output_dir = tmp_path / "a folder é"
    pages_df = create_df(spark, PAGES, "pages")
    written_df = write_packages(
        pages_df, str(output_dir), NOON, min_revisit_bytes=1, archive_bytes=500
    )
    assert sum(row.records for row in written_df.collect()) == len(PAGES)
    actual = Counter(
        (
            row.page_id,
            row.record_type,
            row.original_page_id,
            bytes(row.payload),
            row.error,
        )
        for row in read_packages(spark, str(output_dir)).collect()
    )
    assert actual == Counter(
        (
            page_id and str(page_id),
            *(("revisit", "3") if page_id in (5, None) else ("response", None)),
        )
        + ((html or "").encode(), None)
        for page_id, _, html in PAGES
    )
    for path in output_dir.iterdir():
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{sha256(package.read(resource['path'])).hexdigest()}"
                )
    with pytest.raises(FileExistsError):
        write_packages(pages_df, str(output_dir), NOON)


@pytest.mark.parametrize("zip64", [False, True])
def test_parses_zip_central_directory(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    contents = {
        "empty": b"",
        "é/stored": b"x" * 99,
        "deflated": prose(1, 400_000).encode(),
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = b"PK\x05\x06" + b"not the end of the directory"
        for name, content in contents.items():
            package.writestr(name, content, zipfile.ZIP_DEFLATED * (name == "deflated"))
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == zip64
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        assert {
            m.name: open_member(file, m).read() for m in iter_members(file)
        } == contents
        assert [member.size for member in iter_members(file)] == list(
            map(len, contents.values())
        )


def test_reads_third_party_packages_and_reports_corruption(spark, tmp_path):
    def make_record(record_type, block, digest_header=""):
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{digest_header}Content-Length: {len(block)}\r\n\r\n"
        return header.encode() + block + b"\r\n\r\n"

    # All but the first record are deliberately corrupt.
    records = [
        make_record("resource", b"plain"),
        gzip.compress(make_record("resource", b"cut off"))[:-12],
        make_record(
            "resource", b"altered", f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"
        ),
        make_record("revisit", b""),
    ]
    index_entries = [
        {
            "filename": "a.warc",
            "offset": str(sum(map(len, records[:n]))),
            "length": len(data),
        }
        for n, data in enumerate(records)
    ] + [{"filename": "absent.warc", "offset": 0, "length": 9}]
    index = "".join(f"example)/ 2026 {json.dumps(entry)}\n" for entry in index_entries)
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as package:
        compressed_index = gzip.compress(index.encode())
        package.writestr("indexes/index.cdx.gz", compressed_index, zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc", b"".join(records))
    rows = read_packages(spark, str(tmp_path)).collect()
    assert [bytes(row.payload) for row in rows if not row.error] == [b"plain"]
    assert len({row.error for row in rows if row.error}) == 4

    (tmp_path / "b.zip").write_bytes(b"not a package")
    with pytest.raises(Exception, match="b.zip cannot be read"):
        list_members(spark, str(tmp_path))


def test_query_reports_every_page(spark, sample_dir, tmp_path):
    pages = read_rows(sample_dir, "pages")
    pages += [
        (10**6 + page_id, url, html) for page_id, url, html in pages[:20] + PAGES[4:7]
    ]
    first_id_by_payload, expected = {}, set()
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.add(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    rows = queries.archive_round_trip(
        spark, write_corpus(tmp_path, pages=pages)
    ).collect()
    assert len(rows) == len(pages) and set(map(tuple, rows)) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.archive_round_trip(spark, write_corpus(tmp_path)).collect() == []
