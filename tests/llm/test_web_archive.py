"""Web archives: round trip of all pages, ZIP directories of every form."""

import io
import zipfile

import pytest

from dashprep.llm import web_archive as wa
from dashprep.session import fresh_folder


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(wa, "PACKAGE_BYTES", 2000)
    pages = [None, "", "<p>ñ €</p>", "same", "same", "same", "x" * 5000, "a\r\n\r\nb"] + [f"page {i}" * 50 for i in range(40)]
    rows = [(i, f"http://h/{i} x" if i % 3 else None, h, "clash") for i, h in enumerate(pages)]
    rows += [rows[4], (None, "u", "no id", "clash")]
    table = spark.createDataFrame(rows, "page_id int, url string, html string, path string")
    paths = wa.write_packages(table, fresh_folder(spark, "test-archive"))
    got = wa.read_packages(paths).collect()
    assert paths.count() > 3 and len(got) == len(rows) - 1
    for r in got:
        payload = (pages[r.page_id] or "").encode()
        last = max(i for i, h in enumerate(pages) if (h or "") == (pages[r.page_id] or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), wa.payload_digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if last == r.page_id else ("revisit", last))
        assert r.payload is None if r.refers_to is not None else bytes(r.payload) == payload


@pytest.mark.parametrize("wide", [False, True])
def test_members_of_zip_files(monkeypatch, wide):
    if wide:                                             # directories as in files of over 4 GB or 65,535 members
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO(b"leading bytes")
    with zipfile.ZipFile(data, "w") as package:
        package.comment = b"c" * 500
        package.writestr("ä/first", b"0123456789abcdef")
        package.writestr("packed", b"0" * 100, zipfile.ZIP_DEFLATED)
        package.writestr("second", b"")
    whole = data.getvalue()
    assert (b"PK\6\7" in whole) == wide
    found = wa.members(io.BytesIO(whole), len(whole))
    assert {n: whole[a:a + size] for n, (a, size) in found.items()} == {"ä/first": b"0123456789abcdef", "second": b""}
    with pytest.raises(ValueError):
        wa.members(io.BytesIO(b"PK"), 2)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert wa.read_packages(wa.write_packages(pages, fresh_folder(spark, "test-archive"))).count() == 0
