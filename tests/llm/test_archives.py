"""Web archives: what is read back equals what was written."""

from __future__ import annotations

import hashlib
import struct

import pytest
import zstandard

from llm.conftest import prose
from openroles.llm import archives
from openroles.session import new_work_dir

SHORT, LONG = "<p>Short page</p>", "<p>" + prose(1) + "</p>"


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://a.example/{i}", f"<h1>{i}</h1>" + prose(i, words=60 + i)) for i in range(10, 300)]
    rows += [(i, "http://b.example/a b\r\nX: y", LONG) for i in (5, 3, 9, 4)] + [(i, None, SHORT) for i in (400, 401)]
    rows += [(500, "", None), (501, "", ""), (502, "http://ü.example/%20", "é" * 50), (502, "http://ü.example/%20", "é" * 50)]
    rows += [(None, "x", LONG), (600, "x", "\0\r\n\r\nWARC/1.1\r\n" * 20), (601, "x", prose(7, words=60_000))]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")


@pytest.mark.parametrize("archive_bytes", [archives.ARCHIVE_BYTES, 5_000])
def test_round_trip(spark, pages, archive_bytes):
    folder = new_work_dir(spark, "archives")
    listed = archives.write_archives(pages.repartition(3), folder, archive_bytes=archive_bytes).collect()
    rows = pages.collect()
    assert sum(a.records for a in listed) == len(rows)
    read = archives.read_archives(spark, folder).collect()
    assert len(read) == len(rows)
    payload = {r.payload_digest: bytes(r.payload) for r in read if r.record_type == "response"}
    found = sorted((r.record_id or "", r.payload_digest, r.record_type, r.refers_to or "") for r in read)
    want = []
    for row in rows:
        data = (row.html or "").encode()
        digest = hashlib.sha256(data).hexdigest()
        assert payload[digest] == data
        equal = [r.page_id for r in rows if r.html == row.html and r.page_id is not None and len(data) >= 100]
        first = min(equal, default=None)
        revisit = row.page_id is not None and first not in (None, row.page_id)
        want.append((str(row.page_id or ""), digest, "revisit" if revisit else "response", str(first) if revisit else ""))
    assert found == sorted(want)
    by_id = {r.record_id: r for r in read}
    assert by_id["502"].url == "http://ü.example/%20" and by_id["5"].url == "http://b.example/a%20b%0D%0AX:%20y"
    assert by_id["5"].payload is None and by_id["5"].payload_bytes == len(LONG) and by_id["400"].url is None


def test_an_archive_is_plain_zstandard_with_its_dictionary_in_front(tmp_path):
    records = [archives.warc_record(str(i), "u", prose(i).encode(), 1, "0", None) for i in range(400)]
    (path, n, size), = archives.write_records(iter(records), str(tmp_path), 1 << 30)
    data = open(path, "rb").read()
    magic, length = struct.unpack("<II", data[:8])
    assert (magic, n, size) == (archives.DICTIONARY_FRAME, 400, len(data))
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + length]))
    assert unpack.decompress(data[8 + length :]) == records[0]
    assert list(archives.read_records(path)) == records


def test_damage_is_noticed(tmp_path):
    record = archives.warc_record("1", "u", b"changed", 7, hashlib.sha256(b"payload").hexdigest(), None)
    with pytest.raises(ValueError, match="digest"):
        archives.parse_record(record)
    (path, _, _), = archives.write_records(iter([record]), str(tmp_path), 1 << 30)
    cut = open(path, "rb").read()[:-3]
    open(path, "wb").write(cut)
    with pytest.raises(ValueError, match="ends within"):
        list(archives.read_records(path))


def test_an_empty_table(spark, pages):
    folder = new_work_dir(spark, "archives")
    assert archives.write_archives(pages.filter("false"), folder).count() == 0
    assert archives.read_archives(spark, folder).count() == 0
