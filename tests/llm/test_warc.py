"""Archives written and read back, on invented pages."""

import hashlib
import struct
from base64 import b32encode

import zstandard
from pyarrow.fs import FileSystem

from stockflow.llm import warc


def pages():
    page = "<html><body>" + "<p>some words of a page</p>" * 40
    rows = [(i, f"http://a.example/{i}?q=ä b", page + f"<i>{i % 200} é\r\n\r\n</i>") for i in range(400)]
    return rows + [(500, None, None), (501, "u", ""), (502, "\r\nX: y", "long " * 100_000), (None, "u", page)]


def test_round_trip(spark, scratch):
    rows = pages()
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), scratch + "/a")
    found = {r.page_id: r for r in warc.read_archives(spark, scratch + "/a").collect()}
    first = {}
    for i, _, html in rows[:-1]:
        payload = (html or "").encode()
        response = first.setdefault(payload, i)
        r = found.pop(i)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if response == i else ("revisit", response))
        assert r.html == (payload.decode() if response == i else None)
    assert not found


def test_each_record_is_a_frame_after_the_dictionary(spark, scratch):
    written = warc.write_archives(spark.createDataFrame(pages(), "page_id long, url string, html string").coalesce(1), scratch + "/a")
    system, _ = FileSystem.from_uri(scratch)
    total = 0
    for path, count in written.collect():
        data = system.open_input_file(path).read()
        kind, size = struct.unpack("<II", data[:8])
        assert kind == warc.DICTIONARY_FRAME
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        rest, n = data[8 + size :], 0
        while rest:
            one = reader.decompressobj()
            assert one.decompress(rest).startswith(b"WARC/1.1\r\n")
            rest, n = one.unused_data, n + 1
        assert n == count
        total += n
    assert total == len(pages()) - 1


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/a")
    assert warc.read_archives(spark, scratch + "/a").count() == 0


def test_pages_that_share_an_id_keep_their_payloads(spark, scratch):
    rows = [(3, "u", "one"), (7, "u", "one"), (7, "u", "its own")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, sha string, html string").withColumnRenamed("sha", "url"), scratch + "/a")
    found = sorted((r.page_id, r.record_type, r.html or "") for r in warc.read_archives(spark, scratch + "/a").collect())
    assert found == [(3, "response", "one"), (7, "response", "its own"), (7, "revisit", "")]
