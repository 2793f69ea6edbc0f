"""Web archives: round trip, revisits and the seek table."""

import base64
import hashlib
import io

import zstandard

from stresspanel.llm import warc


def pages_of(spark):
    rows = [(k, f"http://a.example/{k}", f"<p>Page {k} é</p>" * (k % 50), 1) for k in range(400)]
    rows += [(1000 + k, None, "<b>same</b>", 1) for k in range(30)] + [(2000, "http://a b\nc", None, 1), (2001, "", "", 1), (3000, "u", "x\r\n\r\ny" * 300_000, 1)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, key int").repartition(4), {x[0]: x[2] or "" for x in rows}


def test_round_trip(spark, tmp_dir):
    pages, texts = pages_of(spark)
    index = warc.write_archive(pages, f"{tmp_dir}/archive")
    found = {x.key: x for x in warc.read_archive(index).collect()}
    assert set(found) == set(texts)
    first = {}
    for key in sorted(texts):
        first.setdefault(texts[key], key)
    for key, text in texts.items():
        row, payload = found[key], text.encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        if first[text] == key:
            assert (row.record_type, row.refers_to, row.payload) == ("response", None, text)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", first[text], "")


def test_small_payloads_are_never_revisits(spark, tmp_dir):
    pages, _ = pages_of(spark)
    found = warc.read_archive(warc.write_archive(pages, f"{tmp_dir}/archive", least_bytes=12)).where("record_type = 'revisit'")
    assert found.count() == 0


def test_bundles_are_plain_zstandard_with_a_seek_table(spark, tmp_dir):
    pages, texts = pages_of(spark)
    index = warc.write_archive(pages, f"{tmp_dir}/archive").collect()
    records = 0
    for path in {x.file for x in index}:
        filesystem, name = warc.open_folder(path)
        data = filesystem.open_input_file(name).read()
        plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
        records += plain.count(b"WARC/1.1\r\n")
        frames = warc.frames_of(path)
        assert sum(x[1] for x in frames) == len(plain)
        assert {x.frame for x in index if x.file == path} == {sum(x[0] for x in frames[:k]) for k in range(len(frames))}
    assert records == len(texts)


def test_no_pages(spark, tmp_dir):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archive(warc.write_archive(empty, f"{tmp_dir}/archive")).count() == 0
