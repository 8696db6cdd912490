"""Archives come back as they were written; copies become revisits."""

from __future__ import annotations

import hashlib
import random

import zstandard

from starforge.llm import warc_archive as W

SCHEMA = "page_id long, url string, html string, digest string, frame int"


def archived(spark, rows: list[tuple], path: str) -> list:
    table = spark.createDataFrame([(*r, "clashing", 1) for r in rows], SCHEMA)
    W.write_archives(table.repartition(3), path)
    return W.read_archives(spark, path).collect()


def made_up() -> list[tuple]:
    rng = random.Random(2)
    page = lambda: "<html><body class='page'>" + "".join(f"<p>entry {rng.randrange(999)}</p>\r\n\r\n" for _ in range(rng.randrange(5, 60))) + "é</body></html>"
    rows = [(i, f"http://example.org/{i}", page()) for i in range(300)]
    rows += [(400 + i, "http://example.org/copy", rows[7][2]) for i in range(50)]
    odd = [(500, None, None), (501, "", ""), (502, "http://example.org/a b\r\nWARC-Type: x", "x" * 99), (503, "u", "x" * 99), (504, "u", "é" * 50), (505, "u", "é" * 50)]
    return rows + odd + [(506, "long", "ab\n" * 500_000), (None, "unnamed", rows[8][2]), (None, "unnamed", "y" * 200), (9, "repeated id", rows[9][2])]


def test_every_page_comes_back(spark, tmp_path):
    rows, first = made_up(), {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[html] = min(first.get(html, page_id), page_id)
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        refers = first.get(html) if len(payload) >= 100 and first.get(html) != page_id else None
        expected.append((page_id, "response" if refers is None else "revisit", refers, len(payload), hashlib.sha256(payload).hexdigest(), payload if refers is None else None))
    found = archived(spark, rows, f"{tmp_path}/warc")
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)) for r in found]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted([(*r[:5], r[5] or None) for r in got], key=key) == sorted([(*r[:5], r[5] or None) for r in expected], key=key)
    assert {r.url for r in found if r.page_id == 502} == {"http://example.org/a%20b%0D%0AWARC-Type:%20x"}


def test_large_archives_are_read_in_parts(spark, tmp_path):
    rows = made_up()
    archived(spark, rows, f"{tmp_path}/warc")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        parts = W.read_archives(spark, f"{tmp_path}/warc")
        assert parts.rdd.getNumPartitions() > 10 and parts.count() == len(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_each_file_opens_with_its_dictionary_and_is_plain_zstandard(spark, tmp_path):
    archived(spark, made_up(), f"{tmp_path}/warc")
    for file in (tmp_path / "warc").glob("part-*"):
        data = file.read_bytes()
        size = int.from_bytes(data[4:8], "little")
        assert data[:4] == W.DICTIONARY_MAGIC
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        text = reader.stream_reader(data[8 + size :], read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")


def test_few_pages_and_none(spark, tmp_path):
    assert [r.payload for r in archived(spark, [(1, "u", "tiny")], f"{tmp_path}/one")] == [b"tiny"]
    assert archived(spark, [], f"{tmp_path}/none") == []
