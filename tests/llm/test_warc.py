import gzip
import hashlib
import random
from base64 import b32encode

from staylens.llm.warc import read_archives, read_range, record_bytes, write_archives


def test_round_trip_with_revisits(spark):
    rng = random.Random(1)
    payloads = [None, "", "é", "<p>same</p>", "\r\n\r\nWARC/1.1\r\n", "".join(chr(rng.randrange(32, 900)) for _ in range(90_000))]
    rows = [(k, f"http://x.org/{k}\n a", rng.choice(payloads), "x") for k in range(200)]
    rows += [(None, None, "<p>same</p>", None), (None, None, "alone", None), (500, "u", "twice", "x"), (500, "u", "twice", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size string").repartition(3)
    largest = {}
    for page_id, _, html, _ in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    expected = []
    for page_id, _, html, _ in rows:
        first = None if largest[html or ""] in (-1, page_id) else largest[html or ""]
        expected.append((page_id, b32encode(hashlib.sha1((html or "").encode()).digest()).decode(), first,
                         (html or "").encode() if first is None else None))
    files = write_archives(pages)
    for split in (7_000, 1 << 25):
        found = []
        for r in read_archives(files, split).collect():
            number = lambda name, h=r.headers: int(h[name]) if name in h else None
            assert r.type == ("response" if number("Refers-To-Page-ID") is None else "revisit")
            found.append((number("Page-ID"), r.payload_digest, number("Refers-To-Page-ID"),
                          None if r.payload is None else bytes(r.payload)))
        assert sorted(found, key=str) == sorted(expected, key=str)
    assert read_archives(write_archives(pages.limit(0))).collect() == []


def test_damaged_members_are_skipped(tmp_path):
    members = [record_bytes(k, "u", random.Random(k).randbytes(3000), None, "2026-01-01T00:00:00Z") for k in range(6)]
    members[2] = members[2][:900] + b"\0" * 50 + members[2][950:]
    path = tmp_path / "a.warc.gz"
    path.write_bytes(b"junk" + b"".join(members) + gzip.compress(b"not a record") + members[0])
    size = path.stat().st_size
    for step in (500, size):
        found = [dict(r["headers"])["Page-ID"] for a in range(0, size, step)
                 for r in read_range(str(path), a, min(a + step, size))]
        assert found == ["0", "1", "3", "4", "5", "0"]
