"""Web archives: exact round trips, and reading on after damage.  All pages are made up and all
damage is made on purpose for the tests."""

import gzip

from pyspark.sql import functions as F

from bizlens.llm.warc import END_MARK, digest, page_id, read_archives, record, record_id, salvage, write_archives

DATE = "2025-01-01T00:00:00Z"


def test_round_trip(spark, tmp_path):
    pages = {-4: "<p>a</p>", 1: "same", 2: "same", 3: "same", 5: None, 6: "", 7: "çay\r\n\r\nWARC/1.1\r\n" * 9000, None: "alone", 9: "<p>b</p>"}
    rows = [(i, f"http://shop.example/{i} ü" if i != 9 else None, html, "x") for i, html in pages.items()]
    frame = spark.createDataFrame([*rows, (None, "u", "same", "x")], "page_id long, url string, html string, payload string").repartition(3)
    write_archives(frame, str(tmp_path / "a"), row_bytes=500)
    found = read_archives(spark, str(tmp_path / "a")).withColumns({"page": page_id("record_id"), "original": page_id("refers_to")}).collect()
    assert len(found) == len(rows) + 1 and not any(r["problem"] for r in found)
    original = {1: 3, 2: 3, 5: 6}
    for r in found:
        html = ("same" if r["payload_bytes"] == 4 else pages[r["page"]]) or ""
        kept = r["page"] not in original and not (r["page"] is None and html == "same")
        assert r["payload_bytes"] == len(html.encode()) and r["payload_digest"] == digest(html.encode())
        assert (r["record_type"], r["original"]) == (("response", None) if kept else ("revisit", original.get(r["page"], 3)))
        assert r["payload"] == (html.encode() if kept else None)
    assert {r["uri"] for r in found if r["page"] in (9, 1)} == {None, "http://shop.example/1%20%C3%BC"}


def test_small_payloads_are_always_stored(spark, tmp_path):
    frame = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    write_archives(frame, str(tmp_path / "a"), least_bytes=3)
    assert sorted(r["record_type"] for r in read_archives(spark, str(tmp_path / "a")).collect()) == ["response"] * 3 + ["revisit"]
    write_archives(frame.where("false"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_page_ids(spark):
    ids = [0, 7, -5, (1 << 63) - 1, -(1 << 63), None]
    frame = spark.createDataFrame([(i, record_id(i)) for i in ids] + [(None, "<urn:uuid:12345678-0000-0000-0000-000000000001>"), (None, None)], "id long, name string")
    assert frame.where(~F.col("id").eqNullSafe(page_id("name"))).count() == 0


def names(found):
    return [r[2][1] if r[2] else (r[0], r[1]) for r in found]


def test_reading_on_after_damage():
    plain = [record(i, None, f"page {i}".encode() * 50, None, DATE) for i in range(5)]
    packed = [gzip.compress(p, mtime=0) for p in plain]
    ids = [record_id(i) for i in range(5)]
    for parts in (plain, packed, [plain[0], packed[1], plain[2] + END_MARK, packed[3], plain[4]]):
        whole = b"".join(parts)
        assert names(salvage(whole)) == ids
        start = len(parts[0])
        stop = start + len(parts[1])
        broken = bytearray(whole)
        broken[stop - 20] ^= 1  # one bit of the second record
        assert names(salvage(bytes(broken))) == [ids[0], (start, stop), *ids[2:]]
        assert names(salvage(whole[:start + 3] + whole[start + 50:])) == [ids[0], (start, stop - 47), *ids[2:]]
        assert names(salvage(b"noise" + whole[:-7])) == [(0, 5), *ids[:4], (5 + len(whole) - len(parts[4]), 5 + len(whole) - 7)]
    wrong = plain[1].replace(b"\r\nContent-Length: ", b"\r\nContent-Length: 9", 1)
    found = list(salvage(plain[0] + wrong + plain[2]))
    assert names(found) == [ids[0], (len(plain[0]), len(plain[0]) + len(wrong)), ids[2]] and found[1][3]
    assert list(salvage(b"")) == [] and names(salvage(b"no archive")) == [(0, 10)]
