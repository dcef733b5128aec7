import base64
import hashlib

from contactflow.llm.warc import archived_pages, assemble_captures, parse_records, read_archive, write_archive

PAGES = "page_id bigint, url string, html string, body string"
# Payloads that look like parts of an archive, made up for the test.
HTML = {1: "<p>é</p>", 2: "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb\r\n\r\n", 3: "<p>é</p>", 4: None, 5: "", 6: "x" * 300_000, 7: "<p>é</p>"}


def pages(spark, html=HTML):
    return spark.createDataFrame([(i, None if i == 3 else f"http://x.example/{i} a\r\nb", h, "other") for i, h in html.items()], PAGES)


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    pages(spark).write.parquet(str(tmp_path / "pages.parquet"))
    rows = {r.page_id: r for r in archived_pages(spark, str(tmp_path)).collect()}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in rows.items()} == {i: (len((h or "").encode()), digest(h)) for i, h in HTML.items()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 4), 6: ("response", None), 7: ("revisit", 1)}


def test_payload_bytes_return_and_small_payloads_are_no_revisits(spark, workdir):
    write_archive(pages(spark), f"{workdir}/archive", min_revisit_bytes=1)
    records = read_archive(spark, f"{workdir}/archive", payloads=True).where("record_type = 'response'").collect()
    assert sorted(bytes(r.payload).decode() for r in records) == sorted(["", "", HTML[1], HTML[2], HTML[6]])


def test_captures_join_their_companions_in_either_direction(spark):
    rows = [("c1", "response", ["q1"], None), ("q1", "request", [], None), ("m1", "metadata", ["c1"], "first"), ("m2", "metadata", ["c1"], "second"),
            ("m1", "metadata", ["c1"], "first"), ("c2", "response", [], None), ("m3", "metadata", ["gone"], None)]
    records = spark.createDataFrame([(i, k, None, c, None, None, 0, f) for i, k, c, f in rows],
                                    "record_id string, record_type string, target_uri string, concurrent_to array<string>, refers_to string, "
                                    "payload_digest string, payload_bytes bigint, fields string")
    found = {r.record_id: r for r in assemble_captures(records).collect()}
    assert set(found) == {"c1", "c2"}
    assert found["c1"].request.record_id == "q1" and found["c1"].metadata.fields == "first" and found["c1"].n_metadata == 2
    assert found["c2"].request is None and found["c2"].n_metadata == 0


def test_plain_archives_and_empty_tables(spark, tmp_path):
    text = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [(h["warc-type"], b) for h, b in parse_records(text * 2)] == [(["resource"], b"abc")] * 2
    pages(spark, {}).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0
