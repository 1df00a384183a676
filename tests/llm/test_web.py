"""Web archives and URL rules."""

from __future__ import annotations

import base64
import hashlib
import time

import pytest
from pyspark.sql import functions as F

from batchlens.llm import url_rules, warc


def page_record(key: str, body: bytes, refers_to: str | None = None) -> bytes:
    return warc.record(key, "http://a.example/", body, hashlib.sha256(body).hexdigest(), refers_to, "2020-01-01T00:00:00Z")


def test_records_after_damage_are_recovered_and_gaps_reported():
    records = [warc._member(page_record(str(i), b"payload %d " % i * 20)) for i in range(5)]
    damaged = bytearray(records[1])
    damaged[len(damaged) // 2] ^= 0xFF
    data = records[0] + bytes(damaged) + b"junk" + records[2] + page_record("3", b"plain") + records[4][:-30]
    found = list(warc.salvage(data))
    assert [(f.kind, (f.headers or {}).get("warc-record-id")) for f in found] == [
        ("response", "<urn:page:0>"), ("gap", None), ("response", "<urn:page:2>"), ("response", "<urn:page:3>"), ("gap", None),
    ]
    assert found[1].start == len(records[0]) and found[1].end == len(records[0]) + len(damaged) + 4
    assert found[-1].end == len(data)
    # Only the checksum of the member is missing; the record itself is whole.
    assert [f.kind for f in warc.salvage(records[4][:-9])] == ["response"]


def test_all_records_of_one_gzip_member_are_read():
    records = [page_record(str(i), b"payload %d" % i) for i in range(4)]
    # The third record is damaged on purpose.
    data = warc._member(b"".join([*records[:2], records[2].replace(b"payload 2", b"payload X"), records[3], b"\r\n"]))
    found = list(warc.salvage(data + warc._member(records[0] + b"rest")))
    assert [(f.kind, (f.headers or {}).get("warc-record-id", "")[10:11]) for f in found] == [
        ("response", "0"), ("response", "1"), ("gap", ""), ("response", "3"), ("response", "0"), ("gap", ""),
    ]
    assert {(f.start, f.end) for f in found[:4]} == {(0, len(data))}
    assert (found[2].content_start, found[2].content_end) == (found[1].content_end, found[3].content_start)


def test_records_before_the_damage_in_a_member_are_kept():
    bodies = [hashlib.sha512(b"%d" % i).hexdigest().encode() * 3 for i in range(100)]
    member, next_one = warc._member(b"".join(page_record(str(i), b) for i, b in enumerate(bodies))), warc._member(page_record("next", b"x"))
    flipped = bytearray(member)
    flipped[len(member) // 2] ^= 0xFF  # damaged on purpose, as is the end of the other one
    wrong_sum = bytearray(member)
    wrong_sum[-6] ^= 0xFF
    for damaged, fewest in ((member[:-50], 98), (bytes(flipped), 40), (bytes(wrong_sum), 100)):
        found = list(warc.salvage(damaged + next_one))
        kept = [f for f in found if f.kind != "gap"]
        assert len(kept) >= fewest + 1 and [f.payload for f in kept[:-1]] == bodies[: len(kept) - 1]
        assert kept[-1].headers["warc-record-id"] == "<urn:page:next>"
        gaps = [f for f in found if f.kind == "gap"]
        assert len(gaps) == 1 and gaps[0].start == kept[0].end and gaps[0].end == len(damaged)
        assert gaps[0].start > len(damaged) * (fewest - 5) / 100


@pytest.mark.parametrize("name", ["sha1", "md5", "sha256"])
def test_changed_payloads_are_gaps_whatever_the_digest(name):
    def archived(body: bytes, header: str, value: str) -> bytes:
        http = b"HTTP/1.1 200 OK\r\n\r\n"
        head = f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\n{header}: {name}:{value}\r\nContent-Length: {len(http + body)}"
        return head.encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n"

    digest = hashlib.new(name, b"body")
    for value in (digest.hexdigest(), base64.b32encode(digest.digest()).decode()):
        data = archived(b"body", "WARC-Payload-Digest", value)
        assert [f.kind for f in warc.salvage(data)] == ["response"]
        # Changed on purpose.
        assert [f.kind for f in warc.salvage(data.replace(b"body", b"bodY"))] == ["gap"]


def test_damaged_files_take_time_in_proportion_to_their_length():
    # Headers without an end, made up for the test.
    data = b"WARC/1.1\r\nWARC-Type: response\r\n" * 60_000
    started = time.process_time()
    assert [f.kind for f in warc.salvage(data)] == ["gap"]
    assert time.process_time() - started < 5


def test_a_header_may_be_of_any_length():
    url = "http://a.example/" + "x" * 100_000
    data = warc.record("1", url, b"", "", None, "2020-01-01T00:00:00Z")
    for archive in (data, warc._member(data)):
        assert [f.headers["warc-target-uri"] for f in warc.salvage(archive)] == [url]


@pytest.mark.parametrize("data", [b"", b"no archive at all", warc.GZIP * 3, b"WARC/1.1\r\nContent-Length: x\r\n\r\n"])
def test_other_files_are_at_most_one_gap(data):
    assert [f.kind for f in warc.salvage(data)] == ["gap"] * bool(data)


def test_archives_hold_every_page_once(spark, scratch):
    long = "é" * 60
    rows = [(5, "u", long), (2, None, long), (9, "u\r\nX: y", long), (1, "u", "short"), (3, "u", "short"), (4, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("other"))
    warc.write_archives(pages, f"{scratch}/archive")
    found = {r["record_id"]: r for r in warc.read_archives(spark, f"{scratch}/archive").collect()}
    assert len(found) == len(rows)
    assert {k: r["refers_to"] for k, r in found.items() if r["record_type"] == "revisit"} == {"<urn:page:5>": "<urn:page:2>", "<urn:page:9>": "<urn:page:2>"}
    assert bytes(found["<urn:page:2>"]["payload"]).decode() == long
    assert found["<urn:page:9>"]["payload_bytes"] == 120 and found["<urn:page:9>"]["payload_digest"] == hashlib.sha256(long.encode()).hexdigest()
    assert found["<urn:page:4>"]["payload_bytes"] == 0


def longest_rule(url, rules):
    """Plain search through all rules."""
    host, path = url_rules.url_parts(url)
    fits = [(h + p, v) for h, p, v in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, key=lambda r: len(r[0]), default=(None, "allow"))


def test_the_cascade_judges_every_url_like_a_search_through_all_rules(spark):
    rules = [(f"h{i}.example", "/a/" if i % 2 else "/", "block" if i % 3 else "allow") for i in range(300)] + [("example", "/b", "block")]
    urls = [f"http://w.h{i}.Example{p}" for i in range(600) for p in ("/a/x?q", "/b#f", "")] + [None, "", "h1.example/", "x://", "x://H3.EXAMPLE/a/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit("taken over"))
    judged = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    for row in judged.collect():
        assert (row["rule"], row["verdict"]) == longest_rule(row["url"], rules)


def test_hosts_with_many_labels_give_few_candidates():
    host = "a." * 200_000 + "example"
    assert url_rules.candidate_rules(host, "/x", [(1, 1), (2, 1), (1, 3)]) == ["a.example/", "example/"]
    assert url_rules.candidate_rules("example", "/x", [(2, 1)]) == url_rules.candidate_rules("", "", [(1, 0)]) == []


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.b/")], "page_id int, url string")
    assert [tuple(r)[2:] for r in url_rules.judge_urls(pages, rules).collect()] == [("a.b", "/", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
