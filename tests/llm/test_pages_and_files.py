"""Archives, URL judgement and token files on small made-up inputs."""

import gzip
import hashlib
import io
import random

import numpy as np
import pytest

from geotrail.llm import token_files, warc

PAGES = "page_id bigint, url string, html string, digest string"


def archived(spark, path, rows):
    warc.register(spark)
    warc.archive(spark.createDataFrame(rows, PAGES), path)
    return spark.read.format("warc").load(path)


def test_archives_give_back_every_payload_once(spark, tmp_path):
    big, other = "é<p>\r\n\r\n" * 300, "x" * 100_000
    rows = [(1, "http://a.example/ b\r\nEvil: 1", big, "x"), (2, "u", big, "x"), (9, "u", big, "x"), (3, None, other, None), (4, "u", "", ""), (5, "u", None, ""), (6, "u", "small", ""), (7, "u", "small", ""), (3, None, other, None)]
    got = archived(spark, str(tmp_path / "w"), rows).collect()
    assert len(got) == len(rows)
    for r in got:
        page = int(r.record_id.rpartition(":")[2])
        body = (next(h for p, _, h, _ in rows if p == page) or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        if page in (1, 2):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "urn:page:9", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, body)
    assert next(r.target_uri for r in got if r.record_id == "urn:page:1") == "http://a.example/%20b%0D%0AEvil:%201"


def test_filters_on_headers_skip_payloads(spark, tmp_path):
    df = archived(spark, str(tmp_path / "w"), [(i, f"http://{'ab'[i % 2]}.example/", "x" * 2000, "") for i in range(6)])
    assert df.filter("record_type = 'response'").count() == 1
    assert df.filter("record_type in ('revisit') and target_uri like 'http://a%'").count() == 3
    assert df.filter("payload_bytes > 5").count() == 6


def test_unwanted_records_are_not_inflated():
    body = b"HTTP/1.1 200 OK\r\n\r\n" + random.Random(1).randbytes(1 << 20)
    head = b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Type: application/http\r\nContent-Length: " + str(len(body)).encode() + b"\r\n\r\n"
    for pack in (warc.member, gzip.compress):  # with and without a note of the length
        data = b"".join(pack(head % kind + body + b"\r\n\r\n") for kind in (b"request", b"response", b"request"))
        source = io.BytesIO(data)
        taken = [0]
        read = source.read
        source.read = lambda n: (part := read(n), taken.__setitem__(0, taken[0] + len(part)))[0]
        rows = list(warc.read_records(source, len(data), [warc.EqualTo(("record_type",), "response")]))
        assert [r["payload"] for r in rows] == [body.partition(b"\r\n\r\n")[2]]
        assert (taken[0] < len(data) / 2) == (pack is warc.member)


def test_no_pages_no_records(spark, tmp_path):
    assert archived(spark, str(tmp_path / "w"), []).count() == 0


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_documents_across_blocks(spark, tmp_path, block):
    rng = random.Random(block)
    files, want = [], []
    for k, ended in enumerate([True, False, True]):
        lengths = [rng.choice([0, 1, 5, 40]) for _ in range(30)]
        ids = [i for n in lengths for i in [*rng.choices(range(9), k=n), 9]]
        if not ended:
            lengths, ids = [*lengths, 3], [*ids, 1, 2, 3]
        path = tmp_path / f"{k}.bin"
        path.write_bytes(np.array(ids, "<u2").tobytes())
        files += [(str(path), path.stat().st_size)] * (1 + k)
        want += [(str(path), n, ended or i < 30) for i, n in enumerate(lengths)]
    files += [(None, 4), (str(tmp_path / "empty"), 0)]
    got = token_files.document_lengths(spark.createDataFrame(files, "path string, n_bytes bigint"), 9, 2, block).collect()
    assert [(r.path, r.n_tokens, r.ended) for r in sorted(got)] == want
