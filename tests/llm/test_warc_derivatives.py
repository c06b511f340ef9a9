import gzip
import zlib

import zstandard

from alertlake.llm import warc_derivatives as W

PAGE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: 1\r\nX-A: 2\r\n\r\n"
    b"<html><head><title>T &amp; t</title><script>var a='</p>';</script></head><body><p>caf\xe9 <b>one</b>\n two<br>three<!-- no --></p>a < b</body></html>"
)


def test_records_link_back_and_hold_visible_text(spark):
    rows = [("<urn:uuid:1>", "http://a.example/", "2025-01-01T00:00:00Z", PAGE), ("<urn:uuid:2>", None, None, None),
            ("<urn:uuid:3>", "x", "d", b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG")]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")
    got = {(r.refers_to, r.record_type): r for r in W.derived_records(responses).collect()}
    assert set(got) == {(rows[i][0], k) for i, k in ((0, "metadata"), (0, "conversion"), (1, "metadata"), (1, "conversion"), (2, "metadata"))}
    text = got["<urn:uuid:1>", "conversion"]
    assert bytes(text.block).decode() == "T & t\ncafé one\ntwo\nthree\na < b"
    assert text.block_digest == W.digest(bytes(text.block)) and text.payload_digest == W.digest(PAGE.split(b"\r\n\r\n", 1)[1])
    assert [tuple(h) for h in text.source_headers] == [("Content-Type", "text/html; charset=latin-1"), ("X-A", "1"), ("X-A", "2")]
    assert len({r.record_id for r in got.values()}) == 5
    raw = W.serialised(text.asDict())
    assert b"WARC-Refers-To: <urn:uuid:1>\r\n" in raw and raw.endswith(bytes(text.block) + b"\r\n\r\n")
    assert W.derived_records(responses.limit(0)).count() == 0


def test_head_without_end_tag_ends_where_the_body_starts():
    for end in ("</head><body>", "<body class=a>", "", "</head>"):
        page = f"<html><head><meta content='a > b'><title>T <b> t</title><script>'<p>'</script><link href=x>{end}<p>one</p>two"
        assert W.visible_text(page).split("\n")[1:] == ["one", "two"], end
    assert W.visible_text("<head><title>T</title>plain <i>text</i>") == "T\nplain text"
    assert W.visible_text("<header>one</header>two") == "one\ntwo"


def test_encodings_are_undone_before_text_is_read():
    page = "<p>caf\u00e9 one</p>".encode() * 50
    raw = zlib.compressobj(wbits=-15)
    packed = {
        "identity": page, "gzip": gzip.compress(page[:100]) + gzip.compress(page[100:]), "deflate": zlib.compress(page),
        "Deflate": raw.compress(page) + raw.flush(), "zstd": zstandard.compress(page), "GZIP": page,
    }
    for coding, data in packed.items():
        chunks = b"".join(b"%x;a=b\r\n%s\r\n" % (len(data[i : i + 70]), data[i : i + 70]) for i in range(0, len(data), 70)) + b"0\r\n\r\n"
        for transfer, payload in (("identity", data), ("chunked", chunks), ("chunked", data)):
            if payload is data and transfer == "chunked" and coding not in ("identity", "gzip"):
                continue
            head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: {coding}\r\nTransfer-Encoding: {transfer}\r\n\r\n"
            made = list(W.derive("r", None, None, head.encode() + payload))
            assert made[1][-1].decode() == "\n".join(["caf\u00e9 one"] * 50), (coding, transfer)
    unknown = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: other\r\n\r\nxyz"
    assert [m[0] for m in W.derive("r", None, None, unknown)] == ["metadata"]
