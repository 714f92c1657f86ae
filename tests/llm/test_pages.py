"""Web archives and page texts on small pages made up for these tests."""

import hashlib

from cellscope.llm import files, html_text, warc

PAGE = "page_id long, url string, html string, digest string"


def test_archives_give_back_what_was_written(spark, tmp_path):
    long = "é" * 60
    rows = [(5, "http://a/\r\nX: y", long), (2, "http://b/ü", long), (9, None, long), (3, "u", "short"), (4, "u", "short")]
    rows += [(1, "u", None), (0, "u", ""), (7, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9), (8, "u", "x" * 3_000_000)]
    got = warc.archive_pages(spark.createDataFrame([(*r, "x") for r in rows], PAGE).repartition(3)).collect()
    assert sorted(r.page_id for r in got) == sorted(r[0] for r in rows)
    for r in got:
        payload = (next(h for i, _, h in rows if i == r.page_id) or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        first = 2 if r.page_id in (5, 9) else None
        assert (r.record_type, r.refers_to) == ("revisit" if first else "response", first)
        assert bytes(r.payload) == (b"" if first else payload)
    assert warc.archive_pages(spark.createDataFrame([], PAGE)).count() == 0


def test_index_leads_to_each_record(tmp_path):
    records = [warc._record(i, "u", b"text %d" % i, "0", None) for i in range(5)]
    files.write_file(f"{tmp_path}/whole.warc.gz", warc._deflated(records))
    assert warc.normalise(f"{tmp_path}/whole.warc.gz", f"{tmp_path}/new.warc.gz")[0] == 5
    assert [p for _, p in warc.read_records(f"{tmp_path}/new.warc.gz")] == [b"text %d" % i for i in range(5)]


def test_main_text(spark):
    page = (
        '<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><nav><li>Menu</li></nav>'
        '<div class="ad">Buy</div><article><h1>A &amp;\n B</h1><p><b>One<br>two<p>Three &lt;x&gt;</p><div class="comments"><p>Me</p>'
        "</div></article><footer>&copy; us</footer>"
    )
    plain = "<body><div>Site name</div><p>{}</p><div>All rights reserved</div>"
    rows = [(1, "http://h/a/1", page), (2, "http://h/a/2?x", page), (3, None, None), (4, "http://g/", "")]
    rows += [(5, "http://k/n/1", plain.format("First")), (6, "https://k/n/2", plain.format("Second")), (7, "u", "just text")]
    table = spark.createDataFrame([(*r, "x") for r in rows], PAGE).coalesce(1)
    got = {r.page_id: r.text for r in html_text.extract_text(table).coalesce(1).collect()}
    article = "A & B\nOne two\nThree <x>"
    assert got[1] == got[2] == article and got[3] == got[4] == "" and got[7] == "just text"
    assert {got[5], got[6]} == {"First", "Second"}
    assert html_text.extract_text(table.limit(0)).count() == 0
