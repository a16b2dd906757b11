"""Archives with broken records are read to their end, and nothing in them is lost."""

import gzip
import hashlib
import io

import pytest

from vigil.llm import web_archives

HEAD = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n"


def capture(number, body, version=1, url=None, length=None):
    block = HEAD % number + body
    more = b"200 - - 0 a.arc " if version == 2 else b""
    return b"%s 192.0.2.1 20240301120000 text/html %s%d\n%s\n" % (url or b"http://a.example/%d" % number, more, length or len(block), block)


def version_block(version):
    block = b"%d 0 archive\nnames of the fields\n" % version
    return b"filedesc://a.arc 0.0.0.0 20240301000000 text/plain %d\n%s\n" % (len(block), block)


# Made up for the test: records damaged on purpose.
BROKEN = {
    "no header": b"not a header\n<p>text of 5 words\n",
    "length too large": capture(7, b"<p>lost\n\nmore", length=90),
    "length beyond the file": capture(7, b"<p>lost", length=10**15),
    "length too small": capture(7, b"<p>lost", length=9),
    "length without digits": capture(7, b"<p>lost").replace(b"html ", b"html x"),
}


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("name", BROKEN)
def test_reading_goes_on_after_a_broken_record(name, version):
    good = [capture(n, b"<p>page %d\n\nend" % n, version) for n in range(3)]
    for content in (good[0] + BROKEN[name] + good[1] + good[2], good[0] + good[1] + good[2] + BROKEN[name]):
        found = list(web_archives.read_arc(io.BytesIO(version_block(version) + content)))
        assert [r["position"] for r in found] == list(range(5))
        assert [r["url"] for r in found if r["url"]][1:] == [f"http://a.example/{n}" for n in range(3)]
        assert [r["payload"] for r in found if r["url"]][1:] == [b"<p>page %d\n\nend" % n for n in range(3)]
        assert [r["payload"] for r in found if not r["url"]] == [BROKEN[name]]


def test_captures_outlive_a_broken_version_block():
    content = version_block(2).replace(b"\n2 0", b"\n? 0") + capture(1, b"<p>page", 2)
    broken, page = web_archives.read_arc(io.BytesIO(content))
    assert broken["url"] is None and broken["date"] == page["date"] == "20240301120000"
    assert (page["url"], page["payload"]) == ("http://a.example/1", b"<p>page")


def converted(spark, folder, content):
    (folder / "arc").mkdir()
    (folder / "arc" / "a.arc.gz").write_bytes(gzip.compress(content))
    web_archives.convert_archives(spark, str(folder / "arc"), str(folder / "warc"))
    return str(folder / "warc")


def test_broken_records_are_converted_and_reported(spark, tmp_path):
    content = version_block(1) + capture(1, b"a" * 200) + BROKEN["no header"] + capture(2, b"a" * 200)
    folder = converted(spark, tmp_path, content)
    report = {r.page_id: r for r in web_archives.capture_report(spark, folder, "X-Number").collect()}
    assert {n: r.record_type for n, r in report.items()} == {1: "response", 2: "revisit", None: "metadata"}
    assert report[None].payload_bytes == len(BROKEN["no header"]) and report[2].refers_to == 1


def test_report_tells_of_the_payload_that_is_there(spark, tmp_path):
    folder = converted(spark, tmp_path, version_block(1) + capture(1, b"a" * 200) + capture(2, b"a" * 200))
    (tmp_path / "damaged").mkdir()
    # Made up for the test: a payload damaged after its fields were written.
    written = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("*.gz"))
    (tmp_path / "damaged" / "a.warc.gz").write_bytes(gzip.compress(written.replace(b"a" * 200, b"a" * 199 + b"b")))
    for place, payload in ((folder, b"a" * 200), (str(tmp_path / "damaged"), b"a" * 199 + b"b")):
        report = {r.page_id: r for r in web_archives.capture_report(spark, place, "X-Number").collect()}
        assert (report[1].payload_bytes, report[1].payload_digest) == (200, hashlib.sha256(payload).hexdigest())
        assert (report[2].payload_bytes, report[2].payload_digest) == (200, hashlib.sha256(b"a" * 200).hexdigest())
