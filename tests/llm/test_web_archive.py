"""Web archives: what is written comes back, however the files are split and whatever payloads hold."""

import glob
import random

import pytest

from tidewater.llm import web_archive

BYTES = "page_id long, url string, html binary"


def small_splits(spark, size):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")


@pytest.fixture(autouse=True)
def _splits(spark):
    yield
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.unset(key)


def in_order(data):
    """The records of one archive, read from its start to its end."""
    at, found = 0, []
    while at < len(data):
        after = at + web_archive.successor(data[at:])
        found.append((at, data[at:after]))
        at = after
    return found


def pages(rng, n=25):
    """Made-up pages; some payloads hold text that looks like records, even a whole archive."""
    inner = web_archive.record(1, "http://inner.example/", b"inside", None, "2026-01-01T00:00:00Z") + b"\r\n\r\n"
    parts = [b"<p>text</p>", b"\nWARC/1.1\r\n", b"\r\n\r\n", b"\n", inner, b"WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", b"\xff\xfe\x00", "é".encode()]
    rows = [(i, f"http://a.example/{i}", b"".join(rng.choices(parts, k=rng.randrange(12)))) for i in range(n)]
    return [*rows, (n, None, None), (n + 1, "http://a.example/\r\nWARC/1.1 x", b""), (n + 2, "u", inner * 20), (n + 3, "u", rows[5][2]), (n + 4, "u", rows[5][2])]


@pytest.mark.parametrize("size", [1009, 1 << 20])
def test_round_trip(spark, tmp_path, size):
    rows = pages(random.Random(size))
    path = str(tmp_path / "records")
    web_archive.write_archives(spark.createDataFrame(rows, BYTES).coalesce(1), path)
    small_splits(spark, size)
    got = web_archive.read_archives(spark, path).collect()
    assert len(got) == len(rows)
    first = {}
    for page_id, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or b"", page_id)
    by_id = {r.record_id: r for r in got}
    for page_id, _, html in rows:
        r, html = by_id[f"<urn:page:{page_id}>"], html or b""
        assert (r.payload_bytes, r.payload_digest) == (len(html), web_archive.payload_digest(html))
        if first[html] == page_id:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, html)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"<urn:page:{first[html]}>", None)
    expected = {(f.rsplit("/")[-1], at) for f in glob.glob(f"{path}/part-*") for at, _ in in_order(open(f, "rb").read())}
    assert {(r.file.rsplit("/")[-1], r.position) for r in got} == expected


def test_damaged_archive_is_reported(spark, tmp_path):
    path = str(tmp_path / "records")
    web_archive.write_archives(spark.createDataFrame([(i, "u", b"x" * i) for i in range(20)], BYTES).coalesce(1), path)
    (file,) = glob.glob(f"{path}/part-*")
    data = open(file, "rb").read()
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "cut.warc").write_bytes(data[:len(data) // 2])
    with pytest.raises(ValueError, match="damaged"):
        web_archive.read_archives(spark, str(broken))


def test_small_payloads_are_stored_again(spark, tmp_path):
    rows = [(1, "u", b"ab"), (2, "u", b"ab"), (3, "u", b"abc"), (None, "u", b"abc"), (3, "u", b"abc"), (None, None, b"lone")]
    path = str(tmp_path / "records")
    web_archive.write_archives(spark.createDataFrame(rows, BYTES), path, min_bytes=3)
    got = sorted((r.payload_bytes, r.record_type, r.refers_to or "") for r in web_archive.read_archives(spark, path).collect())
    assert got == [(2, "response", ""), (2, "response", ""), (3, "response", ""), (3, "response", ""), (3, "revisit", "<urn:page:3>"), (4, "response", "")]


def test_page_table(spark, tmp_path):
    """Extra columns with the names of inner ones don't matter; an empty table gives an empty archive."""
    df = spark.createDataFrame([(1, "u", "é", 5), (2, None, "é", 6), (3, "u", None, 7)], "page_id int, url string, html string, payload int").withColumnRenamed("payload", "key")
    df.write.parquet(str(tmp_path / "pages.parquet"))
    digest = web_archive.payload_digest("é".encode())
    assert sorted(map(tuple, web_archive.page_archive(spark, str(tmp_path)).collect())) == [
        (1, 2, digest, "response", None), (2, 2, digest, "revisit", 1), (3, 0, web_archive.payload_digest(b""), "response", None)]
    (tmp_path / "none").mkdir()
    df.limit(0).write.parquet(str(tmp_path / "none/pages.parquet"))
    assert web_archive.page_archive(spark, str(tmp_path / "none")).count() == 0
