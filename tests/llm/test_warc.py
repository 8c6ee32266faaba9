import glob
import gzip
import hashlib

from strata.llm.warc import read_archives, write_archives

PAGES = [(7, "http://a.example/", "same " * 40), (3, "http://b.example/\r\nX: 1", "same " * 40), (5, None, "same " * 40),
         (5, None, "same " * 40), (3, "http://b.example/\r\nX: 1", "same " * 40), (1, "u", "short"), (2, "u", "short"),
         (9, "u", None), (10, "u", ""), (11, "é", "Größe\r\n\r\nWARC/1.1\r\n" * 900), (None, "n", "same " * 40),
         (None, "n", "only without a key " * 20), (None, "n", "only without a key " * 20)]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")


def expected(rows):
    out, seen = [], set()
    for key, _, html in rows:
        data = (html or "").encode()
        first = min((k for k, _, h in rows if h == html and k is not None), default=None)
        revisit = len(data) >= 100 and first is not None and (key != first or (key, html) in seen)
        seen.add((key, html))
        out.append((key, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                    first if revisit else None))
    return sorted(out, key=repr)


def found(df):
    return sorted(((r.key, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()), key=repr)


def test_archives_hold_every_page_and_repeat_no_payload(spark, scratch):
    manifest = write_archives(pages(spark, PAGES), scratch + "/a", "page_id", "url", "html")
    assert found(read_archives(spark, scratch + "/a")) == expected(PAGES)
    assert sum(r.records for r in manifest.collect()) == len(PAGES)
    texts = {bytes(r.payload).decode() for r in read_archives(spark, scratch + "/a").collect() if r.payload is not None}
    assert texts == {h or "" for _, _, h in PAGES}


def test_files_roll_and_are_the_same_each_time(spark, scratch):
    rows = [(i, f"http://p.example/{i}", hashlib.sha256(str(i % 90).encode()).hexdigest() * 30) for i in range(200)]
    files = []
    for run, order in (("/b", 1), ("/c", -1)):
        write_archives(pages(spark, rows[::order]), scratch + run, "page_id", "url", "html",
                       shard_bytes=100_000, file_bytes=3_000)
        files.append({f.rpartition("/")[2]: open(f, "rb").read() for f in glob.glob(f"{scratch}{run}/*.warc.gz")})
        assert found(read_archives(spark, scratch + run, payloads=False)) == expected(rows)
    assert files[0] == files[1] and len(files[0]) > 8
    names = sorted(files[0])
    keys = [int(line[10:]) for n in names for line in gzip.decompress(files[0][n]).split(b"\r\n") if line.startswith(b"Page-Key: ")]
    assert keys == sorted(keys)


def test_empty_table(spark, scratch):
    assert write_archives(pages(spark, []), scratch + "/d", "page_id", "url", "html").count() == 0
    assert read_archives(spark, scratch + "/d").collect() == []
