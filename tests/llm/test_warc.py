"""Archives: round trips, and what is left of damaged files."""

import gzip
import hashlib
import os

import pytest

from hourtally.llm.warc import page_records, read_archives, write_archives

LONG = "<p>é日" * 60
PAGES = [(5, "http://a.example/x y\r\nz", LONG), (3, None, LONG), (9, "http://b.example/é", LONG), (4, "u", "short"), (6, "u", "short"),
         (7, "u", None), (8, "u", ""), (10, "u", "WARC/1.1\r\n\r\n" * 20), (11, "u", "x" * 3_000_000), (12, "u", "a" * 99), (13, "u", "a" * 99),
         (14, "u", "b" * 100), (15, "u", "b" * 100), (None, "u", "b" * 100), (14, "u", "b" * 100)]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(*p, 1, "x") for p in PAGES], "page_id long, url string, html string, size int, digest string").repartition(3)


def test_round_trip(spark, pages, workdir):
    root = os.path.join(workdir, "archives")
    assert write_archives(pages, root) == len(PAGES)
    first = {LONG: 3, "b" * 100: 14}
    want = []
    for page, _, html in PAGES:
        data, of = (html or "").encode(), first.get(html)
        again = page is not None and of is not None and of != page
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", of if again else None))
    records = read_archives(spark, root)
    key = lambda r: tuple(str(v) for v in r)
    assert sorted((tuple(r) for r in page_records(records).collect()), key=key) == sorted(want, key=key)
    assert {r.record_id: r.payload.decode() for r in records.where("record_type = 'response'").collect()}["urn:page:3"] == LONG
    assert not any(name.startswith("_") for name in os.listdir(root))
    with pytest.raises(FileExistsError):
        write_archives(pages, root)


def test_no_pages(spark, pages, workdir):
    root = os.path.join(workdir, "archives")
    assert write_archives(pages.where("false"), root) == 0
    assert read_archives(spark, root).count() == 0 and read_archives(spark, f"{root}/none").count() == 0


def plain_record(n, payload):
    digest = hashlib.sha256(payload).hexdigest()
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:n:{n}>\r\nWARC-Payload-Digest: sha256:{digest}\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("zipped", [True, False])
def test_damage_costs_only_the_records_it_hits(spark, workdir, zipped):
    # Made-up archives with deliberate damage.
    own = [plain_record(n, os.urandom(1000).hex().encode()) for n in range(30)]
    parts = [gzip.compress(r) for r in own] if zipped else own
    starts = [sum(map(len, parts[:n])) for n in range(31)]
    data = bytearray(b"".join(parts))
    data[starts[4] + 900] ^= 255  # a flipped byte
    data[starts[9] : starts[10]] = os.urandom(len(parts[9]))  # a record overwritten
    data[starts[10]] ^= 255  # the next one's first byte
    del data[-700:]  # a cut at the end
    with open(os.path.join(workdir, "x.warc"), "wb") as out:
        out.write(data)
    rows = read_archives(spark, workdir).collect()
    assert [r.record_id for r in rows if not r.problem] == [f"urn:n:{n}" for n in range(29) if n not in (4, 9, 10)]
    assert [(r.start, r.end) for r in rows if r.problem] == [(starts[4], starts[5]), (starts[9], starts[11]), (starts[29], len(data))]
    assert sorted(r.start for r in rows)[1:] + [len(data)] == sorted(r.end for r in rows)


def test_junk_around_and_other_digests(spark, workdir):
    # Made-up junk: no record, only signs of one.
    junk = b"WARC/1.0\r\n" * 3 + b"\x1f\x8b\x08" * 5 + gzip.compress(b"no record")
    other = plain_record(1, b"abc").replace(b"sha256:" + hashlib.sha256(b"abc").hexdigest().encode(), b"sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5")
    with open(os.path.join(workdir, "x.warc"), "wb") as out:
        out.write(junk + other + junk)
    open(os.path.join(workdir, "empty.warc"), "w").close()
    rows = read_archives(spark, workdir, payloads=False).collect()
    assert [(r.start, r.end, r.record_id, r.payload) for r in rows] == [
        (0, len(junk), None, None), (len(junk), len(junk + other), "urn:n:1", None), (len(junk + other), len(2 * junk + other), None, None)]
