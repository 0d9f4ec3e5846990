"""Archives give back every page, and each record can be inflated alone."""

import base64
import gzip
import hashlib
import json
import os

from pricelens.llm import warc

PAGES = [(1, "http://a/", "<p>one</p>"), (2, "http://b/\r\nX: y", "<p>one</p>"), (3, None, None), (4, "http://d/", ""),
         (5, "http://e/", "é\r\n\r\nWARC/1.1\r\n" * 1000), (None, None, "<p>one</p>"), (6, "u", "x"), (6, "u", "x")]


def expected(least):
    rows = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        same = [p for p, _, h in PAGES if p and (h or "") == (html or "")]
        again = page_id is not None and page_id < max(same) and len(data) >= least
        rows.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if again else "response", max(same) if again else None))
    return sorted(rows, key=str)


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    for least in (0, 5):
        rows = warc.archive_pages(pages, least).drop("url", "archive", "offset").collect()
        assert sorted(map(tuple, rows), key=str) == expected(least)


def test_records_are_members_of_their_own(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    source, target = str(tmp_path / "streams"), str(tmp_path / "warc")
    warc.write_archives(pages, source)
    archives = warc.normalise_archives(spark, source, target).collect()
    assert sum(a["records"] for a in archives) == len(PAGES)
    for a in archives:
        with open(os.path.join(target, a["archive"]), "rb") as file:
            data = file.read()
        with open(os.path.join(target, a["index"]), encoding="utf-8") as file:
            entries = [json.loads(line) for line in file]
        members = [gzip.decompress(data[e["offset"]:e["offset"] + e["length"]]) for e in entries]
        assert all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)
        assert b"".join(members) == gzip.decompress(data)
