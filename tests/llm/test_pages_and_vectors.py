"""Web pages and embeddings.  All addresses, pages and vectors are made up."""

import gzip
import hashlib
import uuid

import numpy as np

from pulsewatch.llm.neighbours import nearest
from pulsewatch.llm.urls import ALLOWED_URLS, BLOCKED_URLS, RULES, judge_urls, train
from pulsewatch.llm.warc import WarcDataSource, archive_pages


def test_rules_come_before_the_model(spark):
    urls = {
        "http://Example.COM/en/1?x": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.net/fr/#y": ("a.net", "/fr/", "net/fr/", "block"),
        "http://com": ("com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://best-casino.example.org/en/3": ("best-casino.example.org", "/en/3", None, "block"),
        "http://library.example.org/en/3": ("library.example.org", "/en/3", None, "allow"),
    }
    rows = spark.createDataFrame([(url,) for url in urls], "url string")
    got = judge_urls(rows, "url", RULES, train(ALLOWED_URLS, BLOCKED_URLS)).collect()
    assert {r["url"]: tuple(r)[1:] for r in got} == urls


def test_archives_read_back(spark, tmp_path):
    same = "<p>" + "x" * 2000
    rows = [(1, "http://a/\r\nb", same), (2, None, same), (3, "http://c", "small"), (4, "http://d", "small"), (5, "u", None), (None, "v", same)]
    archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w", f"{tmp_path}/r")
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    got = {r["record_id"]: r for r in spark.read.format("warc").load(f"{tmp_path}/w").collect()}
    assert len(got) == 6
    assert {k for k, r in got.items() if r["record_type"] == "revisit"} == {"<urn:page:1>", "<urn:page:>"}
    assert got["<urn:page:1>"]["refers_to"] == "<urn:page:2>" and got["<urn:page:1>"]["payload_length"] == len(same)
    for page_id, _, html in rows[1:5]:
        record = got[f"<urn:page:{page_id}>"]
        assert record["payload"] == (html or "").encode()
        assert record["payload_digest"] == "sha1:" + hashlib.sha1((html or "").encode()).hexdigest()
    # Packed archives, filtered by header.
    (tmp_path / "z").mkdir()
    for file in (tmp_path / "w").glob("*.warc"):
        (tmp_path / "z" / f"{uuid.uuid4().hex}.warc.gz").write_bytes(gzip.compress(file.read_bytes()))
    packed = spark.read.format("warc").option("payloads", "false").load(f"{tmp_path}/z").where("record_type = 'revisit'")
    assert packed.count() == 2 and packed.where("payload is not null").count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=1500)] + rng.normal(size=(1500, 16)) * 0.4
    vectors[7] = vectors[8]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] * 16), (2003, [float("nan")] * 16), (2004, [1.0]), (None, [1.0] * 16)]
    rows = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    got = nearest(rows, rows.where("vec_id % 50 = 0"), 10).toPandas()
    found = 0
    for query in range(0, 1500, 50):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        own = got[got.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], distance[own["vec_id"]])
        found += len(set(own["vec_id"]) & set(np.argsort(distance)[:10].tolist()))
    assert found >= 0.9 * 300
    assert nearest(rows.limit(0), rows.limit(0), 10).count() == 0
