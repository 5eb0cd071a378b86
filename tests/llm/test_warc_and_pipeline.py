"""Web archives by exact round trips, and the corpus pipeline over the stored tables."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from prose import sentence

from tallyspark.llm import warc
from tallyspark.session import scratch_path

PAGES = "page_id bigint, url string, html string, digest string"


def test_pages_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 4)
    shared, own = "é" * 600, sentence(1, 400)
    rows = [(k, f"http://site{k % 7}.example/a?{k}", shared) for k in range(30)]
    rows += [(50, "http://b.example/\r\n x", own), (51, None, own), (52, "http://c.example", None), (53, "", ""), (54, "x", "short"), (55, "y", "short")]
    rows += [(60, "http://d.example", own), (60, "http://d.example", own), (None, "http://e.example", own)]
    pages = spark.createDataFrame([(*r, "other") for r in rows], PAGES)
    archive = warc.write_archive(pages, scratch_path(spark, "archive"))
    got = warc.read_captures(pages, archive).collect()
    assert len(got) == len(rows)
    html = {(i, (u or "").replace("\r", " ").replace("\n", " ")): h or "" for i, u, h in rows}
    for r in got:
        text = html[r["page_id"], r["url"]]
        assert r["html"] == text and r["payload_bytes"] == len(text.encode())
        assert r["payload_digest"] == hashlib.sha1(text.encode()).hexdigest()
        keeper = {shared: 29, own: 60}.get(text, r["page_id"])
        assert (r["record_type"], r["refers_to"]) == (("response", None) if keeper == r["page_id"] else ("revisit", keeper))


def test_any_url_can_be_archived(spark):
    urls = ["http://a]b.example/", "http://a\u2100b.example/", "http://[1", "http://[::1]/x", "//", "http://k.ex\r\nample/\n keeper"]
    html = sentence(2, 400)
    pages = spark.createDataFrame([(k, u, html, "") for k, u in enumerate(urls)], PAGES)
    archive = warc.write_archive(pages, scratch_path(spark, "archive"))
    got = {r["page_id"]: (r["html"], r["refers_to"]) for r in warc.read_captures(pages, archive).collect()}
    assert got == {k: (html, None if k == 5 else 5) for k in range(6)}


def test_lookups_of_pages_that_were_never_archived(spark):
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", "text", "") for k in range(20)], PAGES)
    archive = warc.write_archive(pages, scratch_path(spark, "archive"))
    wanted = spark.createDataFrame([(1, "http://a.example/1"), (1, "http://a.example/2"), (99, "http://zz.example/"), (0, "http://0.example/")], "page_id bigint, url string")
    assert [r["page_id"] for r in warc.read_captures(wanted, archive).collect()] == [1]
    index = warc.CaptureIndex(archive)
    assert len(list(index.find("example,a)/1"))) == 11


def test_empty_archive(spark):
    pages = spark.createDataFrame([], PAGES)
    archive = warc.write_archive(pages, scratch_path(spark, "archive"))
    assert warc.read_captures(pages, archive).count() == 0


def test_url_keys_sort_by_host_from_its_end():
    assert warc.url_key("https://User@Blog.Site.example:8080/A b?q=1#top") == "example,site,blog:8080)/A%20b?q=1"
    assert warc.url_key("http://site.example") == "example,site)/"
    assert warc.url_key(None) == "" and warc.url_key("no host") == "no%20host"


def test_pipeline_keeps_clean_documents_and_columns(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, tiny_dir)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= before.count()
    mixed = corpus_pipeline.run(spark, tiny_dir)
    assert mixed.columns[: len(docs.columns)] == docs.columns
    assert {r["doc_id"] for r in mixed.collect()} == {r["doc_id"] for r in kept.collect()}
