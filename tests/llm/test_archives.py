"""Archives, the pipeline, and all operators on empty tables."""

import base64
import hashlib
import os
import re
import tempfile

import pytest

from quorum.llm import bpe, decontaminate, jobs, lines, passages, quality, secrets, simhash, suffixes, warc, wordpiece

FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def test_archive_round_trip_with_records_inside_payloads(spark, sorted_rows):
    pages = [(i, "u", f"x{i} é" * (i % 9)) for i in range(40)]
    pages += [(100, None, None), (101, "a\r\nb", FAKE + "tail"), (102, "u", FAKE + FAKE + "z" * 5000 + FAKE), (103, "u", FAKE + "tail"), (104, "u", "WARC/1.0\r\n"), (None, "n", "no id")]
    path = tempfile.mkdtemp(prefix="run-") + "/archive"
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # so that files are read in many pieces
    try:
        warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
        found = warc.read_archive(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = []
    for page_id, _, html in pages:
        data, latest = (html or "").encode(), max((i for i, _, h in pages if i is not None and (h or "") == (html or "")), default=None)
        again = latest not in (None, page_id)
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", latest if again else None, True))
    assert sorted_rows(found) == sorted_rows(expected)


def test_archive_keeps_every_payload_of_missing_and_repeated_ids(spark):
    pages = [(5, "X"), (5, "Y"), (9, "X"), (10, "Y"), (7, "V"), (7, "W"), (8, "V"), (None, "X"), (None, "Y"), (None, "Z"), (None, "Z"), (None, "only")]
    path = tempfile.mkdtemp(prefix="run-") + "/archive"
    warc.write_archive(spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string"), path)
    found = [(r.page_id, r.payload_digest, r.refers_to) for r in warc.read_archive(spark, path).collect()]
    latest = {"X": 9, "Y": 10, "V": 8}
    digest = lambda html: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    expected = [(i, digest(html), latest[html] if html in latest and latest[html] != i else None) for i, html in pages]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    records = spark.read.text(path, wholetext=True).collect()
    names = lambda kind: {tuple(line.split(":")[0] for line in head.split("\r\n")[1:]) for file in records for head in re.findall(rf"WARC/1.0\r\nWARC-Type: {kind}.*?\r\n\r\n", file.value, re.S)}
    required = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"}
    assert all(required <= set(found) for found in names("response"))
    assert all(required | {"WARC-Profile", "WARC-Refers-To"} <= set(found) for found in names("revisit")) and names("revisit")


@pytest.fixture(scope="module")
def pipeline():
    return pytest.importorskip("corpus_pipeline")


def run_pipeline(spark, pipeline, rows, columns, item):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(rows, f"doc_id long, text string, source string, {columns}").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return pipeline.run(spark, folder).collect()


def test_pipeline_keeps_clean_documents(spark, pipeline):
    text = lambda name: " ".join(f"{name}{i}" for i in range(80))
    rows = [(i, text(f"clean{i}x"), "host") for i in range(12)]
    rows += [(20, "too short", "host"), (21, None, None), (22, text("clean3x"), "host"), (22, text("clean3x"), "host"),
             (23, text("before") + " " + text("item") + " " + text("after"), "host"), (None, text("nameless"), "host")]
    rows += [(100 + i, "junk" if i else text("alone"), "poor") for i in range(30)]
    # columns that have the names of the pipeline's own
    found = run_pipeline(spark, pipeline, [(*row, "k", 1, None, "r") for row in rows], "key string, keep int, listed_id string, row string", text("item"))
    assert sorted((r.doc_id for r in found), key=str) == sorted([*range(12), None], key=str)
    assert all(r.n_tokens == len(r.ids) > 80 for r in found)


def test_pipeline_drops_shared_lines_but_the_first(spark, pipeline):
    text = lambda name: " ".join(f"{name}{i}" for i in range(80))
    rows = [(i, f"{text(f'own{i}x')}\nAll rights reserved", "host", "en") for i in range(15)]
    found = {r.doc_id: r.decoded for r in run_pipeline(spark, pipeline, rows, "lang string", text("item"))}
    assert [i for i in range(15) if "reserved" in found[i]] == [0]
    assert run_pipeline(spark, pipeline, rows[:0], "lang string", text("item")) == []


def test_operators_on_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    path = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    results = [suffixes.remove_repeated_bytes(documents), passages.remove_repeated_passages(documents), lines.drop_shared_lines(documents, min_documents=2), simhash.near_duplicates(documents, words_in_shingle=4, distance=4),
               quality.judge_quality(documents), secrets.find_secrets(documents), bpe.encode_texts(documents, path("word_bpe_49k.json")), wordpiece.count_tokens(documents, path("piece_bpe_32k.model")),
               decontaminate.find_leaks(documents, spark.createDataFrame([], "item_id long, text string"))]
    assert [r.count() for r in results] == [0] * len(results)
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    assert jobs.page_archive(spark, folder).count() == 0
