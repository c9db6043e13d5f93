"""Jobs that return digests of the texts they leave, against plain versions on a small made-up folder."""

import tempfile
from collections import Counter
from hashlib import sha256

import pytest

from quorum.llm import jobs


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up texts: a line in eleven documents, a passage in two, made-up credentials, NULL and empty texts."""
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = words("shared", 60)
    texts = {i: f"own line {i}\n \tShared LINE\r\nlast {i}" for i in range(11)}
    texts |= {20: f"before {shared} after", 21: f"{shared} é日本", 22: None, 23: "", 24: "password=abcdef12 AKIA" + "Q7" * 8 + " " + "0af3" * 6}
    path = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path, texts


def digest(text):
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def found(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_lines(spark, folder):
    path, texts = folder
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    lines = {i: (text or "").split("\n") for i, text in texts.items()}
    common = {k for k, n in Counter(k for own in lines.values() for k in set(map(key, own))).items() if k and n >= 10}
    kept = {i: [line for line in own if key(line) not in common] for i, own in lines.items()}
    assert found(jobs.shared_line_removal(spark, path), "n_lines", "n_dropped", "kept_sha256") == {
        i: (len(own), len(own) - len(kept[i]), digest("\n".join(kept[i]))) for i, own in lines.items()}


def test_passages(spark, folder):
    path, texts = folder
    kept = {i: (text or "").split() for i, text in texts.items()} | {21: ["é日本"]}
    assert found(jobs.repeated_passage_removal(spark, path), "n_words", "n_removed", "kept_sha256") == {
        i: (len((text or "").split()), 60 if i == 21 else 0, digest(" ".join(kept[i]))) for i, text in texts.items()}


def test_bytes(spark, folder):
    path, texts = folder
    data = {i: (text or "").encode() for i, text in texts.items()}
    seen, expected = set(), {}
    for i, own in sorted(data.items()):
        removed = bytearray(len(own))
        for start in range(len(own) - 99):
            string = own[start : start + 100]
            if string in seen:
                removed[start : start + 100] = b"\1" * 100
            seen.add(string)
        runs = len([part for part in bytes(removed).split(b"\0") if part])
        expected[i] = len(own), sum(removed), runs, digest(bytes(b for b, gone in zip(own, removed) if not gone))
    assert expected[21][1] > 300
    assert found(jobs.repeated_byte_removal(spark, path), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_tokens(spark, folder):
    tokenizers = pytest.importorskip("tokenizers")
    path, texts = folder
    tokenizer = tokenizers.Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in texts.items()}
    assert found(jobs.token_digests(spark, path), "n_tokens", "ids_sha256", "decoded_sha256") == {
        i: (len(own), digest(" ".join(map(str, own))), digest(tokenizer.decode(own, skip_special_tokens=False))) for i, own in ids.items()}


def test_credentials(spark, folder):
    path, texts = folder
    spans = "assign:0:17,access:18:38,hex:39:63"
    row = found(jobs.secret_spans(spark, path), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert row[24][:4] == (1, 1, 1, digest(spans)) and set(spans.split(",")) <= set(row[24][4].split(","))
    assert row[22] == row[23] == (0, 0, 0, digest(""), "")
