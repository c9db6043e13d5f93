"""Removal of repeated byte strings, passages and lines, against plain versions over all rows."""

import pytest

from quorum.llm import lines, passages, repeats, suffixes

SPACES = " \t\n\v\f\r"
by_id = lambda row: (row[0] is not None, row[0] or 0, row[1] or "")


@pytest.fixture(params=[4 << 20, 3000], ids=["one block", "many blocks"])
def blocks(request, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", request.param)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 4 * request.param)


def test_repeated_bytes(documents, rows, sorted_rows, blocks):
    seen, expected = set(), []
    for doc_id, text in sorted(rows, key=by_id):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        n_spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        expected.append((doc_id, len(data), sum(gone), n_spans, bytes(b for b, g in zip(data, gone) if not g)))
    found = suffixes.remove_repeated_bytes(documents, length=100).collect()
    assert sorted_rows((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in found) == sorted_rows(expected)
    assert sum(e[2] for e in expected) > 5000


def test_repeated_passages(documents, rows, sorted_rows, blocks):
    first, expected = {}, []
    order = lambda i: -1 if i is None else i
    windows = lambda words: [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
    for doc_id, text in rows:
        for window in windows((text or "").encode().split()):
            first[window] = min(first.get(window, 1000), order(doc_id))
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = {j for i, w in enumerate(windows(words)) if first[w] < order(doc_id) for j in range(i, i + 50)}
        expected.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert sorted_rows(passages.remove_repeated_passages(documents, length=50).collect()) == sorted_rows(expected)
    assert sum(e[2] for e in expected) > 500


def test_neighbouring_texts_repeat_each_other(spark):
    equal, phrase = " ".join(f"word{i}" for i in range(50)), "ab " * 70
    texts = [equal, equal, "too short", equal, phrase, phrase]
    found = passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=50).collect()
    assert {r.doc_id: r.n_removed for r in found} == {0: 0, 1: 50, 2: 0, 3: 50, 4: 0, 5: 70}


def test_blocks_are_bounded_in_bytes(spark, sorted_rows, monkeypatch):
    text = lambda i, n: " ".join(f"word{i}x{j}" for j in range(n))
    rows = [(i, text(i, 3)) for i in range(200)] + [(i, text(i % 7, 150)) for i in range(200, 220)]
    rows += [(i, text(n % 9, 60 + n % 4)) for i in (None, 50, 230) for n in range(30)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    remove = lambda: [sorted_rows(f(documents).collect()) for f in (suffixes.remove_repeated_bytes, passages.remove_repeated_passages)]
    whole = remove()
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5000)
    sizes = repeats.in_blocks(documents)[0].selectExpr("block", "octet_length(text) AS size").groupBy("block").sum("size").collect()
    assert max(r[1] for r in sizes) <= 5000 + max(len(t) for _, t in rows)
    assert remove() == whole


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(documents, rows, sorted_rows, keep_first):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))
    holders, first, expected = {}, set(), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add((doc_id, text))
    shared = {k for k, who in holders.items() if k and len(who) >= 3}
    for doc_id, text in sorted(rows, key=by_id):
        own = (text or "").split("\n")
        left = []
        for line in own:
            if key(line) not in shared or keep_first and key(line) not in first:
                left.append(line)
            first.add(key(line))
        expected.append((doc_id, len(own), len(own) - len(left), "\n".join(left)))
    found = lines.drop_shared_lines(documents, min_documents=3, keep_first=keep_first)
    if keep_first:  # which of several rows with one id comes first is up to the row's hash
        once = [i for i, _ in rows if [j for j, _ in rows].count(i) == 1]
        found, expected = found.where(found.doc_id.isin([i for i in once if i is not None])), [e for e in expected if e[0] in once]
    assert sorted_rows(found.collect()) == sorted_rows(expected)
    assert shared


def test_shortened_rows_keep_their_columns(documents):
    found = lines.drop_shared_lines(documents, min_documents=3, whole_rows=True)
    assert found.columns == documents.columns and found.count() == documents.count()
    assert found.where("key = 'k' AND position = 1 AND keep = 2").count() == documents.count()
