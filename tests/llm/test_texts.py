"""Quality figures, credentials and tokens of single texts."""

import math
import os
import random
import re
import time
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quorum.llm import bpe, quality, secrets, wordpiece


def test_quality_figures(documents, rows, sorted_rows):
    expected = []
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        own = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(own) - len(set(own)), len(repeated),
                         len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    found = quality.judge_quality(documents).drop("kept", "failure_rate").collect()
    assert sorted_rows(found) == sorted_rows(expected)


def test_a_failing_host_takes_its_good_documents_along(spark):
    good, poor = " ".join(f"word{i}" for i in range(60)), "too short"
    rows = [(100 * host + i, good, f"host{host}") for host in range(5) for i in range(10)]
    rows += [(1000 + i, poor if i else good, "bad") for i in range(20)]
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {i for i, _, host in rows if host != "bad"}


# made-up credentials: none of them opens anything
SECRETS = ["é password = 'hunter22' and Token:abc", "api_key: \"q8Zr71LmXw0PcVb5NtYk\" key", "AKIA" + "Q7" * 10, "AKIA77", "0123456789abcdef01234567 deadbeef",
           "日本 secret=" + "a" * 30, "see https://example.org/some/long/path/to/a/page", "Xq7Rt2Vb9Lm4Kp8Zs1Wd6Hc3Nf5", "the-quick-brown-fox-jumps-over-it", None, "", "passwd=\n=x"]


def highest_entropy(value):
    windows = [Counter(value[i : i + secrets.WINDOW]).values() for i in range(len(value) - secrets.WINDOW + 1)]
    return max(-sum(n / secrets.WINDOW * math.log2(n / secrets.WINDOW) for n in w) for w in windows)


def test_credentials(spark):
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")).collect()}
    for i, text in enumerate(SECRETS):
        forms = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, group, least)) in enumerate(secrets.FORMS.items())
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        assert [(s.start, s.kind, s.end) for s in found[i].forms] == [(a, k, b) for a, _, k, b in sorted(forms)]
        strings = [(m.start(), m.end()) for m in re.finditer(secrets.CANDIDATE, text or "") if not re.search("|".join(f"(?:{p})" for p in secrets.ALLOWED[:3]), m[0])
                   and highest_entropy(m[0]) >= (3.0 if re.fullmatch("[0-9a-fA-F]+", m[0]) else 3.9)]
        assert [(s.start, s.end) for s in found[i].found if s.kind == "entropy"] == strings
    assert [s.kind for s in found[7].found] == ["entropy"] and not found[6].found and not found[8].found


def test_time_for_credentials_grows_with_the_text(spark):
    # made-up credentials, repeated to a text of a quarter and half of a megabyte
    line = "token = 'abc123def' AKIA" + "Q7" * 10 + " " + "0123456789abcdef" * 2 + " Xq7Rt2Vb9Lm4Kp8Zs1Wd6Hc3Nf5 words in between, and so on.\n"

    def seconds(size):
        text = line * (size // len(line))
        began = time.monotonic()
        found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string").repartition(1)).first().found
        assert [(s.start, s.end) for s in found if s.kind == "hex"] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]
        assert len(found) >= 4 * (size // len(line))
        return time.monotonic() - began

    seconds(1 << 14)
    assert seconds(1 << 19) < 3 * seconds(1 << 18) + 1


def test_encoding_equals_the_tokenizers_library(spark, documents, rows, sorted_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    odd = ["'s don't I'LL", "é́ \x1c a\x1db", "<|endoftext|>x <|startoftext|>", "!!! ...", "𝒳 ß ſ K", "aaaaaaaaaaa"]
    texts = [*rows, *((100 + i, t) for i, t in enumerate(odd))]
    expected = []
    for doc_id, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted_rows(bpe.encode_texts(spark.createDataFrame(texts, "doc_id long, text string"), path).collect()) == sorted_rows(expected)


def greedy_pieces(word, initial, inner):
    at = total = 0
    while at < len(word):
        sizes = [n for n in range(1, len(word) - at + 1) if word[at : at + n] in (inner if at else initial)]
        if not sizes:
            return 1
        at, total = at + max(sizes), total + 1
    return total


@pytest.mark.parametrize("seed", range(5))
def test_piece_counts_equal_greedy_matching(seed):
    deal = random.Random(seed)
    text = lambda n: "".join(deal.choice("abc") for _ in range(n))
    initial, inner = ({text(deal.randint(1, 5)) for _ in range(12)} for _ in range(2))
    counter = wordpiece.PieceCounter(initial, inner)
    for word in ["", *(text(deal.randint(1, 14)) for _ in range(400))]:
        assert counter.count(word) == greedy_pieces(word, initial, inner), word


def greedy_tokens(word, pieces):
    """Greedy matching over a whole vocabulary; what no piece fits is spelled in bytes."""
    word, at, total = "▁" + word, 0, 0
    while at < len(word):
        size = next((n for n in range(min(48, len(word) - at), 0, -1) if word[at : at + n] in pieces), 0)
        at, total = at + max(size, 1), total + (1 if size else len(word[at].encode()))
    return total


def test_counts_of_whole_texts(spark, rows, sorted_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    pieces = {library.id_to_piece(i) for i in range(library.get_piece_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
    assert max(map(len, pieces)) <= 48 and greedy_tokens("4785380592391139$$$", pieces) == 19
    # made-up words: numbers, characters outside the vocabulary, the word mark itself
    odd = ["4785380592391139$$$ 2024-05-17 12a", "long𓀀text𓀁𓀁s 𓀀", "▁ a▁the▁▁▁b ▁▁x", "<0x41> <s> ~~~ \u0378"]
    texts = [*rows, *((100 + i, t) for i, t in enumerate(odd))]
    expected = [(i, len((t or "").split()), sum(greedy_tokens(w, pieces) for w in (t or "").split())) for i, t in texts]
    assert sorted_rows(wordpiece.count_tokens(spark.createDataFrame(texts, "doc_id long, text string"), path).collect()) == sorted_rows(expected)


@pytest.mark.parametrize("seed", range(5))
def test_words_are_spelled_in_bytes_where_no_piece_fits(seed):
    deal = random.Random(seed)
    text = lambda n, letters: "".join(deal.choice(letters) for _ in range(n))
    pieces = {"▁", *(text(deal.randint(1, 5), "▁aéb") for _ in range(15))}
    counter = wordpiece.PieceCounter([p[1:] for p in pieces if p[0] == "▁"], pieces, spell_bytes=True)
    for word in (text(deal.randint(1, 14), "▁aéb日") for _ in range(400)):
        assert counter.count(word) == greedy_tokens(word, pieces), word
