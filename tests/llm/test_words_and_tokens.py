"""Word encoding, repetitive stretches and aligned tokens, against plain versions of their rules.

All texts are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from geotrail.llm import alignment, bpe, repetition
from geotrail.llm.tokens import TokenEncoder

# Extra columns have names that the operators use themselves.
DOCS = "doc_id bigint, text string, runs int, block string, ids string, copies int, n_a string"
ODD = [None, "", " ", "\n\t\n", "a", "a\x1cb \x1f", "É è  ΑΣ naïve’s\n", "😀😀 ½②", "<|endoftext|> it's<|startoftext|>", "x" * 30_000, "so " * 5000, "\x00 ▁ <0x41> </s>", "  two  spaces "]


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts):
    rows = [(i, t, 1, "b", "c", 2, "d") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]] if rows else [], DOCS)


def made_up(rng, n):
    return " ".join("".join(rng.choice(["ri", "ver", "Mill", "s", "'s", ",", "7", "é", "ing"]) for _ in range(rng.randrange(1, 5))) for _ in range(n))


def test_word_encoding_equals_the_tokenizer_both_ways(spark):
    plain = Tokenizer.from_file(folder("word_bpe_49k.json"))
    rng = random.Random(1)
    texts = [*ODD, *(made_up(rng, 200) for _ in range(20))]
    rows = bpe.decode(bpe.encode(frame(spark, texts), bpe.default_tokenizer()), bpe.default_tokenizer()).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(texts)), 0])
    for r in rows:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.text == plain.decode(ids, skip_special_tokens=False)


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((a, n, q) for (a, n), q in found.items())


def repetitive(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([0, 1, 6, 60, 300]))]
    for _ in range(rng.randrange(3)):
        if len(words) > 8:
            a, q = rng.randrange(len(words)), rng.randrange(1, len(words) // 3)
            for i in range(a + q, rng.randrange(a, len(words)) + 1):
                words[i] = words[i - q]
    return words


@pytest.mark.parametrize("step", [1, 7, 1000])
def test_runs_do_not_depend_on_how_words_are_appended(step):
    rng = random.Random(step)
    for _ in range(300):
        words, catchers = repetitive(rng), repetition.Catchers()
        for i in range(0, len(words), step):
            catchers.append(np.array(words[i : i + step]))
        assert sorted(catchers.runs()) == plain_runs(words)


def test_collapsed_texts_equal_plain_ones(spark):
    rng = random.Random(2)
    texts = [*ODD, *("  ".join(map(str, repetitive(rng))) for _ in range(100))]
    rows = repetition.collapse(frame(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = re.findall("[^\x20\x09-\x0d]+", texts[r.doc_id] or "")
        runs = plain_runs(words)
        dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert r.n_words == len(words) and sorted(map(tuple, r.runs)) == runs
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_strongest_run_comes_first_among_equals(spark):
    df = spark.createDataFrame([(1, "a a a a a a x b b b b b b x " + "c d " * 5), (2, "a b")], "doc_id int, text string")
    strong, none = sorted(repetition.digests(repetition.collapse(df)).collect())
    assert strong[1:6] == (3, 0, 6, 1, 6000) and none[1:6] == (0, None, None, None, None)


def plain_alignment(text, a, b, bytes_a, bytes_b):
    """Groups and linked pairs, byte by byte."""
    whole = (" " + (text or "")).encode()
    ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
    if not text or b"".join(bytes_a[i] for i in ids[0]) != whole or b"".join(bytes_b(i) for i in ids[1]) != whole:
        return "", []
    owner = [[k for k, i in enumerate(x) for _ in of(i)] for x, of in zip(ids, (bytes_a.__getitem__, bytes_b))]
    pairs = list(dict.fromkeys(zip(*owner)))
    groups, start = [], 0
    for p in range(1, len(whole) + 1):
        if p == len(whole) or (owner[0][p] != owner[0][p - 1] and owner[1][p] != owner[1][p - 1]):
            groups.append("|".join(",".join(str(x[k]) for k in dict.fromkeys(o[start:p])) for x, o in zip(ids, owner)))
            start = p
    return ";".join(groups), [(ids[0][i], ids[1][j]) for i, j in pairs]


def test_alignment_equals_a_plain_one(spark):
    a, b = Tokenizer.from_file(folder("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=folder("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    bytes_a = TokenEncoder(folder("byte_bpe_50k.tiktoken")).strings()
    rng = random.Random(3)
    texts = [*(t and t[:2000] for t in ODD), *(made_up(rng, 40) for _ in range(20))]
    texts += texts[-5:] * 3
    plain = [plain_alignment(t, a, b, bytes_a, bytes_b) for t in texts]
    documents = Counter(p for i in [*range(len(texts)), 0] for p in set(plain[i][1]))
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    rows = alignment.align_documents(frame(spark, texts).repartition(4), *alignment.default_tokenizers()).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        groups, links = plain[r.doc_id]
        assert (r.groups, r.n_links) == (groups, len(links))
        assert r.count_sum == sum(documents[p] for p in links)
        assert r.n_best == sum(documents[p] == highest[p[0]] for p in links)


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, [])
    assert bpe.encode(docs, bpe.default_tokenizer()).isEmpty()
    assert repetition.collapse(docs).isEmpty()
    assert alignment.align_documents(docs, *alignment.default_tokenizers()).isEmpty()


def test_very_long_white_space_is_encoded():
    plain, own = Tokenizer.from_file(folder("byte_bpe_50k.json")), TokenEncoder(folder("byte_bpe_50k.tiktoken"))
    for text in ("a" + " " * 1_200_000 + "b \n c", "\n" * 1_200_000 + "<|endoftext|>" + " " * 1_200_000):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
