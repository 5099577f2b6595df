import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from crease.llm import token_alignment

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def plain(texts, folder):
    """The same figures from whole texts, with offsets instead of chunks and sets instead of stretches."""
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    pair = token_alignment.TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    documents = []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        ends = [[], []]
        for side, (ids, table) in enumerate([(a, pair.a_bytes), (b, pair.b_bytes)]):
            joined = b""
            for i in ids:
                joined += table[i]
                ends[side].append(len(joined))
            if text and joined != (" " + text).encode():
                a, b = [], []
        if not a or not b:
            documents.append([])
            continue
        found, low = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            found.append(([i for i, e in zip(a, ends[0]) if low < e <= cut], [i for i, e in zip(b, ends[1]) if low < e <= cut]))
            low = cut
        documents.append(found)
    links = [[(x, y) for left, right in d for x in left for y in right] for d in documents]
    counts = Counter(pair for d in links for pair in set(d))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(most.get(x, 0), n)
    return [(sum(len(g[0]) for g in d), sum(len(g[1]) for g in d), len(d), len(found),
             sum(counts[p] == most[p[0]] for p in found), sum(counts[p] for p in found),
             sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in d).encode()).hexdigest() if d else "")
            for d, found in zip(documents, links)]


@pytest.mark.parametrize("table_size", [0, 20, 200_000])
def test_alignment_matches_whole_texts(spark, folder, table_size):
    """Made-up texts, with special tokens written out, odd blanks, several scripts and a character the pieces rewrite."""
    rng = random.Random(3)
    words = ["the", "unbelievable", "Straße", "naïve", "<|endoftext|>", "</s>", "x=1;", "日本語テキスト", "🙂", "don't", "\n", "\t", "",
             "  ", "123456", "ornd", "\r\n", "é", "\x1f", " ", "\u0085", "<0x41>"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    texts += [None, "", " ", "a ", " a", "a▁b", "word " * 500, "x" * 3000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    found = token_alignment.align_documents(docs, folder, table_size=table_size)
    assert found.columns == ["doc_id", "text", *COLUMNS]
    assert [tuple(r[c] for c in COLUMNS) for r in found.orderBy("doc_id").collect()] == plain(texts, folder)


def test_empty_table(spark, folder):
    assert token_alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), folder).collect() == []


def test_groups_end_at_common_ends():
    rng = random.Random(8)
    for _ in range(300):
        size = rng.randrange(1, 60)
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randrange(1, size + 1)), size}) for _ in range(2))
        ends = []
        for i, i2, j, j2, single in token_alignment.groups(a, b):
            assert not single or a[i:i2] == b[j:j2]
            ends += a[i:i2] if single else a[i2 - 1:i2]
        assert ends == sorted(set(a) & set(b))
