import random

from crease.llm import repeats


def plain_removed(rows, window):
    """Per row the removed byte positions, by comparing every window with all smaller documents."""
    first = {}
    for doc, text in rows:
        if doc is not None:
            for i in range(len(text) - window + 1):
                first[text[i:i + window]] = min(doc, first.get(text[i:i + window], doc))
    return [{i + k for i in range(len(text) - window + 1) if doc is not None and first[text[i:i + window]] < doc
             for k in range(window)} for doc, text in rows]


def test_maximal_repeats_match_their_definition():
    rng = random.Random(0)
    for _ in range(200):
        texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(3, 12))).encode() for _ in range(rng.randrange(1, 4))]
        found = {(texts[m[0][0]][m[0][1]:m[0][1] + n], frozenset(m)) for n, m in repeats.maximal_repeats(texts, 2)}
        expected = set()
        for piece in {t[a:b] for t in texts for a in range(len(t)) for b in range(a + 2, len(t) + 1)}:
            at = [(n, i) for n, t in enumerate(texts) for i in range(len(t)) if t.startswith(piece, i)]
            before = {texts[n][i - 1] if i else -1 - n for n, i in at}
            after = {texts[n][i + len(piece)] if i + len(piece) < len(texts[n]) else -1 - n for n, i in at}
            if len(at) > 1 and len(before) > 1 and len(after) > 1:
                expected.add((piece, frozenset(at)))
        assert found == expected


def test_removal_matches_a_plain_version(spark):
    """Made-up texts: shared passages with different surroundings, copies, periodic text and odd rows."""
    rng = random.Random(1)
    say = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [say(n) for n in (30, 49, 50, 51, 80, 200)]
    rows = [(i, say(rng.randrange(60)) + rng.choice(passages) + say(rng.randrange(60)) + rng.choice(passages)[7:])
            for i in rng.sample(range(500), 120)]
    rows += [(600, rows[3][1]), (601, rows[3][1]), (602, "Der " * 200), (603, "x" + "Der " * 90 + "y"), (604, None), (605, ""),
             (606, rows[5][1]), (606, rows[5][1]), (606, rows[6][1] + "z"), (None, rows[7][1]), (607, say(30_000) + passages[5])]
    raw = [(doc, (text or "").encode()) for doc, text in rows]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, spans string")
    expected = sorted((str(doc), len(text), bytes(c for i, c in enumerate(text) if i not in gone))
                      for (doc, text), gone in zip(raw, plain_removed(raw, 50)))
    found = repeats.remove_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.remaining)) for r in found) == expected
    assert all(sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.remaining) for r in found)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
