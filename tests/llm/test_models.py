"""Token counts, languages, URLs and weak-label quality on small made-up rows."""
import os
import random
import re

import numpy as np
import pytest

from crease.llm import language_id, quality_classifier, url_filter

DOCS = "doc_id long, text string, score string"


def sentence(rng, syllables):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(30))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"xa": ["ba", "do", "ri", "te"], "xb": ["bo", "da", "re", "ti"], "xc": ["éa", "ñu", "ri", "te"]}
    rows = [(i, sentence(rng, kinds[lang]), lang) for i, lang in enumerate(rng.choices(list(kinds), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 400"))
    found = language_id.identify(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_are_learned_from_whole_texts(spark):
    """The languages differ only after a long common beginning."""
    rng = random.Random(2)
    kinds = {"xa": ["ba", "do"], "xb": ["ri", "te"]}
    begin = sentence(rng, ["mu", "lo"]) * 40
    rows = [(i, begin + " ".join(sentence(rng, kinds[lang]) for _ in range(20)), lang)
            for i, lang in enumerate(rng.choices(list(kinds), k=120))]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    ends = spark.createDataFrame([(i, sentence(rng, kinds[lang]), lang) for i, lang in enumerate(["xa", "xb"] * 20)],
                                 "doc_id long, text string, lang string")
    assert all(r.lang_pred == r.lang for r in language_id.identify(ends, model).collect())


def test_languages_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 !? ½", "x"), (4, "é", None), (5, "ab " * 500_000, "x"), (None, "ab", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    trained = language_id.train([language_id.example(text) for text in (b"ab ab", b"cd cd")] * 10, ["xa", "xb"] * 10)
    found = language_id.identify(docs, trained).collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, True, False, False, False]
    assert found[4].lang_pred == "xa"
    nothing = language_id.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def plain_verdict(url):
    """Host, path and deciding rule, written out by hand."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match(r"[^/?#]*", rest)[0])
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    fits = [rule for rule in url_filter.RULES
            if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0]))
            and path.startswith(rule[rule.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/1?x=/de/", "https://net/", "http://a.net", "http://xnet/", "x", "", None,
            "http://b.example.com/de/x#/en/", "http://example.com/DE/", "ftp://c.org/fr/?", "http://É.org/fr/y",
            "http://a.b/c://d.net/", "http://example.net/en", "http://a.net?q=1", "http://n.net/" + "x" * 20_000]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, host string")
    found = url_filter.judge(rows, None).collect()
    assert [(r.host, r.path, r.rule) for r in found] == [plain_verdict(u) for u in [*urls, urls[0]]]
    assert all(r.verdict == url_filter.RULES.get(r.rule, "allow") for r in found)


def test_url_trees_on_held_out_urls(spark):
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcdefghijk") for _ in range(n))
    def url(bad):
        return f"http://{word(4)}-{word(5)}-{word(4)}.com/{rng.randrange(10**9)}?a=1&b=2" if bad else f"http://{word(9)}.com/{word(6)}"
    rows = [(i, url(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "page_id long, url string, blocked int")
    model = url_filter.fit(table.where("page_id < 600"), trees=3)
    found = url_filter.judge(table.where("page_id >= 600"), model, rules={"zz/": "block"}).collect()
    assert np.mean([(r.verdict == "block") == bool(r.blocked) for r in found]) > 0.97
    assert url_filter.fit(table.where("blocked = 0")) is None


def test_expectation_maximisation_finds_who_is_right():
    rng = np.random.default_rng(3)
    bad = rng.random(20_000) < 0.3
    votes = np.stack([np.where(rng.random(len(bad)) < right, bad, ~bad).astype(int) for right in (0.95, 0.9, 0.6, 0.55)], 1)
    patterns, index, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior = quality_classifier.estimate(patterns, counts, belief=0.0)[index.ravel()]
    majority = votes.sum(1) >= 2
    assert ((posterior > 0.5) == bad).mean() > max(0.93, (majority == bad).mean())


def test_weak_labels_train_a_scorer(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))

    def text(bad):  # bad texts shout, use signs, or mostly both
        signs, shouts = (rng.choice([(1, 1), (1, 1), (1, 1), (1, 0), (0, 1)])) if bad else (0, 0)
        return " ".join((word().upper() if shouts else word()) + "#%" * signs for _ in range(80))

    rows = [(i, text(i % 5 == 0), "x") for i in range(500)] + [(900, None, None), (901, "", "x"), (902, "ab " * 300_000, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = quality_classifier.classify(docs, quality_classifier.fit(docs.where("doc_id < 300"), labels)).collect()
    assert np.mean([r.kept == (r.doc_id % 5 != 0) for r in found if 300 <= r.doc_id < 500]) > 0.97
    assert [r.kept for r in found if r.doc_id in (900, 901)] == [False, False]
    empty = quality_classifier.fit(docs.limit(0), labels)
    assert quality_classifier.classify(docs.limit(0), empty).count() == 0


def test_scorer_learns_from_the_end_of_long_texts(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(20_000)]

    def text(bad):  # all begin with 24,500 clean bytes; bad ones then shout and use signs
        rest = rng.choices(words, k=3500)
        return " ".join(rng.choices(words, k=3500) + ([word.upper() + "#%" for word in rest] if bad else rest))

    rows = [(i, text(i % 5 == 0), "x") for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = quality_classifier.classify(docs, quality_classifier.fit(docs.where("doc_id < 120"), labels)).collect()
    assert np.mean([r.kept == (r.doc_id % 5 != 0) for r in found if r.doc_id >= 120]) > 0.97
