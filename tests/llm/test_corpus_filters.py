"""Quality rules, line dedup, decontamination and packing on small made-up rows."""
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from crease.llm import decontaminate, line_dedup, packing, quality_rules

DOCS = "doc_id long, text string, source string, kept string"
LONG = " ".join(f"w{i}" for i in range(40_000))
ODD = [(1, None, "a", "x"), (2, "", None, None), (3, LONG, "a", "x"), (3, LONG, "a", "x"), (None, "a b c\nd", "b", "x")]


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside))


def test_counts_match_a_plain_version():
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice(["ab", "é", "b#", " ", "\n", "\t", "\x0b", "\xa0", "|", "c c c "]) for _ in range(60))
        assert quality_rules.count_text(text.encode())[:5] == brute_counts(text)


def test_rules_separate_held_out_rows():
    rng = np.random.default_rng(0)
    noise, share = rng.random(3000), rng.random(3000)
    bad = (share > 0.8) | (noise < 0.1)
    seen = np.arange(3000) < 2000
    rules = quality_rules.learn_rules({"noise": noise[seen], "share": share[seen]}, bad[seen], np.arange(2000) % 3 == 2)
    held = {"noise": noise[~seen], "share": share[~seen]}
    flagged = np.zeros(1000, bool)
    for rule in rules:
        flagged |= np.logical_and.reduce([condition.holds(held) for condition in rule])
    assert (flagged == bad[~seen]).mean() > 0.97


def test_judging_odd_rows(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    decisions = quality_rules.fit_rules(docs, labels)
    assert decisions.rules == ()
    rows = quality_rules.judge(docs, decisions).collect()
    assert [(r.doc_id, r.n_words, r.base_failed, r.kept) for r in rows] == [
        (1, 0, True, False), (2, 0, True, False), (3, 40_000, False, True), (3, 40_000, False, True),
        (None, 4, True, False)]
    assert quality_rules.judge(docs.limit(0), decisions).count() == 0


def test_learned_rule_rejects_what_labels_call_bad(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, " ".join(word() + "#" * (i % 4 == 0) for _ in range(60)), "a", None) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    judged = quality_rules.judge(docs, quality_rules.fit_rules(docs, labels)).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in judged)


def test_line_dedup_matches_a_plain_version(spark):
    rng = random.Random(2)
    pool = [f"shared line number {i}" for i in range(40)]
    rows = []
    for i in range(600):
        site = f"s{rng.randrange(25)}"
        picked = [line for n, line in enumerate(pool) if rng.random() < n / 600]
        rows.append((i, "\n".join([*picked, f"own line of document {i}", "", "\t\r", "short", "-"]), site, "x"))
    sites, first = defaultdict(set), {}
    for doc, text, site, _ in rows:
        for line in text.split("\n"):
            sites[line].add(site)
            first.setdefault(line, doc)
    expected = {doc: "\n".join(x for x in text.split("\n") if not x.strip() or len(sites[x]) < 10 or first[x] == doc)
                for doc, text, _, _ in rows}
    docs = spark.createDataFrame(rows, DOCS)
    found = line_dedup.remove_boilerplate(docs, min_sites=10).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert sum(r.n_removed for r in found) > 100


def test_lines_match_whatever_ends_them(spark):
    rows = [(i, ["Read more", "Read more\r", "\tRead more "][i % 3] + f"\nown {i}", f"site{i}", "x") for i in range(12)]
    found = line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS), min_sites=10).collect()
    assert {r.doc_id: r.text for r in found} == {i: f"own {i}" if i else "Read more\nown 0" for i in range(12)}


def test_line_dedup_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    key = lambda r: (str(r[0]), str(r[1]))
    found = [(r.doc_id, r.text) for r in line_dedup.remove_boilerplate(docs, min_sites=1).collect()]
    assert sorted(found, key=key) == sorted([(r[0], r[1]) for r in ODD], key=key)
    assert line_dedup.remove_boilerplate(docs.limit(0)).count() == 0


def brute_overlap(text, items, window=13):
    split = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), s or ""))
    words, hit, found = split(text), set(), set()
    for item, body in items:
        own = split(body)
        for i in range(max(len(own) - window, 0) + 1 if own else 0):
            pattern = own[i:i + window]
            for at in range(len(words) - len(pattern) + 1):
                if words[at:at + len(pattern)] == pattern:
                    hit |= set(range(at, at + len(pattern)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_overlap_matches_a_plain_version(spark, block_chars):
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice(["a", "B", "the", "É1", "x,y"]) for _ in range(n))
    items = [(i, say(rng.choice([1, 2, 5, 13, 14, 30]))) for i in range(12)] + [(99, None), (None, "a"), (98, " - ")]
    rows = [(i, f"{say(20)} {rng.choice(items[:12])[1].upper()}! {say(rng.randrange(40))}", "a", "x") for i in range(60)]
    rows += [(61, None, None, None), (62, "", "a", "x")]
    marked = decontaminate.mark_contaminated(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"),
        block_chars=block_chars)
    texts = {r[0]: r[1] for r in rows}
    usable = [item for item in items if item[0] is not None]
    for r in marked.collect():
        assert (r.n_words, r.n_hit, r["items"]) == brute_overlap(texts[r.doc_id], usable)
        assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)


def test_overlap_with_an_empty_benchmark(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    marked = decontaminate.mark_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert len(marked) == len(ODD) and not any(r.contaminated for r in marked)


def test_each_piece_goes_to_the_tightest_compatible_bin():
    rng = random.Random(6)
    lengths = [rng.randrange(1, 100) for _ in range(300)]
    masks = [rng.choice([0, 1, 2, 4]) for _ in lengths]
    bins = []
    expected = [None] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fits = [(b[0], n) for n, b in enumerate(bins) if b[0] >= lengths[i] and not b[1] & masks[i]]
        if not fits:
            bins.append([100, 0])
            fits = [(100, len(bins) - 1)]
        chosen = min(fits)[1]
        bins[chosen][0] -= lengths[i]
        bins[chosen][1] |= masks[i]
        expected[i] = chosen
    assert [place[0] for place in packing.pack(lengths, masks, 100)] == expected


def test_packing_covers_every_word_without_conflicts(spark):
    rng = random.Random(7)
    rows = [(1000 + i, " ".join(["w"] * rng.randrange(1, 300)) + f" {i // 3}", rng.choice("aaabcdefgh"), "x") for i in range(500)]
    docs = spark.createDataFrame(rows + [(900, LONG, "a", "x"), *ODD], DOCS)
    units = packing.packing_input(docs)
    placed = packing.pack_documents(units, capacity=512, shard_rows=100).collect()
    length = {(r.doc_id, r.digest): r.length for r in units.collect() if r.length}
    covered, held = Counter(), defaultdict(list)
    for r in placed:
        covered[r.doc_id] += r.length
        held[r.sequence].append(r)
    assert covered == Counter({doc: n for (doc, _), n in length.items()})
    for group in held.values():
        assert sum(r.length for r in group) <= 512
        assert sorted(r.slot for r in group) == list(range(len(group)))
        sources = [r.source for r in group if r.source]
        assert len(sources) == len(set(sources))
    assert packing.pack_documents(units.limit(0)).count() == 0


def test_near_copies_share_no_sequence(spark):
    rng = random.Random(8)
    rows = []
    for i in range(40):  # pairs that differ in their last word, from different sources, half of them without ids
        text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))
        rows += [(None if i % 2 else 2 * i + k, f"{text} end{k}", f"s{i}-{k}", str(i)) for k in range(2)]
    units = packing.packing_input(spark.createDataFrame(rows, DOCS))
    placed = packing.pack_documents(units, capacity=4010).collect()
    pairs = Counter((r.sequence, r.source.split("-")[0]) for r in placed)
    assert len(placed) == 80 and max(pairs.values()) == 1
    assert len({r.sequence for r in placed}) < 20
