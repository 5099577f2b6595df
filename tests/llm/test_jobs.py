"""The corpus jobs and the pipeline over small tables, against plain versions of what they compute."""
import os
import random
import re
from hashlib import sha256

import pytest

import corpus_pipeline
from crease.llm import jobs
from crease.llm.common import staged

# n_words, kept and component_id are extra columns that clash with names of results
DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string, component_id string"
SHARED_LINE = "Subscribe to our newsletter"


def made_up_documents():
    """Random texts with copies, near copies, a benchmark passage and a line that all sources share."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    fresh = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    item = fresh(20)
    texts = [" ".join(fresh(70)) + "\n" + SHARED_LINE for _ in range(24)]
    near = texts[2].split(" ")
    near[30] = "changed"
    texts += [texts[0], texts[1], " ".join(near), " ".join(fresh(60) + item + fresh(10)), None, "", "  \n ", "Two words",
              "two  WORDS", "é ü " + " ".join(fresh(60))]
    rows = [(i, t, "en", f"site{i % 12}", len(t or ""), "x", "x", "x") for i, t in enumerate(texts)]
    return rows, [(1, " ".join(item)), (2, "absent " * 13), (3, None), (4, "")]


ROWS, ITEMS = made_up_documents()


def write_tables(spark, folder, documents):
    tables = {
        "documents": (documents, DOCS),
        "benchmark": (ITEMS, "item_id long, text string"),
        "labels": ([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int"),
        "pages": ([(i, f"http://a{i}.net/x", None) for i in range(len(documents))], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), ROWS)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [])


def by_id(df):
    rows = df.collect()
    assert len(rows) == len({r.doc_id for r in rows}) == len(ROWS)
    return {r.doc_id: r.asDict() for r in rows}


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for x in ids:
            for y in ids:
                if group[y] < group[x] and linked(x, y):
                    group[x], changed = group[y], True
    return group


def test_repeated_passages(spark, folder):
    found, earlier = by_id(jobs.repeated_passages(spark, folder)), set()
    for doc_id, text, *_ in ROWS:
        raw = (text or "").encode()
        strings = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = {i + k for i, s in enumerate(strings) if s in earlier for k in range(50)}
        earlier.update(strings)
        assert found[doc_id] == {
            "doc_id": doc_id, "n_bytes": len(raw), "n_removed": len(gone), "n_spans": sum(i - 1 not in gone for i in gone),
            "kept_sha256": sha256(bytes(b for i, b in enumerate(raw) if i not in gone)).hexdigest()}


def test_benchmark_overlap(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = by_id(jobs.benchmark_overlap(spark, folder))
    for doc_id, text, *_ in ROWS:
        mine, hit, items = words(text), set(), set()
        for item_id, item in ITEMS:
            its = words(item)
            width = min(13, len(its))
            windows = {tuple(its[i:i + width]) for i in range(len(its) - width + 1)} if its else set()
            for i in range(len(mine) - width + 1):
                if tuple(mine[i:i + width]) in windows:
                    hit.update(range(i, i + width))
                    items.add(str(item_id))
        assert found[doc_id] == {
            "doc_id": doc_id, "n_words": len(mine), "n_hit": len(hit), "n_items": len(items),
            "items_sha256": sha256(",".join(sorted(items)).encode()).hexdigest(),
            "contaminated": bool(hit) and 20 * len(hit) >= len(mine)}
    assert found[27]["contaminated"]


def test_similar_documents(spark, folder):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in ROWS}
    groups = smallest_reachable(sets, lambda x, y: bool(sets[x]) and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y]))
    found = by_id(jobs.similar_documents(spark, folder))
    assert found == {i: {"doc_id": i, "n_shingles": len(sets[i]), "component_id": groups[i], "kept": groups[i] == i} for i in sets}
    assert groups[26] == 2 and groups[32] == 31


def test_near_duplicates(spark, folder):
    found = by_id(jobs.near_duplicates(spark, folder))
    prints = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in found.values())
    assert {i: r["component_id"] for i, r in found.items()} == smallest_reachable(
        prints, lambda x, y: (prints[x] ^ prints[y]).bit_count() <= 4)
    assert prints[28] == prints[29] == prints[30] == 0


def test_document_tokens(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = by_id(jobs.document_tokens(spark, folder))
    for doc_id, text, *_ in ROWS:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert found[doc_id] == {"doc_id": doc_id, "n_bytes": len((text or "").encode()), "n_tokens": n, "over_limit": n > 512}


def test_shared_line_stays_once(spark, folder):
    found = by_id(jobs.boilerplate_free_documents(spark, folder))
    assert [i for i, r in found.items() if SHARED_LINE in (r["text"] or "")] == [0]
    assert found[28]["text"] is None


@pytest.mark.parametrize("job", [
    jobs.rule_verdicts, jobs.boilerplate_free_documents, jobs.near_duplicates, jobs.benchmark_overlap, jobs.packed_sequences,
    jobs.url_verdicts, jobs.quality_scores, jobs.document_languages, jobs.repeated_passages, jobs.similar_documents])
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0


def test_pipeline_stages(spark, folder):
    docs, kept = spark.read.parquet(os.path.join(folder, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), "tested-stage")
        assert docs.columns == [field.split()[0] for field in DOCS.split(", ")]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    long_texts = {r[0] for r in ROWS if len((r[1] or "").split()) >= 50}
    assert set(kept["quality rules"]) == set(kept["line dedup"]) == long_texts
    assert [i for i, text in kept["line dedup"].items() if SHARED_LINE in text] == [0]
    assert long_texts - set(kept["near duplicates"]) >= {24, 25}
    assert set(kept["near duplicates"]) - set(kept["benchmark decontamination"]) == {27}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(kept["benchmark decontamination"])
