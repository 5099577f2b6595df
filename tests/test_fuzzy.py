import re

from pyspark.sql import functions as F

from crease.plans import fuzzy, text
from crease.sources.raw import Tables


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last, row = row, [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


def plain_score(question, name):
    q, n = (set(re.findall(r"[^\W_]+", s.lower())) for s in (question, name))
    shared = " ".join(sorted(q & n))
    a, b = (" ".join(sorted(q & n) + sorted(x - (q & n))) for x in (q, n))
    alike = lambda x, y: 200 * plain_common(x, y) / (len(x) + len(y)) if x or y else 0
    return round(max(alike(a, b), alike(shared, a), alike(shared, b)))


def plain_likely(questions, names):
    """Every question against every name."""
    out = set()
    for key, question in questions:
        for kind, limit in fuzzy.LIKELY_LIMITS.items():
            known = [name for k, name in names if k == kind]
            if question is None or any(name.lower() in question.lower() for name in known):
                continue
            scores = sorted((-plain_score(question, name), name) for name in known)
            out |= {(key, kind, name, -score) for score, name in scores[:limit] if -score > 82}
    return out


def test_likely_names_match_a_plain_version(spark, odd):
    t = Tables(spark, odd)
    names = text.known_names(t)
    questions = t.questions.where(F.col("question_id").isNotNull()).dropDuplicates(["question_id"]).orderBy("question_id").limit(150)
    rows = [(r.question_id, r.text) for r in questions.collect()]
    known = [(r.kind, r.name) for r in names.collect()]
    fixed = spark.createDataFrame(rows, "question_id long, text string")
    got = {tuple(r) for r in fuzzy.likely_names(fixed, names).collect()}
    assert got == plain_likely(rows, known) and got


def test_misspelt_names_without_a_shared_word(spark):
    # names and questions made up for the test
    names = [("team", "Harbour Mariners"), ("team", "Bo"), ("player", "AB Rokander"), ("player", "Anananan"), ("venue", "Ka Park")]
    asked = [(1, "marinrs HARBUOR"), (2, "rokandr, abb"), (3, "kapark"), (4, "ob"), (5, "?!"), (6, ""), (7, None), (8, "ananann"),
             (9, "park ka"), (10, "who won at Ka Park, harbour mariner")]
    got = {tuple(r) for r in fuzzy.likely_names(spark.createDataFrame(asked, "question_id long, text string"),
                                                spark.createDataFrame(names, "kind string, name string")).collect()}
    assert got == plain_likely(asked, names)
    assert {(1, "team", "Harbour Mariners"), (8, "player", "Anananan"), (9, "venue", "Ka Park")} <= {r[:3] for r in got}


def test_no_question_is_sent_to_all_tasks(spark, capsys):
    names = spark.range(1000).select(fuzzy.words(F.concat(F.lit("Team "), "id")).alias("name_words"))
    asked = spark.range(1).select(fuzzy.words(F.lit("is taem 7 good")).alias("text_words"))
    fuzzy.candidates(asked, names).explain()
    plan = capsys.readouterr().out
    assert "BuildRight" in plan and "BuildLeft" not in plan
