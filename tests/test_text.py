import pytest
from pyspark.sql import functions as F

from crease.plans import players, scope, teams, text
from crease.sources.raw import Tables
from tests.oracle import assert_matches_sql, duck


@pytest.mark.parametrize("query,sql", [
    (text.intent_label, text.INTENT_LABEL_SQL),
    (text.conversation_index, text.CONVERSATION_INDEX_SQL),
    (text.text_search, text.TEXT_SEARCH_SQL),
    (text.entity_match, scope.SCOPED_TABLES_SQL + text.ENTITY_MATCH_SQL),
], ids=["intent_label", "conversation_index", "text_search", "entity_match"])
def test_text_query_matches_sql(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def test_intent_rules_on_built_messages(spark):
    # messages made up for the test
    rows = [(1, 0, "user", "What is the WIN RATE of X"), (1, 1, "user", "Top batters vs spin"),
            (1, 2, "user", None), (1, 3, "user", "Who will win today"), (1, 4, "user", "hello there"),
            (1, 5, "user", "Best ground for chasing")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["turn"]: r["intent"] for r in df.select("turn", text.intent_column(df["text"]).alias("intent")).collect()}
    assert got == {0: "team_stats", 1: "player_stats", 2: "general", 3: "prediction", 4: "general", 5: "venue_stats"}


def test_mentions_found_at_any_position(spark):
    # names and messages made up for the test
    names = spark.createDataFrame([("team", "Ka Isles"), ("player", "AB Roka"), ("venue", "Ka Park")],
                                  "kind string, name string")
    msgs = spark.createDataFrame([(1, "did ab rokan play at ka park? ka isles won"), (2, "nothing here")],
                                 "msg_id long, text string")
    got = {(r["msg_id"], r["name"], r["first_pos"]) for r in text.find_mentions(msgs, names).collect()}
    assert got == {(1, "AB Roka", 5), (1, "Ka Park", 22), (1, "Ka Isles", 31)}


def test_a_very_short_name_among_long_ones(spark):
    # names and messages made up for the test
    names = spark.createDataFrame([("player", "Bo"), ("team", "Bo Harbour Mariners"), ("team", "Bo Harbour Masters")],
                                  "kind string, name string")
    long_text = "x" * 5000 + " BO HARBOUR MASTERS lost to bob"
    msgs = spark.createDataFrame([(1, long_text), (2, "bo"), (3, "b"), (4, ""), (5, None)], "msg_id long, text string")
    got = {(r["msg_id"], r["name"], r["first_pos"]) for r in text.find_mentions(msgs, names).collect()}
    assert got == {(1, "Bo", 5002), (1, "Bo Harbour Masters", 5002), (2, "Bo", 1)}


def test_names_and_not_texts_are_sent_to_all_tasks(spark, capsys):
    names = spark.range(1000).select(F.lit("team").alias("kind"), F.concat(F.lit("Team "), "id").alias("name"))
    asked = spark.range(1).select(F.col("id").alias("msg_id"), F.lit("is team 7 good").alias("text"))
    text.find_mentions(asked, names).explain()
    plan = capsys.readouterr().out
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_facts_agree_with_the_queries_they_come_from(spark, sf001):
    rows = text.question_facts(spark, sf001).toPandas()
    assert not rows.duplicated(["question_id", "subject", "figure"]).any()
    con = duck(sf001)
    asked = con.execute("SELECT question_id, text FROM questions").df().set_index("question_id")["text"]
    career = {r["batter"]: r["strike_rate"] for r in players.player_batting(spark, sf001).collect()}
    record = {r["team"]: r["win_pct"] for r in teams.team_record(spark, sf001).collect()}
    for figures, kind in ((career, "strike_rate"), (record, "win_pct")):
        told = rows[rows.figure == kind]
        assert len(told) and all(figures[s] == v for s, v in zip(told.subject, told.value))
        assert all(s.lower() in asked[q].lower() for q, s in zip(told.question_id, told.subject))
    top = rows[rows.intent == "top_n"].groupby("question_id").size()
    assert len(top) and set(top) == {text.TOP_PLAYERS}
    pairs = rows[rows.figure == "wins"].groupby("question_id").size()
    assert len(pairs) and set(pairs) == {2}
    general = rows[rows.subject == "all"]
    assert set(general.figure) == {"matches", "teams"}
    assert set(asked[asked.isna()].index) <= set(general.question_id)


def test_names_in_questions_match_sql(spark, sf001):
    t = Tables(spark, sf001)
    asked = t.questions.select(F.col("question_id").alias("msg_id"), "text")
    got = text.ranked_mentions(asked, text.known_names(t)).select(
        F.col("msg_id").alias("conv_id"), F.lit(0).alias("turn"), "kind", "name")
    assert got.count() > 0
    sql = text.ENTITY_MATCH_SQL.replace("conv_id, turn, text FROM conversations WHERE role = 'user' AND",
                                        "question_id AS conv_id, 0 AS turn, text FROM questions WHERE")
    assert_matches_sql(got, scope.SCOPED_TABLES_SQL + sql, sf001)
