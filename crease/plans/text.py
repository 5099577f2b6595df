"""Chat-session text jobs: question intent, entity mentions, session index and search.

Matching names inside free text uses an exact substring rule.  Instead of
pairing every message with every name, each text position looks up the few
characters that follow it among the beginnings of the names; the full name is
then checked there.  The work grows with text length, and every name is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.plans import players, scope, teams, venues
from crease.session import materialize
from crease.sources.raw import Tables

# Intent rules in priority order: the first rule with a phrase contained in
# the lower-cased message wins; messages matching none are 'general'.
INTENT_RULES = [
    ("team_stats", ["win rate", "form", "record of", "how has", "performance of"]),
    ("player_stats", ["batting", "bowling", "player", "batter", "bowler", "scorer", "wicket taker"]),
    ("venue_stats", ["venue", "ground", "stadium", "pitch"]),
    ("h2h", ["vs ", "versus", "head to head", "h2h", "against"]),
    ("top_n", ["top ", "best ", "most runs", "most wickets", "highest", "lowest"]),
    ("prediction", ["predict", "who will win", "probability", "chance", "likely"]),
]
DEFAULT_INTENT = "general"
# Mentions kept per message and kind of name.
ENTITY_LIMITS = {"team": 2, "player": 1, "venue": 1}
# Names are looked up by at most this many first characters.
PREFIX = 8


def intent_column(text):
    t = F.lower(text)
    expr = None
    for intent, phrases in INTENT_RULES:
        hit = None
        for p in phrases:
            c = t.contains(p)
            hit = c if hit is None else hit | c
        expr = F.when(hit, F.lit(intent)) if expr is None else expr.when(hit, F.lit(intent))
    return F.coalesce(expr.otherwise(F.lit(DEFAULT_INTENT)), F.lit(DEFAULT_INTENT))


def intent_label(spark: SparkSession, folder: str) -> DataFrame:
    """Intent of every user message by ordered keyword rules."""
    c = Tables(spark, folder).conversations.filter(F.col("role") == "user")
    return c.select("conv_id", "turn", intent_column(F.col("text")).alias("intent"))


def known_names(t: Tables) -> DataFrame:
    """(kind, name) of teams, players and venues of the scoped matches."""
    kept = scope.kept_matches(t)
    b = scope.balls(t, kept, ["match_id", "batter", "bowler"])
    return (
        kept.select(F.lit("team").alias("kind"), F.col("toss_winner").alias("name"))
        .unionByName(b.select(F.lit("player").alias("kind"), F.explode(F.array("batter", "bowler")).alias("name")))
        .unionByName(kept.select(F.lit("venue").alias("kind"), F.col("venue").alias("name")))
        .filter(F.col("name").isNotNull() & (F.length("name") > 0))
        .distinct()
    )


def find_mentions(messages: DataFrame, names: DataFrame) -> DataFrame:
    """(msg_id, kind, name, first_pos, len) of every name occurring in a message's text.

    ``messages`` has ``msg_id`` and ``text``.  A long name is looked up by its
    first ``PREFIX`` characters and a short one whole, so that one very short
    name does not turn every text position into a candidate for all others.
    """
    known = names.select("kind", "name", F.lower("name").alias("lname")).withColumn("len", F.length("lname"))
    known = known.withColumn("gram", F.substring("lname", 1, PREFIX))
    # at most PREFIX different lengths
    sizes = sorted(r[0] for r in known.select(F.length("gram")).distinct().collect())
    if not sizes:
        sizes = [PREFIX]
    longest = known.agg(F.max("len")).first()[0] or PREFIX
    low = messages.select("msg_id", F.lower("text").alias("t")).filter(F.length("t") > 0)
    at = low.select("msg_id", "t", F.explode(F.sequence(F.lit(1), F.length("t"))).alias("pos")).select(
        "msg_id", "pos", F.substring("t", F.col("pos"), F.lit(longest)).alias("rest"))
    grams = at.select("*", F.explode(F.array_distinct(F.array(*[F.substring("rest", 1, n) for n in sizes]))).alias("gram"))
    # every text gives many rows and a list of names stays short, so only the names are sent to all tasks
    found = grams.join(F.broadcast(known), "gram").filter(F.startswith("rest", "lname"))
    return found.groupBy("msg_id", "kind", "name").agg(F.min("pos").alias("first_pos"), F.max("len").alias("len"))


def ranked_mentions(messages: DataFrame, names: DataFrame) -> DataFrame:
    """(msg_id, kind, name, rank) of the mentions kept per message and kind: earliest first, then the longer name."""
    # groups are as small as the names in one message
    w = Window.partitionBy("msg_id", "kind").orderBy(F.col("first_pos"), F.col("len").desc(), F.col("name"))
    ranked = find_mentions(messages, names).withColumn("rank", F.row_number().over(w))
    limit = F.create_map(*[x for kind, n in ENTITY_LIMITS.items() for x in (F.lit(kind), F.lit(n))])
    return ranked.filter(F.col("rank") <= limit[F.col("kind")]).select("msg_id", "kind", "name", "rank")


def entity_match(spark: SparkSession, folder: str) -> DataFrame:
    """Teams (2), players (1) and venues (1) mentioned in each user message, earliest first."""
    t = Tables(spark, folder)
    msgs = t.conversations.filter(F.col("role") == "user").select("conv_id", "turn", "text").distinct()
    # a turn may be logged with several texts: each is a message of its own
    msgs = msgs.select(F.struct("conv_id", "turn", F.md5("text").alias("text_key")).alias("msg_id"), "text")
    return ranked_mentions(msgs, materialize(known_names(t))).select(
        F.col("msg_id.conv_id").alias("conv_id"), F.col("msg_id.turn").alias("turn"), "kind", "name").distinct()


# The kind of name whose figures answer a question of each intent.
SUBJECT_OF_INTENT = {"team_stats": "team", "player_stats": "player", "venue_stats": "venue"}
TOP_PLAYERS = 10


def _figures(df: DataFrame, name: str, columns: list[str], kind: str) -> DataFrame:
    """Long form (kind, subject, figure, value) of chosen columns, without nulls."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value"))
                                for c in columns])).alias("_f")
    return df.select(F.lit(kind).alias("kind"), F.col(name).alias("subject"), pairs).select(
        "kind", "subject", "_f.*").filter(F.col("subject").isNotNull() & F.col("value").isNotNull())


def question_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The figures that ground the answer to each user question.

    A question about a team, player or venue gets the figures of the one it
    mentions first, one about two teams their wins in their latest meetings,
    one about the best players the top ten; all others, those without a
    mention included, get the size of the data.
    """
    t = Tables(spark, folder)
    names = materialize(known_names(t))
    asked = t.questions.select("question_id", "text", intent_column(F.col("text")).alias("intent"))
    mentions = ranked_mentions(asked.select(F.col("question_id").alias("msg_id"), "text"), names)
    first = mentions.groupBy(F.col("msg_id").alias("question_id")).agg(
        *[F.max(F.when((F.col("kind") == kind) & (F.col("rank") == 1), F.col("name"))).alias(kind)
          for kind in ENTITY_LIMITS],
        F.max(F.when((F.col("kind") == "team") & (F.col("rank") == 2), F.col("name"))).alias("team_b"))
    subject = F.lit(None).cast("string")
    for intent, kind in SUBJECT_OF_INTENT.items():
        subject = F.when(F.col("intent") == intent, F.col(kind)).otherwise(subject)
    about_wickets = F.lower("text").contains("wicket") | F.lower("text").contains("bowl")
    topic = (F.when(subject.isNotNull(), F.create_map(*[F.lit(x) for pair in SUBJECT_OF_INTENT.items() for x in pair])[
        F.col("intent")])
             .when((F.col("intent") == "h2h") & F.col("team_b").isNotNull(), "pair")
             .when(F.col("intent") == "top_n", F.when(about_wickets, "top wickets").otherwise("top runs"))
             .otherwise("all"))
    plan = materialize(asked.join(first, "question_id", "left").select(
        "question_id", "intent", topic.alias("kind"), subject.alias("subject"), "team", "team_b"))

    batting, bowling = players.player_batting(spark, folder), players.player_bowling(spark, folder)
    known = (
        _figures(teams.team_record(spark, folder), "team", ["matches", "win_pct"], "team")
        .unionByName(_figures(batting, "batter", ["runs", "strike_rate"], "player"))
        .unionByName(_figures(bowling, "bowler", ["wickets", "economy"], "player"))
        .unionByName(_figures(venues.venue_summary(spark, folder), "venue",
                              ["total_matches", "avg_1st_inns", "avg_2nd_inns"], "venue")))
    of_subject = plan.join(known, ["kind", "subject"])

    top = lambda df, name, figure: _figures(
        df.filter(F.col(name).isNotNull()).orderBy(F.desc_nulls_last(figure), name).limit(TOP_PLAYERS), name, [figure],
        f"top {figure}")
    kept = scope.kept_matches(t).agg(F.count(F.lit(1)).alias("matches"), F.countDistinct("toss_winner").alias("teams"))
    general = _figures(kept.withColumn("name", F.lit("all")), "name", ["matches", "teams"], "all")
    shared = top(batting, "batter", "runs").unionByName(top(bowling, "bowler", "wickets")).unionByName(general)
    of_all = plan.drop("subject").join(shared, "kind")

    meetings = teams.h2h_last_meetings(spark, folder).groupBy("team_a", "team_b", "winner").agg(
        F.count(F.lit(1)).alias("wins")).withColumnsRenamed({"team_a": "_a", "team_b": "_b"})
    sides = plan.filter(F.col("kind") == "pair").select(
        "question_id", "intent", F.least("team", "team_b").alias("_a"), F.greatest("team", "team_b").alias("_b"),
        F.explode(F.array("team", "team_b")).alias("winner"))
    of_pair = sides.join(meetings, ["_a", "_b", "winner"], "left").select(
        "question_id", "intent", F.col("winner").alias("subject"), F.lit("wins").alias("figure"),
        F.coalesce("wins", F.lit(0)).cast("double").alias("value"))
    columns = ["question_id", "intent", "subject", "figure", "value"]
    return of_subject.select(columns).unionByName(of_all.select(columns)).unionByName(of_pair)


def conversation_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per chat session: message counts by role and the last turn."""
    c = Tables(spark, folder).conversations
    return c.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("role") == "user").alias("user_messages"),
        F.count_if(F.col("role") == "assistant").alias("assistant_messages"),
        F.count_if(F.col("role") == "system").alias("system_messages"),
        F.max("turn").alias("last_turn"))


def text_search(spark: SparkSession, folder: str, term: str = "win") -> DataFrame:
    """Sessions with messages containing ``term`` (case ignored) and how many such messages."""
    if not term:
        raise ValueError("term must be a non-empty string")
    c = Tables(spark, folder).conversations
    hit = F.lower(F.col("text")).contains(F.lower(F.lit(term)))
    return c.filter(F.coalesce(hit, F.lit(False))).groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("matching_messages"))


# Reference SQL (DuckDB).
INTENT_LABEL_SQL = """
SELECT conv_id, turn, CASE
  WHEN contains(lower(text), 'win rate') OR contains(lower(text), 'form') OR contains(lower(text), 'record of')
    OR contains(lower(text), 'how has') OR contains(lower(text), 'performance of') THEN 'team_stats'
  WHEN contains(lower(text), 'batting') OR contains(lower(text), 'bowling') OR contains(lower(text), 'player')
    OR contains(lower(text), 'batter') OR contains(lower(text), 'bowler') OR contains(lower(text), 'scorer')
    OR contains(lower(text), 'wicket taker') THEN 'player_stats'
  WHEN contains(lower(text), 'venue') OR contains(lower(text), 'ground') OR contains(lower(text), 'stadium')
    OR contains(lower(text), 'pitch') THEN 'venue_stats'
  WHEN contains(lower(text), 'vs ') OR contains(lower(text), 'versus') OR contains(lower(text), 'head to head')
    OR contains(lower(text), 'h2h') OR contains(lower(text), 'against') THEN 'h2h'
  WHEN contains(lower(text), 'top ') OR contains(lower(text), 'best ') OR contains(lower(text), 'most runs')
    OR contains(lower(text), 'most wickets') OR contains(lower(text), 'highest') OR contains(lower(text), 'lowest')
    THEN 'top_n'
  WHEN contains(lower(text), 'predict') OR contains(lower(text), 'who will win') OR contains(lower(text), 'probability')
    OR contains(lower(text), 'chance') OR contains(lower(text), 'likely') THEN 'prediction'
  ELSE 'general' END AS intent
FROM conversations WHERE role = 'user'
"""
ENTITY_MATCH_SQL = """
, names AS (
  SELECT DISTINCT * FROM (
    SELECT 'team' AS kind, toss_winner AS name FROM kept UNION ALL SELECT 'player', batter FROM balls
    UNION ALL SELECT 'player', bowler FROM balls UNION ALL SELECT 'venue', venue FROM kept)
  WHERE name IS NOT NULL AND length(name) > 0
), msgs AS (SELECT DISTINCT conv_id, turn, text FROM conversations WHERE role = 'user' AND text IS NOT NULL),
hits AS (
  SELECT m.conv_id, m.turn, m.text, n.kind, n.name, strpos(lower(m.text), lower(n.name)) AS first_pos,
    length(n.name) AS len
  FROM msgs m, names n WHERE strpos(lower(m.text), lower(n.name)) > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY conv_id, turn, text, kind ORDER BY first_pos, len DESC, name) AS r FROM hits
)
SELECT DISTINCT conv_id, turn, kind, name FROM ranked
WHERE r <= CASE kind WHEN 'team' THEN 2 ELSE 1 END
"""
CONVERSATION_INDEX_SQL = """
SELECT conv_id, count(*) AS messages, count(*) FILTER (WHERE role = 'user') AS user_messages,
  count(*) FILTER (WHERE role = 'assistant') AS assistant_messages,
  count(*) FILTER (WHERE role = 'system') AS system_messages, max(turn) AS last_turn
FROM conversations GROUP BY conv_id
"""
TEXT_SEARCH_SQL = """
SELECT conv_id, count(*) AS matching_messages FROM conversations
WHERE contains(lower(text), lower('win')) GROUP BY conv_id
"""
