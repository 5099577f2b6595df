"""Nested match documents: parse once, flatten into the eight bronze tables.

A drop folder arrives as rows (file_name, modified_at, body).  A row is a
document when its name ends in ``.json`` and its body parses into an object
with ``meta``, ``info`` and ``innings``; everything else is quarantined.  The
match id is the file name without ``.json``; of several documents with one id
the latest (by ``modified_at``) wins; women's matches give no rows.

Parsing uses one declared schema.  Two fields vary in shape between files:
``fielders`` holds objects or bare names and ``replacements`` maps a role to a
list or to one object; both are declared as text and decoded in a second step.
All per-document work (folding innings, exploding balls) uses higher-order
functions and explode inside the document row, so it needs no shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crease.schemas import schema
from crease.session import side_by_side
from crease.sources.bronze import read_if_exists
from crease.sources.raw import Tables

DELIVERY_DDL = (
    "batter STRING, bowler STRING, non_striker STRING, "
    "runs STRUCT<batter: INT, extras: INT, total: INT>, "
    "extras STRUCT<byes: INT, legbyes: INT, noballs: INT, wides: INT, penalty: INT>, "
    "review STRUCT<`by`: STRING, batter: STRING, decision: STRING, type: STRING>, "
    "replacements STRING, "
    "wickets ARRAY<STRUCT<player_out: STRING, kind: STRING, fielders: ARRAY<STRING>>>"
)
DOCUMENT_DDL = (
    "meta STRUCT<data_version: STRING, created: STRING, revision: INT>, "
    "info STRUCT<dates: ARRAY<STRING>, season: STRING, event: STRUCT<name: STRING, match_number: INT>, "
    "match_type: STRING, match_type_number: INT, gender: STRING, team_type: STRING, teams: ARRAY<STRING>, "
    "venue: STRING, city: STRING, overs: INT, balls_per_over: INT, "
    "toss: STRUCT<winner: STRING, decision: STRING>, "
    "outcome: STRUCT<winner: STRING, result: STRING, method: STRING, `by`: MAP<STRING, INT>>, "
    "player_of_match: ARRAY<STRING>, officials: MAP<STRING, ARRAY<STRING>>, players: MAP<STRING, ARRAY<STRING>>>, "
    f"innings ARRAY<STRUCT<team: STRING, overs: ARRAY<STRUCT<`over`: INT, deliveries: ARRAY<STRUCT<{DELIVERY_DDL}>>>>, "
    "powerplays: ARRAY<STRUCT<type: STRING, `from`: DOUBLE, `to`: DOUBLE>>, target: STRUCT<overs: INT, runs: INT>>>"
)


def document_schema() -> StructType:
    """Declared schema of a match document (parsed from DDL, so it needs a session)."""
    return StructType.fromDDL(DOCUMENT_DDL)
REPLACEMENT_DDL = "STRUCT<`in`: STRING, `out`: STRING, team: STRING, reason: STRING>"

MATCH_ID = StructType([StructField("match_id", StringType())])
BRONZE_TABLES = ["matches", "match_teams", "innings", "deliveries", "wickets", "powerplays", "player_of_match",
                 "officials"]


def match_id_of(file_name: str) -> Column:
    return F.regexp_extract(file_name, r"^(.*)\.json$", 1)


def parse_files(files: DataFrame) -> DataFrame:
    """Every file row with ``match_id``, its parsed ``doc`` and a ``readable`` flag."""
    parsed = files.select(
        "file_name", "modified_at",
        match_id_of("file_name").alias("match_id"),
        F.col("file_name").endswith(".json").alias("_is_json"),
        F.from_json("body", document_schema(), {"mode": "PERMISSIVE"}).alias("doc"),
        # as the only element of an array, a body with more text after its object does not parse
        (F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1).alias("_one"),
    )
    date = F.get("doc.info.dates", 0)
    readable = (
        F.col("_is_json") & F.col("_one") & (date.isNull() | date.try_cast("date").isNotNull()) & F.col("doc").isNotNull() & F.col("doc.meta").isNotNull()
        & F.col("doc.info").isNotNull() & F.col("doc.innings").isNotNull()
    )
    return parsed.withColumn("readable", F.coalesce(readable, F.lit(False))).drop("_is_json", "_one")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Files that are not readable match documents."""
    return parsed.filter(~F.col("readable")).select("file_name", "modified_at")


def latest_documents(parsed: DataFrame, keep: str = "latest", mens_only: bool = True) -> DataFrame:
    """One readable document per match id (latest or earliest by modified_at), women's matches removed."""
    ok = parsed.filter(F.col("readable"))
    pick = F.max_by if keep == "latest" else F.min_by
    one = ok.groupBy("match_id").agg(pick(F.struct("modified_at", "doc"), F.col("modified_at")).alias("_d"))
    docs = one.select("match_id", F.col("_d.modified_at").alias("modified_at"), F.col("_d.doc").alias("doc"))
    return docs.filter(~is_womens()) if mens_only else docs


def is_womens() -> Column:
    return F.coalesce(F.col("doc.info.gender") == "female", F.lit(False))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Latest readable men's-or-open documents of the ``match_files`` drop table."""
    return latest_documents(parse_files(Tables(spark, folder).match_files))


# --------------------------------------------------------------------------- header
def _outcome_by() -> Column:
    return F.get(F.map_entries(F.col("doc.info.outcome.by")), 0)


def match_header(docs: DataFrame) -> DataFrame:
    """One bronze match row per document (the 23 landed match columns)."""
    by = _outcome_by()
    info = "doc.info"
    result_type = F.coalesce(F.col(f"{info}.outcome.result"), by["key"])
    margin = by["value"].cast("string")
    text = F.when(by.isNotNull(), F.format_string("%s won by %s %s", F.col(f"{info}.outcome.winner"), margin,
                                                  by["key"]))
    return docs.select(
        "match_id",
        F.col("doc.meta.data_version").alias("data_version"), F.col("doc.meta.created").alias("created"),
        F.col("doc.meta.revision").alias("revision"),
        F.get(F.col(f"{info}.dates"), 0).try_cast("date").alias("match_date"),
        F.col(f"{info}.season").alias("season"), F.col(f"{info}.event.name").alias("event_name"),
        F.col(f"{info}.event.match_number").alias("event_match_number"),
        F.col(f"{info}.match_type").alias("match_type"), F.col(f"{info}.match_type_number").alias("match_type_number"),
        F.col(f"{info}.gender").alias("gender"), F.col(f"{info}.team_type").alias("team_type"),
        F.col(f"{info}.venue").alias("venue"), F.col(f"{info}.city").alias("city"),
        F.col(f"{info}.overs").alias("overs"),
        F.coalesce(F.col(f"{info}.balls_per_over"), F.lit(6)).alias("balls_per_over"),
        F.col(f"{info}.toss.winner").alias("toss_winner"), F.col(f"{info}.toss.decision").alias("toss_decision"),
        F.col(f"{info}.outcome.winner").alias("winner"), result_type.alias("result_type"),
        margin.alias("result_margin"), text.alias("result_text"), F.col(f"{info}.outcome.method").alias("method"),
    )


HEADER_COLUMNS = ["match_id", "match_date", "season", "event_name", "venue", "city", "overs", "balls_per_over",
                  "toss_winner", "toss_decision", "winner", "result_type", "result_margin", "method", "result_text"]


# --------------------------------------------------------------------------- innings and balls
def _innings_rows(docs: DataFrame) -> DataFrame:
    return docs.select("match_id", F.posexplode("doc.innings").alias("_i", "inn")).select(
        "match_id", (F.col("_i") + 1).cast("int").alias("innings_number"), "inn")


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def innings_fold(docs: DataFrame) -> DataFrame:
    """Per innings: runs, wickets, legal balls and the five extras, folded inside the document."""
    inn = _innings_rows(docs)
    balls = F.flatten(F.transform(F.coalesce(F.col("inn.overs"), F.array()), lambda o: F.coalesce(
        o["deliveries"], F.array())))

    def total(f):
        return F.aggregate(balls, F.lit(0).cast("long"), lambda acc, d: acc + _zero(f(d)).cast("long"))

    def legal(d):
        return F.when((_zero(d["extras"]["wides"]) == 0) & (_zero(d["extras"]["noballs"]) == 0), 1).otherwise(0)

    return inn.select(
        "match_id", "innings_number", F.col("inn.team").alias("team"),
        total(lambda d: d["runs"]["total"]).alias("total_runs"),
        total(lambda d: F.size(F.coalesce(d["wickets"], F.array()))).alias("total_wickets"),
        total(legal).alias("total_balls"),
        total(lambda d: d["extras"]["byes"]).alias("extras_byes"),
        total(lambda d: d["extras"]["legbyes"]).alias("extras_legbyes"),
        total(lambda d: d["extras"]["noballs"]).alias("extras_noballs"),
        total(lambda d: d["extras"]["wides"]).alias("extras_wides"),
        total(lambda d: d["extras"]["penalty"]).alias("extras_penalty"),
    )


def ball_rows(docs: DataFrame) -> DataFrame:
    """One row per delivery with innings number, over, 1-based position in the over and the raw delivery."""
    inn = _innings_rows(docs)
    overs = inn.select("match_id", "innings_number", F.col("inn.team").alias("batting_team"),
                       F.explode("inn.overs").alias("ov"))
    return overs.select("match_id", "innings_number", "batting_team", F.col("ov.over").alias("over"),
                        F.posexplode("ov.deliveries").alias("_b", "d")).select(
        "match_id", "innings_number", "over", (F.col("_b") + 1).cast("int").alias("ball_in_over"), "batting_team", "d")


def last_replacement(text: Column) -> Column:
    """The last entry (role, in, out, team) of a delivery's replacements, or null."""
    def items(e):
        value = F.trim(e["value"])
        as_list = F.from_json(value, f"ARRAY<{REPLACEMENT_DDL}>")
        as_one = F.array(F.from_json(value, REPLACEMENT_DDL))
        chosen = F.when(value.startswith("["), as_list).otherwise(as_one)
        return F.transform(F.coalesce(chosen, F.array()), lambda i: F.struct(
            e["key"].alias("role"), i["in"].alias("in"), i["out"].alias("out"), i["team"].alias("team")))

    entries = F.map_entries(F.from_json(text, "MAP<STRING, STRING>"))
    return F.try_element_at(F.flatten(F.transform(entries, items)), F.lit(-1))


def deliveries(docs: DataFrame) -> DataFrame:
    """Bronze delivery rows (extras absent count 0), each with its last replacement."""
    b = ball_rows(docs).withColumn("_last", last_replacement(F.col("d.replacements")))
    d = "d"
    return b.select(
        "match_id", "innings_number", "over", "ball_in_over", "batting_team",
        F.col(f"{d}.batter").alias("batter"), F.col(f"{d}.bowler").alias("bowler"),
        F.col(f"{d}.non_striker").alias("non_striker"),
        F.col(f"{d}.runs.batter").alias("runs_batter"), F.col(f"{d}.runs.extras").alias("runs_extras"),
        F.col(f"{d}.runs.total").alias("runs_total"),
        *[_zero(F.col(f"{d}.extras.{k}")).cast("int").alias(f"extras_{k}")
          for k in ["byes", "legbyes", "noballs", "wides", "penalty"]],
        F.col(f"{d}.review.by").alias("review_by"), F.col(f"{d}.review.batter").alias("review_batter"),
        F.col(f"{d}.review.decision").alias("review_decision"), F.col(f"{d}.review.type").alias("review_type"),
        *[F.col(f"_last.{k}").alias(f"replacement_{k}") for k in ["role", "in", "out", "team"]],
    )


DELIVERY_COLUMNS = ["match_id", "innings_number", "over", "ball_in_over", "batting_team", "batter", "bowler",
                    "non_striker", "runs_batter", "runs_extras", "runs_total", "extras_byes", "extras_legbyes",
                    "extras_noballs", "extras_wides", "extras_penalty"]


def fielder_names(fielders: Column) -> Column:
    """Fielder names joined by '|': an object gives its ``name``, a bare string itself; null when none."""
    names = F.transform(fielders, lambda f: F.coalesce(F.get_json_object(f, "$.name"), f))
    return F.when(F.size(F.coalesce(fielders, F.array())) > 0, F.array_join(names, "|"))


def wickets(docs: DataFrame) -> DataFrame:
    """One row per wickets element of every delivery."""
    b = ball_rows(docs)
    w = b.select("match_id", "innings_number", "over", "ball_in_over", "batting_team", F.explode("d.wickets").alias("w"))
    return w.select("match_id", "innings_number", "over", "ball_in_over", "batting_team",
                    F.col("w.player_out").alias("player_out"), F.col("w.kind").alias("kind"),
                    fielder_names(F.col("w.fielders")).alias("fielders"))


def replacements(docs: DataFrame) -> DataFrame:
    """Per delivery with replacements: the last entry (keys in document order, lists in order)."""
    return deliveries(docs).filter(F.col("replacement_role").isNotNull()).select(
        "match_id", "innings_number", "over", "ball_in_over",
        *[f"replacement_{k}" for k in ["role", "in", "out", "team"]])


def match_teams(docs: DataFrame) -> DataFrame:
    return docs.select("match_id", F.explode("doc.info.teams").alias("team"))


def powerplays(docs: DataFrame) -> DataFrame:
    inn = _innings_rows(docs)
    p = inn.select("match_id", "innings_number", F.explode("inn.powerplays").alias("pp"))
    return p.select("match_id", "innings_number", F.col("pp.type").alias("powerplay_type"),
                    F.col("pp.from").alias("from_over"), F.col("pp.to").alias("to_over"))


def player_of_match(docs: DataFrame) -> DataFrame:
    return docs.select("match_id", F.explode("doc.info.player_of_match").alias("player"))


def officials(docs: DataFrame) -> DataFrame:
    """One row per (match, role, name); a name repeated in one role list gives one row."""
    roles = docs.select("match_id", F.explode("doc.info.officials").alias("official_role", "names"))
    return roles.select("match_id", "official_role", F.explode(F.array_distinct("names")).alias("official_name"))


def bronze_frames(docs: DataFrame) -> dict[str, DataFrame]:
    """The eight bronze tables of a set of documents."""
    return {
        "matches": match_header(docs),
        "match_teams": match_teams(docs),
        "innings": innings_fold(docs),
        "deliveries": deliveries(docs),
        "wickets": wickets(docs),
        "powerplays": powerplays(docs),
        "player_of_match": player_of_match(docs),
        "officials": officials(docs),
    }


def as_declared(df: DataFrame, name: str) -> DataFrame:
    """The columns of a landed table in their declared order and types."""
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema(name)])


def land_documents(spark: SparkSession, files: DataFrame, bronze_dir: str, keep: str = "latest") -> dict:
    """Land documents into the eight bronze tables under ``bronze_dir``, once per match id.

    Match ids already in ``<bronze_dir>/matches`` are skipped, and every table
    only receives match ids it does not hold yet, so landing the same files
    again adds nothing, even after a landing that stopped part-way.  The
    matches table is written last, after all others: it marks a match as landed.  Unreadable
    files go to ``<bronze_dir>/quarantine``.  Returns rows written per table.
    """
    # documents often arrive in one large file; dealt out by match, they are parsed by many tasks
    parsed = parse_files(files.repartition(match_id_of("file_name")))
    chosen = latest_documents(parsed, keep, mens_only=False)
    for table in ("matches", "womens_matches"):
        seen = _existing(spark, f"{bronze_dir}/{table}", MATCH_ID)
        if seen is not None:
            chosen = chosen.join(seen, "match_id", "left_anti")
    # parsed once and kept without the plan behind it, which every job below would have to go through again; if an
    # executor is lost, the landing fails and can be repeated
    chosen = chosen.localCheckpoint()
    docs = chosen.filter(~is_womens())
    if keep == "earliest":  # a match stays what its first document says, however files fall into runs
        chosen.filter(is_womens()).select("match_id").write.mode("append").parquet(f"{bronze_dir}/womens_matches")
    frames = {name: as_declared(df, name) for name, df in bronze_frames(docs).items()} | {"quarantine": quarantine(parsed)}

    def land(name: str) -> int:
        df = frames[name]
        keys = df.schema if name == "quarantine" else MATCH_ID
        held = _existing(spark, f"{bronze_dir}/{name}", keys)
        if held is not None:
            df = df.join(held, keys.names, "left_anti")
        df = df.cache()
        rows = df.count()
        df.write.mode("append").parquet(f"{bronze_dir}/{name}")
        df.unpersist()
        return rows

    # a landing is many short jobs, so the tables are written side by side
    others = [name for name in frames if name != "matches"]
    written = dict(zip(others, side_by_side(spark, [partial(land, name) for name in others])))
    written["matches"] = land("matches")
    return written


def _existing(spark: SparkSession, path: str, keys: StructType) -> DataFrame | None:
    """Distinct ``keys`` of a landed table, or None before its first landing."""
    held = read_if_exists(spark, path, keys)
    return None if held is None else held.distinct()


def bronze_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """(table_name, rows) of the eight bronze tables and the quarantine table."""
    parts = [spark.read.parquet(f"{bronze_dir}/{n}").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table_name"), "rows") for n in BRONZE_TABLES + ["quarantine"]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- queries
def ingest_match_files_to(spark: SparkSession, folder: str, bronze_dir: str) -> DataFrame:
    """Land the drop table of ``folder`` into ``bronze_dir`` and return the bronze row counts."""
    land_documents(spark, Tables(spark, folder).match_files, bronze_dir)
    return bronze_counts(spark, bronze_dir)


def ingest_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the drop folder into the eight bronze tables (fresh folder under the checkpoint root)."""
    from crease.session import work_dir

    return ingest_match_files_to(spark, folder, work_dir(spark, "bronze-documents"))


def json_match_header(spark: SparkSession, folder: str) -> DataFrame:
    """One bronze match row per document."""
    return match_header(documents(spark, folder)).select(*HEADER_COLUMNS)


def json_innings_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Per innings of every document: runs, wickets, legal balls and five extras kinds."""
    return innings_fold(documents(spark, folder))


def json_ball_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivery of every document."""
    return deliveries(documents(spark, folder)).select(*DELIVERY_COLUMNS)


def json_wicket_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per dismissal of every document, fielders joined by '|'."""
    return wickets(documents(spark, folder))


def json_officials(spark: SparkSession, folder: str) -> DataFrame:
    """One row per official role and name of every document."""
    return officials(documents(spark, folder))


def json_replacements(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery with replacements, the last replacement entry."""
    return replacements(documents(spark, folder))
