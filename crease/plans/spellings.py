"""Spellings of teams and venues that the alias tables do not know yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.names import canonicalize
from crease.sources.raw import Tables


def same_name_key(name: Column) -> Column:
    """Equal for names that differ only in case and white space."""
    return F.lower(F.trim(F.regexp_replace(name, r"[\s\p{Z}]+", " ")))


def _rows_per_name(rows: DataFrame, aliases: DataFrame, *columns: str) -> DataFrame:
    """How many rows hold each canonical name; a row that holds it in two columns counts once."""
    counted = canonicalize(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")), aliases, *columns)
    return counted.select(F.explode(F.array_distinct(F.array(*columns))).alias("name"), "n").dropna(subset=["name"])


def missed_spellings(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """The main name for every other spelling in (name, n) rows.

    Among names that differ only in case and white space the main one is a
    canonical name of ``aliases``, else any; then the most frequent; then the
    first by name.
    """
    known = aliases.select(F.col("canonical").alias("name")).distinct().withColumn("known", F.lit(True))
    counted = names.groupBy("name").agg(F.sum("n").alias("name_rows")).join(known, "name", "left").withColumn(
        "key", same_name_key(F.col("name")))
    mains = counted.groupBy("key").agg(F.min(F.struct(
        F.col("known").isNull().alias("unknown"), (-F.col("name_rows")).alias("fewer"), "name"))["name"].alias("proposed"))
    return counted.join(mains, "key").filter(F.col("name") != F.col("proposed")).select("name", "proposed", "name_rows")


def propose_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Alias rows to add: spellings of known names that differ in case or white space only."""
    t = Tables(spark, folder)
    teams = _rows_per_name(t.match_teams, t.team_aliases, "team").unionByName(
        _rows_per_name(t.matches, t.team_aliases, "toss_winner", "winner")).unionByName(
        _rows_per_name(t.deliveries, t.team_aliases, "batting_team"))
    venues = _rows_per_name(t.matches, t.venue_aliases, "venue")
    return missed_spellings(teams, t.team_aliases).select(F.lit("team").alias("kind"), "*").unionByName(
        missed_spellings(venues, t.venue_aliases).select(F.lit("venue").alias("kind"), "*"))


# Reference SQL (DuckDB) over the raw tables.
PROPOSE_ALIASES_SQL = r"""
WITH seen AS (
  SELECT 'team' AS kind, trim(team) AS raw, 'mt' || row_number() OVER () AS row_id FROM match_teams
  UNION ALL SELECT 'team', trim(batting_team), 'd' || row_number() OVER () FROM deliveries
  UNION ALL SELECT 'team', trim(unnest([toss_winner, winner])), 'm' || rn
    FROM (SELECT *, row_number() OVER () AS rn FROM matches)
  UNION ALL SELECT 'venue', trim(venue), 'v' || row_number() OVER () FROM matches
), aliases AS (
  SELECT 'team' AS kind, * FROM team_aliases UNION ALL SELECT 'venue', * FROM venue_aliases
), names AS (
  SELECT s.kind, coalesce(a.canonical, s.raw) AS name, count(DISTINCT s.row_id) AS name_rows
  FROM seen s LEFT JOIN aliases a ON a.kind = s.kind AND a.alias = s.raw WHERE s.raw IS NOT NULL GROUP BY ALL
), keyed AS (
  SELECT *, lower(trim(regexp_replace(name, '[\s\p{Z}]+', ' ', 'g'))) AS k,
    EXISTS (SELECT 1 FROM aliases a WHERE a.kind = names.kind AND a.canonical = names.name) AS known FROM names
), ranked AS (
  SELECT *, first_value(name) OVER (PARTITION BY kind, k ORDER BY known DESC, name_rows DESC, name) AS proposed FROM keyed
)
SELECT kind, name, proposed, name_rows FROM ranked WHERE name <> proposed
"""
