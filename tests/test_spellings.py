from pyspark.sql import functions as F

from crease.plans import spellings
from crease.sources.raw import Tables
from tests.oracle import assert_matches_sql


def test_proposals_match_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_matches_sql(spellings.propose_aliases(spark, folder), spellings.PROPOSE_ALIASES_SQL, folder)


def test_main_name_is_known_then_frequent_then_first(spark):
    names = spark.createDataFrame(
        [("India", 1), ("INDIA", 9), (" india\t", 2), ("New  Town", 3), ("New Town", 3), ("Old Town", 1)],
        "name string, n long")
    aliases = spark.createDataFrame([("IND", "India")], "alias string, canonical string")
    found = spellings.missed_spellings(names, aliases)
    assert {tuple(r) for r in found.collect()} == {
        ("INDIA", "India", 9), (" india\t", "India", 2), ("New Town", "New  Town", 3)}


def test_nothing_is_left_once_proposals_are_aliases(spark, odd):
    # misspelt on purpose, so that there is something to propose
    t = Tables(spark, odd)
    shout = F.when(F.crc32("match_id") % 3 == 0, F.upper("team")).otherwise(F.col("team"))
    names = t.match_teams.select(shout.alias("name"), F.lit(1).cast("long").alias("n")).dropna()
    found = spellings.missed_spellings(names, t.team_aliases)
    assert found.count() > 0
    renamed = names.join(found.select("name", "proposed"), "name", "left").select(
        F.coalesce("proposed", "name").alias("name"), "n")
    more = t.team_aliases.union(found.select("name", "proposed"))
    assert spellings.missed_spellings(renamed, more).count() == 0
