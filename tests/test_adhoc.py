import pytest
from pyspark.errors import ParseException

from crease.plans import adhoc, scope
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("statement", [
    "DROP TABLE fact_matches", "INSERT INTO fact_matches SELECT * FROM fact_matches", "SET a = b", "SHOW TABLES",
    "WITH a AS (SELECT 1) INSERT INTO fact_matches SELECT * FROM a", "EXPLAIN SELECT 1", "CACHE TABLE fact_matches",
    "WITH a AS (SELECT 1) DELETE FROM fact_matches", "CREATE TABLE a AS SELECT * FROM fact_matches",
    "FROM fact_matches INSERT INTO a SELECT 1 INSERT INTO b SELECT 2", "BEGIN SELECT 1; END",
    "EXECUTE IMMEDIATE 'DROP TABLE fact_matches'", "SELECT TRANSFORM(season) USING 'cat' FROM fact_matches",
    "SELECT * FROM matches", "SELECT * FROM parquet.`/etc`", "SELECT * FROM default.fact_matches",
    "SELECT (SELECT count(*) FROM deliveries)", "SELECT 1 FROM fact_matches WHERE season IN (SELECT a FROM csv.`/x`)",
    "WITH matches AS (SELECT * FROM matches) SELECT * FROM matches", "SELECT reflect('java.lang.System', 'exit', 1)",
    "SELECT * FROM (WITH a AS (SELECT 1) SELECT * FROM a) JOIN a", "SELECT * FROM identifier('matches')",
])
def test_refuses_what_is_no_query_over_gold_tables(spark, statement):
    with pytest.raises(adhoc.RefusedStatement):
        adhoc.gold_tables_read(spark, statement)


@pytest.mark.parametrize("statement", ["SELECT 1; SELECT 2", "SELECT 1; DROP TABLE fact_matches", "", "-- nothing"])
def test_refuses_what_is_not_one_statement(spark, statement):
    with pytest.raises(ParseException):
        adhoc.gold_tables_read(spark, statement)


@pytest.mark.parametrize("statement,tables", [
    ("select 'drop table x; delete' as `update` from FACT_MATCHES -- insert into\n;", {"fact_matches"}),
    ("/* truncate */ WITH deletes AS (SELECT * FROM mart_team_form), b AS (SELECT * FROM deletes) SELECT * FROM b JOIN "
     "(SELECT match_id FROM fact_deliveries) USING (match_id)", {"mart_team_form", "fact_deliveries"}),
    ("SELECT season, row_number() OVER w FROM fact_matches WINDOW w AS (ORDER BY season) UNION ALL SELECT 'x', 1 LIMIT 3",
     {"fact_matches"}),
    ("WITH RECURSIVE r AS (SELECT 1 AS n UNION ALL SELECT n + 1 FROM r WHERE n < 3) SELECT * FROM r", set()),
    ("SELECT * FROM range(3), LATERAL explode(array(1, 2)) ORDER BY 1", set()),
])
def test_accepts_queries_whatever_their_words(spark, statement, tables):
    assert adhoc.gold_tables_read(spark, statement) == tables


def test_default_statement_matches_sql(spark, odd):
    assert_matches_sql(adhoc.adhoc_sql(spark, odd), scope.SCOPED_TABLES_SQL + adhoc.SEASONS_SQL, odd)
    none = adhoc.adhoc_sql(spark, odd, "SELECT team AS `drop` FROM mart_team_form WHERE false")
    assert none.columns == ["drop"] and none.collect() == []
