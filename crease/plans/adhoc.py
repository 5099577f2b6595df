"""Read-only SQL over the gold tables, for people who type their own queries.

A statement is judged by what Spark's parser makes of it, never by its words,
so names, texts and comments may contain anything.  It runs only if every
node of its plan belongs to a query and every table it reads is a gold table
or one that it defines itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.plans import layers
from crease.session import work_dir
from crease.sources.raw import Tables

DEFAULT_STATEMENT = (
    "SELECT season, count(*) AS matches, max(match_date) AS last_update FROM fact_matches GROUP BY season")

# Parsed plan nodes that only read and compute; any other node is a reason to refuse.
QUERY_NODES = set("""
    Aggregate AsOfJoin Distinct Except Filter Generate GlobalLimit Intersect Join LateralJoin LocalLimit LocalRelation
    Offset OneRowRelation Pivot PipeOperator Project RebalancePartitions RepartitionByExpression Sample Sort SubqueryAlias
    Union Unpivot UnresolvedHaving UnresolvedHint UnresolvedInlineTable UnresolvedRelation
    UnresolvedSubqueryColumnAliases UnresolvedTableValuedFunction UnresolvedWith WithWindowDefinition
""".split())
# Functions that call arbitrary Java code, and table functions that only compute.
REFUSED_FUNCTIONS = {"reflect", "java_method", "try_reflect"}
TABLE_FUNCTIONS = {"range", "explode", "explode_outer", "posexplode", "posexplode_outer", "inline", "inline_outer", "stack"}


class RefusedStatement(ValueError):
    """The statement is not a query over the gold tables."""


def _items(sequence) -> list:
    """The elements of a Scala sequence."""
    return [sequence.apply(i) for i in range(sequence.length())]


def _check_functions(expression) -> None:
    if expression.getClass().getSimpleName() == "UnresolvedFunction":
        name = _items(expression.nameParts())[-1].lower()
        if name in REFUSED_FUNCTIONS:
            raise RefusedStatement(f"function {name} is not allowed")
    for child in _items(expression.children()):
        _check_functions(child)


def _tables_read(plan, own: frozenset[str]) -> set[str]:
    """Names of the gold tables read under ``plan``; ``own`` are the names that WITH clauses define around it."""
    kind = plan.getClass().getSimpleName().rstrip("$")
    if kind not in QUERY_NODES:
        raise RefusedStatement(f"only queries are allowed, not {kind}")
    for expression in _items(plan.expressions()):
        _check_functions(expression)
    found: set[str] = set()
    inner = _items(plan.innerChildren())
    if kind == "UnresolvedWith":
        inner = []
        for relation in _items(plan.cteRelations()):
            name = frozenset([relation._1().lower()])
            found |= _tables_read(relation._2(), own | name if plan.allowRecursion() else own)
            own |= name
    elif kind == "UnresolvedRelation":
        parts = [part.lower() for part in _items(plan.multipartIdentifier())]
        if len(parts) > 1 or parts[0] not in own | set(layers.GOLD_KEYS):
            raise RefusedStatement(f"{'.'.join(parts)} is not a gold table")
        found |= set(parts) - own
    elif kind == "UnresolvedTableValuedFunction" and _items(plan.name())[-1].lower() not in TABLE_FUNCTIONS:
        raise RefusedStatement(f"table function {_items(plan.name())[-1]} is not allowed")
    for child in _items(plan.children()) + inner:
        found |= _tables_read(child, own)
    return found


def gold_tables_read(spark: SparkSession, statement: str) -> set[str]:
    """The gold tables that the one query in ``statement`` reads; an error if it is anything else.

    Nothing is run or looked up for this.  Text that Spark cannot parse as one statement is a parse error.
    """
    return _tables_read(spark._jsparkSession.sessionState().sqlParser().parsePlan(statement), frozenset())


def query_gold(spark: SparkSession, gold_dir: str, statement: str) -> DataFrame:
    """Run one query over the gold tables written under ``gold_dir``.

    It runs in a session of its own, whose views are the gold tables, and
    returns the query's own columns and all its rows.
    """
    names = gold_tables_read(spark, statement)
    session = spark.newSession()
    for setting in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        session.conf.set(setting, spark.conf.get(setting))
    for name in names:
        session.read.parquet(f"{gold_dir}/{name}").createOrReplaceTempView(name)
    return session.sql(statement)


def adhoc_sql(spark: SparkSession, folder: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    """Write the gold tables that ``statement`` reads, and run it over them; by default the seasons on record."""
    names, gold_dir = gold_tables_read(spark, statement), work_dir(spark, "gold")
    tables = layers.gold_tables(Tables(spark, folder))
    layers.write_tables({name: tables[name] for name in names}, gold_dir)
    return query_gold(spark, gold_dir, statement)


# Reference SQL (DuckDB), appended to scope.SCOPED_TABLES_SQL.
SEASONS_SQL = "SELECT season, count(*) AS matches, max(match_date) AS last_update FROM kept GROUP BY season"
