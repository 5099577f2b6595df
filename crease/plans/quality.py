"""Data quality, reconciliation, profiling and freshness jobs.

Row checks of one table are fused into a single aggregate pass (``count_if``
per check).  A null in a checked column counts as a violation.  Exact
quartiles come from value positions computed by ``running_totals``, so no task
has to hold all values of a feature.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.cricket import correlation
from crease.functions.times import utc
from crease.operators.sequence import running_totals
from crease.plans import features, layers, scope
from crease.plans.venues import equal_width_histogram
from crease.schemas import BALL_POSITION
from crease.session import history_path, materialize, work_dir
from crease.sources.raw import Tables

RAW_TABLES = [
    "matches", "match_teams", "innings", "deliveries", "wickets", "officials", "player_of_match",
    "team_aliases", "venue_aliases", "predictions", "match_files", "feed_events",
]


def _violates(cond_ok):
    """Count rows where the condition is not true (null counts as a violation)."""
    return F.count_if(~F.coalesce(cond_ok, F.lit(False)))


def _checks_long(agg: DataFrame, table: str, names: list[str]) -> DataFrame:
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return agg.selectExpr(f"stack({len(names)}, {stack}) as (check_name, violations)").select(
        "check_name", F.lit(table).alias("table_name"), F.col("violations").cast("long"))


def quality_report(t: Tables) -> DataFrame:
    kept = scope.kept_matches(t).cache()
    fm = layers.gold_matches(kept)
    fb = layers.fact_ball_rows(t, kept)
    inn = t.innings.join(kept.select("match_id"), "match_id", "left_semi")

    dup_ids = fm.groupBy("match_id").count().filter(F.col("count") > 1).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("match_id_unique"))
    m_checks = fm.agg(
        F.count_if(F.col("match_id").isNull()).alias("match_id_not_null"),
        F.count_if(F.col("match_date").isNull()).alias("match_date_not_null"),
        _violates(F.col("team_1_win").isin(0, 1)).alias("team_1_win_domain"),
    ).crossJoin(dup_ids)
    b_checks = fb.agg(
        _violates(F.col("runs_total") == F.col("runs_batter") + F.col("runs_extras")).alias("runs_arithmetic"),
        _violates(F.col("over_number").between(0, 50)).alias("over_range"),
        _violates(F.col("ball_number").between(1, 25)).alias("ball_range"),
        _violates(F.col("is_legal_ball").isin(0, 1)).alias("legal_ball_domain"),
    )
    per_inn = fb.groupBy("match_id", "innings_number").agg(F.sum("is_wicket").alias("w"))
    w_checks = per_inn.agg(_violates(F.col("w") <= 10).alias("wickets_per_innings"))
    i_checks = inn.agg(_violates(F.col("total_runs").between(0, 400)).alias("innings_total_range"))

    report = (
        _checks_long(m_checks, "fact_matches", ["match_id_unique", "match_id_not_null", "match_date_not_null",
                                                "team_1_win_domain"])
        .unionByName(_checks_long(b_checks, "fact_ball", ["runs_arithmetic", "over_range", "ball_range",
                                                          "legal_ball_domain"]))
        .unionByName(_checks_long(w_checks, "fact_ball", ["wickets_per_innings"]))
        .unionByName(_checks_long(i_checks, "innings", ["innings_total_range"]))
    )
    return report.withColumn("passed", F.col("violations") == 0)


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gold-layer data quality suite: violations and pass/fail per check.

    Whether the whole run passed is appended to one lasting history.
    """
    report = materialize(quality_report(Tables(spark, folder)))
    dq_overall(report).withColumns({"run_at": F.current_timestamp(), "source": F.lit(folder)}).write.mode(
        "append").parquet(history_path(spark, "quality"))
    return report


def dq_overall(report: DataFrame) -> DataFrame:
    """One row: whether every check passed."""
    return report.agg(F.bool_and("passed").alias("passed"), F.count(F.lit(1)).alias("checks"))


def reconcile_innings(spark: SparkSession, folder: str) -> DataFrame:
    """Innings whose source totals disagree with the ball and wicket rows, or exist on one side only."""
    t = Tables(spark, folder)
    kept = scope.kept_matches(t)
    src = t.innings.join(kept.select("match_id"), "match_id", "left_semi").groupBy("match_id", "innings_number").agg(
        F.max("total_runs").alias("source_runs"), F.max("total_wickets").alias("source_wickets"))
    b = scope.balls(t, kept, ["match_id", "innings_number", "runs_total"]).groupBy("match_id", "innings_number").agg(
        F.sum("runs_total").cast("long").alias("ball_runs"))
    w = scope.dismissals(t, kept).groupBy("match_id", "innings_number").agg(F.count(F.lit(1)).alias("_w"))
    computed = b.join(w, ["match_id", "innings_number"], "left").select(
        "match_id", "innings_number", "ball_runs", F.coalesce("_w", F.lit(0)).cast("long").alias("wicket_rows"))
    j = src.join(computed, ["match_id", "innings_number"], "full")
    differs = (
        F.col("source_runs").isNull() | F.col("ball_runs").isNull()
        | (F.col("source_runs") != F.col("ball_runs")) | (F.col("source_wickets") != F.col("wicket_rows"))
    )
    return j.filter(differs).select("match_id", "innings_number", "source_runs", "ball_runs", "source_wickets",
                                    "wicket_rows")


def orphan_wickets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dismissal rows whose ball position has no delivery row (no scoping)."""
    t = Tables(spark, folder)
    # compressed files look small enough to broadcast; both sides grow with the matches, so both are sorted
    balls = t.deliveries.select(*BALL_POSITION).hint("merge")
    return t.wickets.distinct().join(balls, BALL_POSITION, "left_anti")


def anomaly_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of suspicious raw rows and of scoped matches without a winner."""
    t = Tables(spark, folder)
    m = t.matches.agg(F.count_if(F.col("overs") == 50).alias("overs_50_rows"))
    d = t.deliveries.agg(F.count_if(F.col("innings_number") > 2).alias("innings_gt_2_rows"),
                         F.count_if(F.col("ball_in_over") > 6).alias("ball_gt_6_rows"))
    k = scope.kept_matches(t).agg(F.count_if(F.col("winner").isNull()).alias("null_winner_matches"))
    return m.crossJoin(d).crossJoin(k)


def layer_row_counts(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Row count of every raw table (repeats included), ordered by table name."""
    t = Tables(spark, folder)
    parts = [t.get(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name in sorted(tables or RAW_TABLES)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


# --------------------------------------------------------------------------- feature profiling
def features_long(ft: DataFrame, names: list[str] | None = None) -> DataFrame:
    """(feature, value) rows of the model features, nulls kept."""
    names = names or features.MODEL_FEATURES
    stack = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    return ft.selectExpr(f"stack({len(names)}, {stack}) as (feature, value)")


def exact_quantiles(long: DataFrame, probs: list[float], key: str = "feature", value: str = "value") -> DataFrame:
    """Exact quantiles per key with linear interpolation between order statistics.

    Rows are counted per distinct value first, so a value that most rows share
    costs one row; the two order statistics around (n - 1) * p are the values
    whose counted range holds these positions.
    """
    vals = long.filter(F.col(value).isNotNull())
    ranked = running_totals(vals.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c")), [key], [value], ["_c"],
                            pos="_pos", step=F.round(value, 2))
    counts = vals.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    wanted = counts.select(key, "_n", F.explode(F.array(*[F.lit(p) for p in probs])).alias("p")).select(
        key, "p", ((F.col("_n") - 1) * F.col("p")).alias("_h"))
    wanted = wanted.select(key, "p", "_h", F.floor("_h").cast("long").alias("_lo"), F.ceil("_h").cast("long").alias("_hi"))

    def at(position: str, name: str) -> DataFrame:
        side = ranked.select(F.col(key).alias("_k"), F.col("_c_before").alias("_from"),
                             (F.col("_c_before") + F.col("_c")).alias("_to"), F.col(value).alias(name))
        return wanted.join(side, (F.col(key) == F.col("_k")) & (F.col(position) >= F.col("_from"))
                           & (F.col(position) < F.col("_to"))).select(key, "p", "_h", "_lo", name)

    j = at("_lo", "_v_lo").join(at("_hi", "_v_hi").select(key, "p", "_v_hi"), [key, "p"])
    q = F.col("_v_lo") + (F.col("_h") - F.col("_lo")) * (F.col("_v_hi") - F.col("_v_lo"))
    return j.select(key, "p", q.alias("q"))


def profile_features(ft: DataFrame) -> DataFrame:
    long = features_long(ft)
    base = long.groupBy("feature").agg(
        (F.count_if(F.col("value").isNull()) * 100.0 / F.count(F.lit(1))).alias("missing_pct"),
        F.countDistinct("value").alias("distinct"))
    q = exact_quantiles(long, [0.25, 0.75]).groupBy("feature").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"))
    fences = q.select("feature", "q1", "q3", (F.col("q3") - F.col("q1")).alias("_iqr"))
    outl = long.join(fences, "feature").groupBy("feature").agg(F.count_if(
        (F.col("value") < F.col("q1") - 1.5 * F.col("_iqr")) | (F.col("value") > F.col("q3") + 1.5 * F.col("_iqr"))
    ).alias("iqr_outliers"))
    return base.join(fences, "feature", "left").join(outl, "feature", "left").select(
        "feature", "missing_pct", "distinct", (F.col("distinct") <= 1).alias("zero_variance"), "q1", "q3",
        F.coalesce("iqr_outliers", F.lit(0)).cast("long").alias("iqr_outliers"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per model feature: missing %, distinct values, zero variance, quartiles and IQR outliers."""
    return profile_features(materialize(features.build_feature_table(Tables(spark, folder))))


def correlations(ft: DataFrame, names: list[str] | None = None) -> DataFrame:
    names = names or features.MODEL_FEATURES
    aggs = []
    for a in names:
        for b in names:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs.append(correlation(F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double")))
                        .alias(f"{a}|{b}"))
    wide = ft.agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', `{a}|{b}`" for a in names for b in names)
    long = wide.selectExpr(f"stack({len(names) ** 2}, {stack}) as (feature_a, feature_b, corr)")
    return long.select("feature_a", "feature_b", "corr")


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of model features (one aggregate pass)."""
    return correlations(materialize(features.build_feature_table(Tables(spark, folder))))


def feature_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-bin histogram and mean of every model feature."""
    long = materialize(features_long(features.build_feature_table(Tables(spark, folder))).filter(F.col("value").isNotNull()))
    h = equal_width_histogram(long, "value", keys=["feature"])
    return h.select("feature", "bin", "bin_lower", "count", "mean")


def dataset_card(spark: SparkSession, folder: str) -> DataFrame:
    """One-row card of the training set: rows, columns, date range and class balance."""
    ft = features.build_feature_table(Tables(spark, folder))
    return ft.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(ft.columns)).alias("columns"),
                  F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date"),
                  F.avg("team_1_win").alias("positive_share"))


# --------------------------------------------------------------------------- freshness
FRESHNESS_SLA_DAYS = {"matches": 60.0, "feed_events": 1.0, "predictions": 7.0, "match_files": 7.0}


def freshness_at(t: Tables, as_of: dt.datetime) -> DataFrame:
    latest = (
        scope.kept_matches(t).agg(F.max("match_date").cast("timestamp").alias("latest")).select(
            F.lit("matches").alias("asset"), "latest")
        .unionByName(t.feed_events.agg(F.max("received_at").alias("latest")).select(F.lit("feed_events").alias("asset"),
                                                                                 "latest"))
        .unionByName(t.predictions.agg(F.max("predicted_at").alias("latest")).select(
            F.lit("predictions").alias("asset"), "latest"))
        .unionByName(t.match_files.agg(F.max("modified_at").alias("latest")).select(
            F.lit("match_files").alias("asset"), "latest"))
    )
    sla = F.create_map(*[x for k, v in FRESHNESS_SLA_DAYS.items() for x in (F.lit(k), F.lit(v))])
    age = (F.lit(utc(as_of).timestamp()) - F.col("latest").cast("double")) / 86400.0
    out = latest.select("asset", "latest", age.alias("age_days"), sla[F.col("asset")].alias("sla_days"))
    status = F.when(F.col("latest").isNull(), "MISSING").when(F.col("age_days") <= F.col("sla_days"), "PASS").otherwise(
        "WARN")
    return out.withColumn("status", status)


def freshness(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Age of the newest data of each source against its service level (as of ``as_of``, default now)."""
    return freshness_at(Tables(spark, folder), as_of or dt.datetime.now(dt.timezone.utc))


def freshness_rollup(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One row: assets checked, assets not passing and the overall verdict."""
    f = freshness(spark, folder, as_of)
    agg = f.agg(F.count(F.lit(1)).alias("assets"), F.count_if(F.col("status") != "PASS").alias("failing"))
    return agg.withColumn("overall", F.when(F.col("failing") == 0, "PASS").otherwise("WARN"))


# --------------------------------------------------------------------------- age of written assets
WRITTEN_ASSETS = ["training_dataset", "champion_model", "drift_reports"]
ASSET_SLA_DAYS = 7.0


def newest_file(spark: SparkSession, path: str) -> DataFrame:
    """One row: when the newest file anywhere under ``path`` was changed; null without files or without the folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    try:
        found = files.load(path).select("modificationTime")  # only the listing is read, not the files
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], "modificationTime timestamp")
    return found.agg(F.max("modificationTime").alias("last_modified"))


def ages_of_assets(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    """Age of each written asset under ``root`` against its service level."""
    found = reduce(DataFrame.unionByName, [
        newest_file(spark, f"{root}/{name}").select(F.lit(name).alias("asset"), "last_modified") for name in WRITTEN_ASSETS])
    age = (F.lit(utc(as_of).timestamp()) - F.col("last_modified").cast("double")) / 86400.0
    status = F.when(F.col("last_modified").isNull(), "MISSING").when(age <= ASSET_SLA_DAYS, "PASS").otherwise("FAIL")
    return found.select("asset", "last_modified", age.alias("age_days"), F.lit(ASSET_SLA_DAYS).alias("sla_days"),
                        status.alias("status"))


def asset_ages(spark: SparkSession, folder: str, root: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Write the training data anew, as a further run under ``<root>/training_dataset``, then check all assets' ages."""
    root = root or work_dir(spark, "assets")
    features.feature_table_to(spark, folder, f"{root}/training_dataset/{uuid.uuid4().hex}")
    return ages_of_assets(spark, root, as_of or dt.datetime.now(dt.timezone.utc))


# Reference SQL (DuckDB), appended to scope.SCOPED_TABLES_SQL where it uses the scope.
RECONCILE_INNINGS_SQL = """
, src AS (SELECT match_id, innings_number, max(total_runs) AS source_runs, max(total_wickets) AS source_wickets
          FROM innings WHERE match_id IN (SELECT match_id FROM kept) GROUP BY ALL),
comp AS (
  SELECT b.match_id, b.innings_number, CAST(sum(b.runs_total) AS BIGINT) AS ball_runs,
    CAST((SELECT count(*) FROM wk w WHERE w.match_id = b.match_id AND w.innings_number = b.innings_number) AS BIGINT)
      AS wicket_rows
  FROM balls b GROUP BY ALL
)
SELECT match_id, innings_number, source_runs, ball_runs, source_wickets, wicket_rows
FROM src FULL OUTER JOIN comp USING (match_id, innings_number)
WHERE source_runs IS NULL OR ball_runs IS NULL OR source_runs <> ball_runs OR source_wickets <> wicket_rows
"""
ORPHAN_WICKETS_SQL = """
SELECT DISTINCT * FROM wickets w WHERE NOT EXISTS (
  SELECT 1 FROM deliveries d WHERE d.match_id = w.match_id AND d.innings_number = w.innings_number
    AND d."over" = w."over" AND d.ball_in_over = w.ball_in_over)
"""
ANOMALY_AUDIT_SQL = """
SELECT (SELECT count(*) FROM matches WHERE overs = 50) AS overs_50_rows,
  (SELECT count(*) FROM deliveries WHERE innings_number > 2) AS innings_gt_2_rows,
  (SELECT count(*) FROM deliveries WHERE ball_in_over > 6) AS ball_gt_6_rows,
  (SELECT count(*) FROM kept WHERE winner IS NULL) AS null_winner_matches
"""
LAYER_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in sorted(RAW_TABLES)) + " ORDER BY table_name"
FEATURES_LONG_SQL = """
, flong AS (
  SELECT 'toss_bat' AS feature, CAST(toss_bat AS DOUBLE) AS value FROM ftab
  UNION ALL SELECT 'venue_avg_1st_inns_runs', venue_avg_1st_inns_runs FROM ftab
  UNION ALL SELECT 'venue_chase_success_rate', venue_chase_success_rate FROM ftab
  UNION ALL SELECT 'h2h_advantage', h2h_advantage FROM ftab
  UNION ALL SELECT 'form_last5_diff', form_last5_diff FROM ftab
  UNION ALL SELECT 'form_last10_diff', form_last10_diff FROM ftab
  UNION ALL SELECT 'momentum_diff', momentum_diff FROM ftab
  UNION ALL SELECT 'venue_win_rate_diff', venue_win_rate_diff FROM ftab
)
"""
COLUMN_PROFILE_SQL = FEATURES_LONG_SQL + """
, q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM flong GROUP BY feature)
SELECT f.feature, 100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_pct,
  count(DISTINCT value) AS distinct, count(DISTINCT value) <= 1 AS zero_variance, any_value(q.q1) AS q1,
  any_value(q.q3) AS q3,
  count(*) FILTER (WHERE value < q.q1 - 1.5 * (q.q3 - q.q1) OR value > q.q3 + 1.5 * (q.q3 - q.q1)) AS iqr_outliers
FROM flong f JOIN q USING (feature) GROUP BY f.feature
"""
DATASET_CARD_SQL = """
SELECT count(*) AS rows, 14 AS columns, min(match_date) AS first_date, max(match_date) AS last_date,
  avg(team_1_win) AS positive_share FROM ftab
"""


def feature_table_view_sql(tail: str) -> str:
    """Reference SQL over the feature table built by its own reference SQL (as ``ftab``)."""
    return (scope.SCOPED_TABLES_SQL + features.TEAM_FORM_ROWS_SQL + ", ftab AS MATERIALIZED (" + features.FEATURE_TABLE_SQL
            + ")" + tail)
