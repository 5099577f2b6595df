import datetime as dt

from crease.sources import csv_dump


def test_loads_whole_lines_and_sets_broken_ones_aside(spark, tmp_path):
    """Made-up lines: quoted commas, quotes and line breaks, an empty text, and six kinds of fault."""
    dump, bronze = tmp_path / "dump", str(tmp_path / "bronze")
    dump.mkdir()
    (dump / "match_teams.csv").write_text(
        'match_id,team\n1," A, ""x""\nB "\n1,""\n2,\n2,Ö\n2,Ö\n?\n3,a,b\n', encoding="utf-8")
    (dump / "innings.csv").write_text(
        "match_id,innings_number,team,total_runs,total_wickets,total_balls,extras_byes,extras_legbyes,extras_noballs,"
        "extras_wides,extras_penalty\n1,1,A,150,7,120,,0,0,0,0\n1,2,B,1x,7,120,0,0,0,0,0\n1,2,B,1.5,7,120,0,0,0,0,0\n")
    (dump / "matches.csv").write_text(
        ",".join(csv_dump.schema("matches").names) + "\n" + "1,,,1,2020-02-29" + "," * 18 + "\n2,,,1,2020-02-30" + "," * 18 + "\n")
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in csv_dump.load_dump_to(spark, str(dump), bronze).collect()}
    assert {name for name, _ in profile} == {"match_teams", "innings", "matches"}
    assert profile["match_teams", "team"] == (5, 2, 3, 2) and profile["match_teams", "match_id"] == (5, 2, 5, 2)
    assert profile["innings", "total_runs"] == (1, 2, 1, 1) and profile["innings", "extras_byes"] == (1, 2, 0, 0)
    assert profile["matches", "match_date"] == (1, 1, 1, 1)
    teams = spark.read.parquet(f"{bronze}/match_teams").collect()
    assert sorted((r.match_id, r.team or "-") for r in teams) == [("1", ' A, "x"\nB '), ("1", "-"), ("2", "-"), ("2", "Ö"), ("2", "Ö")]
    assert [r.match_date for r in spark.read.parquet(f"{bronze}/matches").collect()] == [dt.date(2020, 2, 29)]
    broken = spark.read.parquet(f"{bronze}/broken_lines")
    assert {r.line for r in broken.where("table_name = 'match_teams'").collect()} == {"?", "3,a,b"}
    assert broken.count() == 5
