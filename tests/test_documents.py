"""Match documents: the Spark flattening agrees with a direct reading of each
document with the json module, and landing is idempotent."""

import datetime
import json
import os

import pandas as pd
import pytest

from crease.sources import documents as docs_mod
from crease.sources.raw import Tables


def _direct(folder):
    files = pd.read_parquet(os.path.join(folder, "match_files.parquet"))
    best, quarantined = {}, 0
    for r in files.itertuples():
        doc = None
        if r.file_name.endswith(".json"):
            try:
                doc = json.loads(r.body)
            except ValueError:
                doc = None
        if not isinstance(doc, dict) or not all(doc.get(k) is not None for k in ("meta", "info", "innings")):
            quarantined += 1
            continue
        mid = r.file_name[: -len(".json")]
        if mid not in best or r.modified_at > best[mid][0]:
            best[mid] = (r.modified_at, doc)
    kept = {m: d for m, (_, d) in best.items() if d["info"].get("gender") != "female"}
    return kept, quarantined


def _balls(kept):
    for mid, d in kept.items():
        for i, inn in enumerate(d["innings"], start=1):
            for ov in inn.get("overs") or []:
                for b, dl in enumerate(ov.get("deliveries") or [], start=1):
                    yield mid, i, ov["over"], b, inn["team"], dl


@pytest.fixture(scope="module")
def direct(data_root):
    return _direct(os.path.join(data_root, "sf0.01"))


def test_header_rows(spark, sf001, direct):
    kept, _ = direct
    got = {r["match_id"]: r for r in docs_mod.json_match_header(spark, sf001).collect()}
    assert set(got) == set(kept)
    for mid, d in kept.items():
        info, row = d["info"], got[mid]
        out = info.get("outcome", {})
        by = out.get("by") or {}
        key = next(iter(by), None)
        assert str(row["match_date"]) == info["dates"][0]
        assert row["result_type"] == (out.get("result") or key)
        assert row["result_margin"] == (str(by[key]) if key else None)
        assert row["result_text"] == (f"{out.get('winner')} won by {by[key]} {key}" if key else None)
        assert row["city"] == info.get("city") and row["balls_per_over"] == info.get("balls_per_over", 6)


def test_innings_fold(spark, sf001, direct):
    kept, _ = direct
    want = {}
    for mid, i, _, _, team, dl in _balls(kept):
        w = want.setdefault((mid, i), [team, 0, 0, 0, 0, 0, 0, 0, 0])
        ex = dl.get("extras") or {}
        w[1] += dl["runs"]["total"]
        w[2] += len(dl.get("wickets") or [])
        w[3] += 0 if ex.get("wides") or ex.get("noballs") else 1
        for j, k in enumerate(["byes", "legbyes", "noballs", "wides", "penalty"]):
            w[4 + j] += ex.get(k, 0)
    for mid, d in kept.items():
        for i, inn in enumerate(d["innings"], start=1):
            want.setdefault((mid, i), [inn["team"], 0, 0, 0, 0, 0, 0, 0, 0])
    got = {(r[0], r[1]): list(r[2:]) for r in docs_mod.json_innings_fold(spark, sf001).collect()}
    assert got == want


def test_ball_and_wicket_rows(spark, sf001, direct):
    kept, _ = direct
    balls = list(_balls(kept))
    got = docs_mod.json_ball_rows(spark, sf001).collect()
    assert len(got) == len(balls)
    want_w = []
    for mid, i, ov, b, team, dl in balls:
        for w in dl.get("wickets") or []:
            names = [f["name"] if isinstance(f, dict) else f for f in w.get("fielders") or []]
            want_w.append((mid, i, ov, b, team, w["player_out"], w["kind"], "|".join(names) if names else None))
    got_w = [tuple(r) for r in docs_mod.json_wicket_rows(spark, sf001).collect()]
    assert sorted(got_w, key=str) == sorted(want_w, key=str)


def test_replacements_last_entry_wins(spark, sf001, direct):
    kept, _ = direct
    want = {}
    for mid, i, ov, b, _, dl in _balls(kept):
        rep = dl.get("replacements")
        entries = []
        for role, val in (rep or {}).items():
            for item in (val if isinstance(val, list) else [val]):
                entries.append((role, item.get("in"), item.get("out"), item.get("team")))
        if entries:
            want[(mid, i, ov, b)] = entries[-1]
    got = {tuple(r[:4]): tuple(r[4:]) for r in docs_mod.json_replacements(spark, sf001).collect()}
    assert got == want and want


def test_officials_distinct_per_role(spark, sf001, direct):
    kept, _ = direct
    want = {(m, role, n) for m, d in kept.items() for role, names in (d["info"].get("officials") or {}).items()
            for n in names}
    got = [tuple(r) for r in docs_mod.json_officials(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_landing_is_idempotent_and_quarantines(spark, sf001, direct, tmp_path):
    kept, quarantined = direct
    out = str(tmp_path / "bronze")
    first = {r["table_name"]: r["rows"] for r in docs_mod.ingest_match_files_to(spark, sf001, out).collect()}
    assert first["matches"] == len(kept) and first["quarantine"] == quarantined
    second = {r["table_name"]: r["rows"] for r in docs_mod.ingest_match_files_to(spark, sf001, out).collect()}
    assert second == first


def _file(match_id, minute, gender="male", date="2024-01-02", tail=""):
    """A made-up match document without deliveries."""
    body = json.dumps({"meta": {"revision": 1}, "info": {"dates": [date], "gender": gender, "teams": ["A", "B"]}, "innings": []})
    return f"{match_id}.json", datetime.datetime(2024, 1, 3, 0, minute), body + tail


FILES = "file_name string, modified_at timestamp, body string"


def test_text_after_the_object_and_bad_dates_are_quarantined(spark):
    files = spark.createDataFrame([_file("1", 0), _file("2", 1, tail=" {}"), _file("3", 2, tail="x"), _file("4", 3, date="soon"),
                                   _file("5", 4, tail="\n")], FILES)
    bad = docs_mod.quarantine(docs_mod.parse_files(files)).collect()
    assert sorted(r.file_name for r in bad) == ["2.json", "3.json", "4.json"]


def test_a_womens_match_stays_out_however_files_are_batched(spark, tmp_path):
    files = [_file("1", 0, gender="female"), _file("1", 5), _file("2", 1)]
    for name, batches in (("one", [files]), ("two", [files[:1], files[1:]])):
        for batch in batches:
            docs_mod.land_documents(spark, spark.createDataFrame(batch, FILES), str(tmp_path / name), keep="earliest")
        assert [r.match_id for r in spark.read.parquet(str(tmp_path / name / "matches")).collect()] == ["2"]


def test_tables_are_landed_from_documents_parsed_once(spark, odd, tmp_path, monkeypatch):
    plans, frames = [], docs_mod.bronze_frames
    monkeypatch.setattr(docs_mod, "bronze_frames", lambda docs: plans.append(docs._jdf.queryExecution().toString()) or frames(docs))
    written = docs_mod.land_documents(spark, Tables(spark, odd).match_files, str(tmp_path))
    assert written["matches"] > 0 and "from_json" not in plans[0]
