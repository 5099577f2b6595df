import json

from crease.sources.raw import Tables
from crease.streaming import settlement

EVENT = ("event_type string, match_id string, innings_number int, over int, ball_in_over int, batting_team string, "
         "runs_total int, extras_wides int, extras_noballs int, is_wicket boolean, received_at timestamp")


def readable(name, body):
    try:
        doc = json.loads(body or "")
    except ValueError:
        return None
    return doc if name.endswith(".json") and isinstance(doc, dict) and {"meta", "info", "innings"} <= set(doc) else None


def plain_settlement(events, files):
    """Both sources as dictionaries of balls, compared innings by innings."""
    docs = {}
    for name, at, body in sorted(files, key=lambda f: f[1]):
        doc = readable(name, body)
        if doc:
            docs[name[:-len(".json")]] = doc
    live = {}
    for e in sorted((e for e in events if e.event_type == "delivery"), key=lambda e: e.received_at):
        live.setdefault((e.match_id, e.innings_number), {}).setdefault((e.over, e.ball_in_over), e)
    out = set()
    for match, doc in docs.items():
        for number, innings in enumerate(doc["innings"] if doc["info"].get("gender") != "female" else [], 1):
            balls = {(o.get("over"), i): d for o in innings.get("overs") or [] for i, d in enumerate(o["deliveries"], 1)}
            legal = [d for d in balls.values() if not any((d.get("extras") or {}).get(k) for k in ("wides", "noballs"))]
            feed = live.get((match, number), {})
            out.add((match, number, "document", sum(d["runs"]["total"] for d in balls.values()),
                     sum(len(d.get("wickets") or []) for d in balls.values()), len(legal),
                     len(balls.keys() - feed.keys()), len(feed.keys() - balls.keys()),
                     sum(balls[k]["runs"]["total"] != feed[k].runs_total for k in balls.keys() & feed.keys())))
    for (match, number), balls in live.items():
        if match not in docs:
            legal = [b for b in balls.values() if not b.extras_wides and not b.extras_noballs]
            runs = [b.runs_total for b in balls.values() if b.runs_total is not None]
            out.add((match, number, "feed", sum(runs) if runs else None, sum(bool(b.is_wicket) for b in balls.values()),
                     len(legal), None, None, None))
    return out


def test_settled_innings_match_a_plain_version(spark, odd, sf001):
    for folder in (odd, sf001):
        t = Tables(spark, folder)
        want = plain_settlement(t.feed_events.collect(), [tuple(f) for f in t.match_files.collect()])
        got = [tuple(r) for r in settlement.settle_feed(spark, folder).collect()]
        assert len(got) == len(want) and set(got) == want


def test_mistakes_of_the_feed_are_counted(spark):
    # a made-up innings of three balls; the feed has the first wrong, misses the second and adds one without a position
    def doc(gender):
        return json.dumps({"meta": {}, "info": {"gender": gender}, "innings": [{"team": "A", "overs": [
            {"over": 0, "deliveries": [{"runs": {"total": r}} for r in (1, 2, 3)]}]}]})

    files = spark.createDataFrame([("m.json", doc("male")), ("w.json", doc("female"))], "file_name string, body string")
    files = files.selectExpr("file_name", "timestamp'2024-01-02' AS modified_at", "body")
    balls = [("m", 1, 0, 1, 4), ("m", 1, 0, 1, 4), ("m", 1, 0, 3, 3), ("m", 1, 0, None, 6), ("m", 2, 0, 1, 1),
             ("w", 1, 0, 1, 1), ("x", None, 0, 1, 5)]
    events = spark.createDataFrame([("delivery", m, i, o, b, "A", r, None, None, False, None) for m, i, o, b, r in balls],
                                   EVENT)
    assert {tuple(r) for r in settlement.settled_innings(events, files).collect()} == {
        ("m", 1, "document", 6, 0, 3, 1, 1, 1), ("x", None, "feed", 5, 0, 1, None, None, None)}
