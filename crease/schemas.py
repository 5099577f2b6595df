"""Declared schemas and primary keys of the raw (landing) tables.

Schemas are declared, never inferred: inference costs an extra pass and is not
stable on sparse columns.  ``match_id`` is always text.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_DDL = {
    "matches": (
        "match_id STRING, data_version STRING, created STRING, revision INT, match_date DATE, "
        "season STRING, event_name STRING, event_match_number INT, match_type STRING, "
        "match_type_number INT, gender STRING, team_type STRING, venue STRING, city STRING, "
        "overs INT, balls_per_over INT, toss_winner STRING, toss_decision STRING, winner STRING, "
        "result_type STRING, result_margin STRING, result_text STRING, method STRING"
    ),
    "match_teams": "match_id STRING, team STRING",
    "innings": (
        "match_id STRING, innings_number INT, team STRING, total_runs INT, total_wickets INT, "
        "total_balls INT, extras_byes INT, extras_legbyes INT, extras_noballs INT, "
        "extras_wides INT, extras_penalty INT"
    ),
    "deliveries": (
        "match_id STRING, innings_number INT, `over` INT, ball_in_over INT, batting_team STRING, "
        "batter STRING, bowler STRING, non_striker STRING, runs_batter INT, runs_extras INT, "
        "runs_total INT, extras_byes INT, extras_legbyes INT, extras_noballs INT, "
        "extras_wides INT, extras_penalty INT, review_by STRING, review_batter STRING, "
        "review_decision STRING, review_type STRING, replacement_role STRING, "
        "replacement_team STRING, replacement_in STRING, replacement_out STRING"
    ),
    "wickets": (
        "match_id STRING, innings_number INT, `over` INT, ball_in_over INT, batting_team STRING, "
        "player_out STRING, kind STRING, fielders STRING"
    ),
    "powerplays": (
        "match_id STRING, innings_number INT, powerplay_type STRING, from_over DOUBLE, to_over DOUBLE"
    ),
    "officials": "match_id STRING, official_role STRING, official_name STRING",
    "player_of_match": "match_id STRING, player STRING",
    "team_aliases": "alias STRING, canonical STRING",
    "venue_aliases": "alias STRING, canonical STRING",
    "predictions": (
        "prediction_id BIGINT, match_id STRING, team_1 STRING, team_2 STRING, venue STRING, "
        "predicted_at TIMESTAMP, model_version STRING, prob_team_1 DOUBLE"
    ),
    "questions": "question_id BIGINT, asked_at TIMESTAMP, text STRING",
    "match_files": "file_name STRING, modified_at TIMESTAMP, body STRING",
    "feed_events": (
        "event_type STRING, match_id STRING, innings_number INT, `over` INT, ball_in_over INT, "
        "batting_team STRING, batter STRING, bowler STRING, runs_batter INT, runs_extras INT, "
        "runs_total INT, extras_wides INT, extras_noballs INT, is_wicket BOOLEAN, "
        "wicket_player_out STRING, wicket_kind STRING, `timestamp` TIMESTAMP, received_at TIMESTAMP"
    ),
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# Primary keys of the landed event tables.
PRIMARY_KEYS = {
    "matches": ["match_id"],
    "match_teams": ["match_id", "team"],
    "innings": ["match_id", "innings_number", "team"],
    "deliveries": ["match_id", "innings_number", "over", "ball_in_over", "batter", "bowler"],
    "wickets": ["match_id", "innings_number", "over", "ball_in_over", "player_out"],
    "powerplays": ["match_id", "innings_number", "powerplay_type"],
    "officials": ["match_id", "official_role", "official_name"],
    "player_of_match": ["match_id", "player"],
}

# A ball is identified by its position and the two players (rows equal on
# these columns are copies of one another).
BALL_KEY = ["match_id", "innings_number", "over", "ball_in_over", "batter", "bowler"]
# Position of a ball inside a match; dismissals are attached by it.
BALL_POSITION = ["match_id", "innings_number", "over", "ball_in_over"]


def schema(name: str) -> StructType:
    """Declared schema of a raw table."""
    return StructType.fromDDL(RAW_DDL[name])
