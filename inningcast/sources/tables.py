"""Declared schemas of the landed tables and a reader that applies them.

Reading with a declared schema keeps column types stable across landings and
lets Parquet prune columns and push filters without schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PITCHES = _schema(
    ("pitch_seq", _L), ("game_pk", _L), ("game_date", _DATE), ("game_year", _I),
    ("inning", _I), ("inning_topbot", _S), ("outs_when_up", _I), ("at_bat_number", _I),
    ("pitch_number", _I), ("pitcher", _L), ("batter", _L), ("home_team", _S),
    ("away_team", _S), ("pitch_type", _S), ("release_speed", _D), ("release_spin_rate", _I),
    ("release_extension", _D), ("pfx_x", _D), ("pfx_z", _D), ("plate_x", _D), ("plate_z", _D),
    ("launch_speed", _D), ("launch_angle", _I), ("description", _S), ("events", _S),
    ("des", _S), ("bat_score", _I), ("post_bat_score", _I), ("runs", _I), ("loaded_at", _TS),
)

SCHEDULE = _schema(
    ("game_id", _L), ("game_date", _DATE), ("game_datetime", _TS), ("status", _S),
    ("home_id", _I), ("away_id", _I), ("home_name", _S), ("away_name", _S),
    ("home_probable_pitcher", _S), ("away_probable_pitcher", _S), ("venue_id", _I),
    ("doubleheader", _S), ("fetched_at", _TS), ("linescore", _S),
)

PLAYERS = _schema(
    ("key_mlbam", _L), ("key_fangraphs", _L), ("name_first", _S), ("name_last", _S),
    ("throws", _S), ("bats", _S), ("primary_position", _S), ("birth_date", _DATE),
    ("mlb_played_first", _I),
)

PITCHER_SEASONS = _schema(
    ("idfg", _L), ("season", _I), ("name", _S), ("team", _S), ("g", _I), ("ip", _D),
    ("era", _D), ("whip", _D), ("fip", _D), ("k_9", _D), ("bb_9", _D), ("xfip", _D),
    ("csw_pct", _D), ("xera", _D),
)

API_RESPONSES = _schema(
    ("response_id", _L), ("endpoint", _S), ("player_id", _L), ("team_id", _I), ("park_id", _I),
    ("season", _I), ("request_date", _DATE), ("fetched_at", _TS), ("status_code", _I),
    ("body", _S),
)

TEAMS = _schema(
    ("team_id", _I), ("code", _S), ("name", _S), ("short_name", _S), ("league", _S),
    ("division", _S), ("park_id", _I),
)

TEAM_ALIASES = _schema(("alias", _S), ("code", _S))

BALLPARKS = _schema(
    ("park_id", _I), ("name", _S), ("team_code", _S), ("latitude", _D), ("longitude", _D),
    ("elevation_m", _I), ("run_factor", _D), ("hr_factor", _D), ("roof", _S),
)

NAME_OVERRIDES = _schema(("name", _S), ("pitcher", _L))

WEATHER_FORECASTS = _schema(
    ("forecast_id", _L), ("park_id", _I), ("request_date", _DATE), ("fetched_at", _TS),
    ("status_code", _I), ("body", _S),
)

WATCH_LIST = _schema(("entry_id", _L), ("game_date", _DATE), ("away_club", _S), ("home_club", _S))

PITCH_LANDINGS = _schema(
    ("pitch_seq", _L), ("landing_day", _DATE), ("game_pk", _L), ("game_date", _DATE), ("inning", _I),
    ("inning_topbot", _S), ("pitcher", _L), ("batter", _L), ("events", _S), ("runs", _I),
)

SCHEMAS: dict[str, T.StructType] = {
    "pitches": PITCHES,
    "schedule": SCHEDULE,
    "players": PLAYERS,
    "pitcher_seasons": PITCHER_SEASONS,
    "api_responses": API_RESPONSES,
    "teams": TEAMS,
    "team_aliases": TEAM_ALIASES,
    "ballparks": BALLPARKS,
    "name_overrides": NAME_OVERRIDES,
    "weather_forecasts": WEATHER_FORECASTS,
    "watch_list": WATCH_LIST,
    "pitch_landings": PITCH_LANDINGS,
}

# Reference tables of fixed size (thirty clubs, their parks and aliases, a
# hand-kept override list).  Only these are ever broadcast without a check.
FIXED_SIZE_TABLES = frozenset({"teams", "team_aliases", "ballparks", "name_overrides"})


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(root, name))


class Tables:
    """Lazy accessors for the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
