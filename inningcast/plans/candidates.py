"""Candidate features of a half-inning: line-up form, game-time weather, park and weather effects on the model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import events as ev
from ..operators import pitches as op
from ..operators import windows as win
from ..sources import payloads as pl
from ..sources.tables import read_table
from .form import BATTING_COUNTS
from .lines import BATTER_DAILY_LINES_SQL
from .schedule import clean_snapshot, latest_snapshots

HOURLY = {"temperature": "temperature_2m", "humidity": "relative_humidity_2m", "pressure": "pressure_msl",
          "wind_speed": "windspeed_10m", "wind_dir": "winddirection_10m"}


# Line-up form -----------------------------------------------------------------

def leading_batters(pitches: DataFrame, n: int = 3) -> DataFrame:
    """(game_pk, inning_topbot, half_date, batters): the first ``n`` distinct batters of each first-inning half."""
    each = (op.first_inning(pitches).groupBy("game_pk", "inning_topbot", "batter")
            .agg(F.min("pitch_seq").alias("first"), F.min("game_date").alias("half_date")))
    return (each.groupBy("game_pk", "inning_topbot")
            .agg(F.min("half_date").alias("half_date"), F.array_sort(F.collect_list(F.struct("first", "batter"))).alias("order"))
            .select("game_pk", "inning_topbot", "half_date", F.slice("order.batter", 1, n).alias("batters")))


def lineup_form(pitches: DataFrame, batters: int = 3, days: int = 5) -> DataFrame:
    """Summed batting of each half's first batters over their latest ``days`` dates before the half's own.

    A batter's dates count with all games and innings.  One who has none yet adds nothing.
    """
    daily = session.materialise(op.batter_daily_lines(pitches), "batter_days")
    sums = {f"{c}_sum": win.sum_of(c, -(days - 1), 0) for c in BATTING_COUNTS}
    form = win.bounded_frame(daily, ["batter"], ["game_date"], win.month_chunk("game_date"), days - 1, sums)
    halves = session.materialise(leading_batters(pitches, batters), "leading_batters")
    asked = halves.select("game_pk", "inning_topbot", "half_date", F.explode("batters").alias("batter"))
    found = win.asof_last(asked, form, ["batter"], ["game_pk", "inning_topbot"], "half_date", "game_date", [], list(sums), out="form")
    total = found.groupBy("game_pk", "inning_topbot").agg(
        *[F.coalesce(F.sum(f"form.{c}_sum"), F.lit(0)).cast("bigint").alias(c) for c in BATTING_COUNTS])
    ratio = lambda a, b: F.try_divide(a.cast("double"), F.col(b).cast("double"))
    return total.select("game_pk", "inning_topbot", ratio(F.col("hits") + F.col("walks"), "plate_appearances").alias("top3_obp"),
                        ratio(F.col("total_bases"), "at_bats").alias("top3_slg"),
                        ratio(F.col("strikeouts"), "plate_appearances").alias("top3_k_rate"),
                        F.col("plate_appearances").alias("top3_pa"))


def lineup_form_by_half(spark: SparkSession, root: str) -> DataFrame:
    """Recent form of the first three batters of every first-inning half, from earlier dates only."""
    return lineup_form(read_table(spark, root, "pitches"))


# Weather at the first pitch -----------------------------------------------------

def weather_answers(forecasts: DataFrame, responses: DataFrame) -> DataFrame:
    """Usable weather answers of both services; of two fetched at once the forecast ranks higher."""
    columns = ["park_id", "request_date", "fetched_at", "body"]
    ok = F.col("status_code") == 200
    a = forecasts.filter(ok).select(*columns, F.lit(1).alias("rank"), F.col("forecast_id").alias("id"))
    b = (responses.filter(ok & (F.col("endpoint") == pl.WEATHER_ENDPOINT))
         .select(*columns, F.lit(0).alias("rank"), F.col("response_id").alias("id")))
    return a.unionByName(b)


def at_hour(body: str | Column, moment: str | Column) -> dict[str, Column]:
    """Hourly values of a weather answer for the hour that ``moment`` lies in.

    A body that is no JSON, a missing hour and a null entry give null.
    """
    body = F.col(body) if isinstance(body, str) else body
    hourly = F.from_json(F.when(pl.is_valid_json(body), body), pl.WEATHER_SCHEMA).getField("hourly")
    hour = F.date_format(F.date_trunc("hour", F.col(moment) if isinstance(moment, str) else moment), "yyyy-MM-dd'T'HH:mm")
    place = F.array_position(hourly.getField("time"), hour).cast("int") - 1
    return {name: F.get(hourly.getField(field), place) for name, field in HOURLY.items()}


def game_weather(games: DataFrame, answers: DataFrame) -> DataFrame:
    """The weather known before each game's start, at its park and hour.

    ``games`` has game_id, park_id and game_datetime.  Only the latest answer
    fetched before the start counts; an older one never fills its gaps.
    """
    g = games.withColumn("request_date", F.to_date("game_datetime"))
    known = (g.join(answers, ["park_id", "request_date"]).filter(F.col("fetched_at") < F.col("game_datetime"))
             .groupBy("game_id").agg(F.max_by("body", F.struct("fetched_at", "rank", "id")).alias("body")))
    return (games.join(known, "game_id", "left")
            .select(*games.columns, *[c.alias(n) for n, c in at_hour("body", "game_datetime").items()]))


def slate_game_weather(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Weather at the first pitch for both halves of every game with announced starters, or of one date's games."""
    games = clean_snapshot(latest_snapshots(read_table(spark, root, "schedule")))
    games = games.filter(F.col("home_probable_pitcher").isNotNull() & F.col("away_probable_pitcher").isNotNull())
    if day is not None:
        games = games.filter(F.col("game_date") == F.lit(day))
    games = games.select("game_id", "game_date", F.col("venue_id").alias("park_id"), "game_datetime")
    answers = weather_answers(read_table(spark, root, "weather_forecasts"), read_table(spark, root, "api_responses"))
    return (game_weather(games, answers)
            .select("game_id", F.explode(F.array(F.lit(ev.TOP), F.lit(ev.BOT))).alias("inning_topbot"),
                    "game_date", "park_id", *HOURLY))


# Reference SQL (DuckDB dialect) for the tests.

LINEUP_FORM_BY_HALF_SQL = f"""
WITH d AS ({BATTER_DAILY_LINES_SQL}),
b AS (SELECT game_pk, inning_topbot, batter, min(pitch_seq) AS s FROM pitches WHERE inning = 1 GROUP BY ALL),
h AS (SELECT game_pk, inning_topbot, min(game_date) AS day FROM pitches WHERE inning = 1 GROUP BY ALL),
t AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY game_pk, inning_topbot ORDER BY s) <= 3),
f AS (SELECT t.game_pk, t.inning_topbot, d.* FROM t JOIN h USING (game_pk, inning_topbot)
  JOIN d ON d.batter = t.batter AND d.game_date < h.day
  QUALIFY row_number() OVER (PARTITION BY t.game_pk, t.inning_topbot, t.batter ORDER BY d.game_date DESC) <= 5),
s AS (SELECT game_pk, inning_topbot, sum(hits) AS h, sum(walks) AS w, sum(strikeouts) AS k, sum(at_bats) AS ab,
    sum(plate_appearances) AS pa, sum(total_bases) AS tb FROM f GROUP BY ALL)
SELECT h.game_pk, h.inning_topbot, (s.h + w) / nullif(pa, 0) AS top3_obp, tb / nullif(ab, 0) AS top3_slg,
  k / nullif(pa, 0) AS top3_k_rate, coalesce(pa, 0)::BIGINT AS top3_pa
FROM h LEFT JOIN s USING (game_pk, inning_topbot)
"""

_ENTRY = ("TRY_CAST(list_extract(CAST(j->'hourly'->'{f}' AS JSON[]), nullif(list_position(CAST(j->'hourly'->'time' AS VARCHAR[]), hour), 0)) "
          "AS DOUBLE) AS {n}")
SLATE_GAME_WEATHER_SQL = f"""
WITH g AS (SELECT * FROM schedule QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1),
k AS (SELECT * FROM g WHERE trim(coalesce(home_probable_pitcher, '')) <> '' AND trim(coalesce(away_probable_pitcher, '')) <> ''),
a AS (SELECT park_id, request_date, fetched_at, body, 1 AS r, forecast_id AS id FROM weather_forecasts WHERE status_code = 200
  UNION ALL SELECT park_id, request_date, fetched_at, body, 0, response_id FROM api_responses
  WHERE status_code = 200 AND endpoint = 'weather'),
m AS (SELECT k.game_id, CASE WHEN json_valid(a.body) THEN a.body::JSON END AS j FROM k
  JOIN a ON a.park_id = k.venue_id AND a.request_date = k.game_datetime::DATE AND a.fetched_at < k.game_datetime
  QUALIFY row_number() OVER (PARTITION BY k.game_id ORDER BY a.fetched_at DESC, r DESC, id DESC) = 1),
w AS (SELECT k.*, m.j, strftime(date_trunc('hour', k.game_datetime), '%Y-%m-%dT%H:%M') AS hour FROM k LEFT JOIN m USING (game_id))
SELECT game_id, h.t AS inning_topbot, game_date, venue_id AS park_id, {", ".join(_ENTRY.format(f=f, n=n) for n, f in HOURLY.items())}
FROM w, (VALUES ('Top'), ('Bot')) h(t)
"""
