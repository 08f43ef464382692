"""Baseball vocabulary as column expressions.

Event names are matched exactly (case-sensitive); a null event counts nowhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plate-appearance results that count as hits.
HIT_EVENTS = ("single", "double", "triple", "home_run")
# Results that put the batter on base by walk: plain and hit-by-pitch walks.
WALK_EVENTS = ("walk", "hit_by_pitch")
# The strikeout result, matched exactly.
STRIKEOUT_EVENT = "strikeout"
# Results that count as an official at-bat: the hits plus these outs.
AT_BAT_EVENTS = HIT_EVENTS + ("strikeout", "field_out", "force_out", "grounded_into_double_play")
# Bases gained per hit: single 1, double 2, triple 3, home run 4.
TOTAL_BASES = (("single", 1), ("double", 2), ("triple", 3), ("home_run", 4))

TOP, BOT = "Top", "Bot"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_in(events: str | Column, values: tuple[str, ...]) -> Column:
    """1 when ``events`` is one of ``values``, else 0 (a null event gives 0)."""
    return F.when(_col(events).isin(*values), F.lit(1)).otherwise(F.lit(0))


def is_hit(events: str | Column = "events") -> Column:
    return is_in(events, HIT_EVENTS)


def is_walk(events: str | Column = "events") -> Column:
    return is_in(events, WALK_EVENTS)


def is_strikeout(events: str | Column = "events") -> Column:
    return is_in(events, (STRIKEOUT_EVENT,))


def is_at_bat(events: str | Column = "events") -> Column:
    return is_in(events, AT_BAT_EVENTS)


def is_plate_appearance(events: str | Column = "events") -> Column:
    return F.when(_col(events).isNotNull(), F.lit(1)).otherwise(F.lit(0))


def total_bases(events: str | Column = "events") -> Column:
    e = _col(events)
    expr = F.lit(0)
    for name, bases in reversed(TOTAL_BASES):
        expr = F.when(e == name, F.lit(bases)).otherwise(expr)
    return F.when(e.isNull(), F.lit(0)).otherwise(expr)


def batting_team(topbot: str | Column = "inning_topbot", home: str | Column = "home_team",
                 away: str | Column = "away_team") -> Column:
    """Away club bats in the top half, the home club otherwise."""
    return F.when(_col(topbot) == TOP, _col(away)).otherwise(_col(home))


def fielding_team(topbot: str | Column = "inning_topbot", home: str | Column = "home_team",
                  away: str | Column = "away_team") -> Column:
    return F.when(_col(topbot) == TOP, _col(home)).otherwise(_col(away))


def is_home_batting(topbot: str | Column = "inning_topbot") -> Column:
    return F.when(_col(topbot) == BOT, F.lit(1)).otherwise(F.lit(0))


def half_inning_name(topbot: str | Column = "inning_topbot", inning_suffix: str = "_1st") -> Column:
    """``Top`` -> ``Top_1st``; null stays null."""
    return F.concat(_col(topbot), F.lit(inning_suffix))


def leading_half(text: str | Column) -> Column:
    """Extract a leading ``Top`` or ``Bot`` from free text; no match is null."""
    return F.nullif(F.regexp_extract(_col(text), r"^(Top|Bot)", 1), F.lit(""))


def season_of(date: str | Column = "game_date") -> Column:
    return F.year(_col(date))


def line_counts(events: str | Column = "events") -> dict[str, Column]:
    """Per-pitch 0/1 contributions to a batting line."""
    return {
        "hits": is_hit(events),
        "walks": is_walk(events),
        "strikeouts": is_strikeout(events),
        "at_bats": is_at_bat(events),
        "plate_appearances": is_plate_appearance(events),
        "total_bases": total_bases(events),
    }
