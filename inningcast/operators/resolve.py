"""Resolve names as published (clubs, announced pitchers) to ids.

All lookups are joins.  The alias, team and override tables have a fixed size
(thirty clubs, a hand-kept list) and are broadcast; the player register grows
with the data, so it is first reduced to one row per name and then joined
with whatever strategy the planner picks from its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx


def alias_table(aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per normalised alias: its club code and team id."""
    a = (aliases.select(F.lower(tx.strip_all("alias")).alias("_key"), "code")
         .groupBy("_key").agg(F.min("code").alias("code")))
    return a.join(F.broadcast(teams.select("code", "team_id")), "code", "left")


def resolve_club(df: DataFrame, name_col: str, aliases: DataFrame, teams: DataFrame,
                 code_out: str = "code", id_out: str = "team_id") -> DataFrame:
    """Add the club code and id for a club name, matched trimmed and case-insensitive."""
    a = alias_table(aliases, teams).select(
        "_key", F.col("code").alias(code_out), F.col("team_id").alias(id_out))
    return (df.withColumn("_key", F.lower(tx.strip_all(name_col)))
            .join(F.broadcast(a), "_key", "left").drop("_key"))


def closest_club(name: str | Column, aliases: DataFrame) -> Column:
    """The club that a typed name most likely means, as a struct (code, match).

    Names are compared trimmed, with single spaces and in lower case, by the fewest
    characters to insert, delete or replace.  Two changes are allowed, one in names of
    up to five characters.  match is blank, unknown, ambiguous (the nearest aliases
    are several clubs'), exact or close; only the last two have a code.  The alias
    table has a fixed size, so its rows become part of the expression.
    """
    name = F.col(name) if isinstance(name, str) else name
    rows = aliases.select(tx.normalise_name("alias").alias("name"), "code").distinct().collect()
    known = F.array(*[F.struct(F.lit(r["name"]).alias("name"), F.lit(r["code"]).alias("code")) for r in rows])
    typed, trimmed = tx.normalise_name(name), tx.blank_to_null(name)
    away = F.filter(F.transform(known, lambda a: F.struct(F.levenshtein(typed, a.getField("name"), 2).alias("distance"),
                                                          a.getField("code").alias("code"))),
                    lambda a: a.distance.between(0, F.when(F.length(trimmed) <= 5, 1).otherwise(2)))
    nearest = F.array_min(away.getField("distance"))
    codes = F.array_distinct(F.filter(away, lambda a: a.distance == nearest).getField("code"))
    match = (F.when(trimmed.isNull(), "blank").when(F.size(away) == 0, "unknown").when(F.size(codes) > 1, "ambiguous")
             .when(nearest == 0, "exact").otherwise("close"))
    return F.struct(F.when(match.isin("exact", "close"), F.get(codes, F.lit(0))).alias("code"), match.alias("match"))


def register_by_name(players: DataFrame) -> DataFrame:
    """The register reduced to one row per lower-cased (last, first) name,
    keeping the smallest player id."""
    return (players
            .groupBy(F.lower("name_last").alias("_last"), F.lower("name_first").alias("_first"))
            .agg(F.min("key_mlbam").alias("_reg_id")))


def resolve_pitcher(df: DataFrame, name_col: str, overrides: DataFrame, players: DataFrame,
                    id_out: str = "pitcher", source_out: str | None = "source",
                    norm_out: str | None = None) -> DataFrame:
    """Resolve an announced name: the override list first (normalised name
    equals the list's name), else the register by last and first name (last
    token is the surname), smallest id on ties.  No match gives null."""
    norm = tx.normalise_name(name_col)
    last, first = tx.split_last_first(F.col("_norm"))
    ov = F.broadcast(overrides.select(F.col("name").alias("_norm"), F.col("pitcher").alias("_ov_id")))
    d = (df.withColumn("_norm", norm)
         .join(ov, "_norm", "left")
         .withColumn("_last", last).withColumn("_first", first)
         .join(register_by_name(players), ["_last", "_first"], "left"))
    resolved = F.coalesce("_ov_id", "_reg_id")
    out = d.withColumn(id_out, resolved)
    if source_out:
        out = out.withColumn(source_out, F.when(F.col("_ov_id").isNotNull(), F.lit("override"))
                             .when(F.col("_reg_id").isNotNull(), F.lit("register")))
    if norm_out:
        out = out.withColumn(norm_out, F.col("_norm"))
    return out.drop("_norm", "_ov_id", "_last", "_first", "_reg_id")


def crosswalk(players: DataFrame) -> DataFrame:
    """League id to statistics-site id, one row per league id."""
    return players.groupBy(F.col("key_mlbam").alias("pitcher")).agg(
        F.max("key_fangraphs").alias("idfg"))


def blank(c: str | Column) -> Column:
    return tx.blank_to_null(c).isNull()
