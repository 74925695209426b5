"""Entity joins shared by listings, reports and checks.

All are fact-to-dimension equi-joins.  Spark picks the algorithm: AQE turns
a join into a broadcast only when the measured side is under
``spark.sql.autoBroadcastJoinThreshold``, and keeps a shuffle join beyond it,
so no side is broadcast on faith.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import birth_year, folded
from ..model import Tables
from ..operators import only_keys


def players_with_club(db: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Every player (of ``keys``, if given), plus the name, stored age and competition of the player's club."""
    clubs = db.clubs.select(
        F.col("club_id").alias("current_club_id"),
        F.col("name").alias("club_name"),
        F.col("average_age").alias("club_average_age"),
        F.col("competition_id").alias("club_competition_id"),
    )
    return only_keys(db.players, keys, "player_id").join(clubs, "current_club_id", "left")


def games_with_clubs(db: Tables) -> DataFrame:
    """Games whose home and away clubs are both stored, with both names."""
    home = db.clubs.select(F.col("club_id").alias("home_club_id"), F.col("name").alias("home_club"))
    away = db.clubs.select(F.col("club_id").alias("away_club_id"), F.col("name").alias("away_club"))
    g = db.games.join(home, "home_club_id", "inner").join(away, "away_club_id", "inner")
    return g.select(
        "game_id",
        "home_club_id",
        "away_club_id",
        "home_club",
        "away_club",
        "season",
        "date",
        "home_club_goals",
        "away_club_goals",
        "stadium",
        "attendance",
        "competition_id",
    )


def transfers_with_player(db: Tables) -> DataFrame:
    """Every transfer with its player's citizenship, birth date and year, position and image."""
    p = db.players.select(
        "player_id", "country_of_citizenship", "date_of_birth", "position", "image_url"
    )
    return db.transfers.join(p, "player_id", "left").withColumn("birth_year", birth_year("date_of_birth"))


def competition_lookup(competitions: DataFrame) -> DataFrame:
    """One competition per id ignoring case and accents: the smallest id by code points."""
    c = competitions.filter(F.col("competition_id").isNotNull())
    keyed = c.withColumn("_k", folded("competition_id"))
    best = keyed.groupBy("_k").agg(
        F.min_by(
            F.struct("competition_id", "competition_name", "country_name", "competition_type", "competition_sub_type"),
            F.col("competition_id"),
        ).alias("c")
    )
    return best.select("_k", "c.*")


def clubs_with_competition(db: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Every club (of ``keys``, if given) with its competition's name, country, type and sub-type."""
    comp = competition_lookup(db.competitions).select(
        "_k",
        F.col("competition_name"),
        F.col("country_name"),
        F.col("competition_type"),
        F.col("competition_sub_type"),
    )
    clubs = only_keys(db.clubs, keys, "club_id").withColumn("_k", folded("competition_id"))
    return clubs.join(comp, "_k", "left").drop("_k")
