"""League tables from games, and players' careers from transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import folded
from .joins import competition_lookup

TALLIES = ["played", "wins", "draws", "losses", "goals_for", "goals_against"]


def league_tables(games: DataFrame, competitions: DataFrame) -> DataFrame:
    """The final table of every domestic league and season, with points and positions.

    A game counts when its season, both scores and two different clubs are
    known.  Games are summed per club under their own competition text first,
    so the collated match to the stored competition sees one row per club and
    season rather than one per game.
    """
    home, away = F.col("home_club_goals"), F.col("away_club_goals")
    counted = games.filter(
        F.col("season").isNotNull() & home.isNotNull() & away.isNotNull() & (F.col("home_club_id") != F.col("away_club_id"))
    )
    sides = counted.select(
        F.col("competition_id").alias("_written"),
        "season",
        F.inline(
            F.array(
                F.struct(F.col("home_club_id").alias("club_id"), home.alias("own"), away.alias("other")),
                F.struct(F.col("away_club_id").alias("club_id"), away.alias("own"), home.alias("other")),
            )
        ),
    )
    per_text = sides.groupBy("_written", "season", "club_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") == F.col("other")).alias("draws"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.sum("own").alias("goals_for"),
        F.sum("other").alias("goals_against"),
    )
    leagues = competition_lookup(competitions).filter(F.col("competition_type") == "domestic_league")
    totals = (
        per_text.withColumn("_k", folded("_written"))
        .join(leagues.select("_k", "competition_id"), "_k")
        .groupBy("competition_id", "season", "club_id")
        .agg(*[F.sum(c).alias(c) for c in TALLIES])
        .withColumn("points", 3 * F.col("wins") + F.col("draws"))
    )
    standing = Window.partitionBy("competition_id", "season").orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"), F.asc("club_id")
    )
    return totals.select("competition_id", "season", "club_id", F.row_number().over(standing).alias("position"), *TALLIES, "points")


def career_stays(transfers: DataFrame) -> DataFrame:
    """Every dated transfer of a known player as the start of a stay at its destination club.

    ``unbroken`` tells whether the next transfer leaves from the club this one
    went to.  Only the six narrow columns are shuffled, once, by player.
    """
    moves = transfers.filter(F.col("player_id").isNotNull() & F.col("transfer_date").isNotNull()).select(
        "player_id", "transfer_id", F.col("to_club_id").alias("club_id"), F.col("transfer_date").alias("start_date"), "from_club_id"
    )
    career = Window.partitionBy("player_id").orderBy("start_date", "transfer_id")
    stays = moves.withColumns(
        {
            "stay": F.row_number().over(career).cast("long"),
            "end_date": F.lead("start_date").over(career),
            "_next_from": F.lead("from_club_id").over(career),
        }
    )
    return stays.select(
        "player_id",
        "stay",
        "transfer_id",
        "club_id",
        "start_date",
        "end_date",
        F.datediff("end_date", "start_date").alias("days"),
        (F.col("_next_from") == F.col("club_id")).alias("unbroken"),
    )
