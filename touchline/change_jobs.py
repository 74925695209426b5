"""Runnable change-set jobs over a data folder's edit logs.

Each job reads the stored tables and an edit log, applies the changes with
:mod:`touchline.plans.changes`, writes every changed table (plus rejects)
to a new folder as one unit, and returns the per-change outcome read back
from that folder.  Inputs are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import model
from .plans import changes
from .session import new_output_dir, progress_dir
from .sources import commit_tables


def _db(spark: SparkSession, root: str) -> model.Tables:
    return model.load_tables(spark, root)


def _edits(spark: SparkSession, root: str, name: str) -> DataFrame:
    return model.read_table(spark, root, name)


def write_change(spark: SparkSession, name: str, tables: dict[str, DataFrame], outcome: DataFrame, extras: dict | None = None) -> DataFrame:
    """Write changed tables, rejects and the outcome together; return the outcome read back."""
    out = commit_tables(spark, new_output_dir(spark, name), tables, {"outcome": outcome, **(extras or {})})
    return out["outcome"]


def _rejected(outcome: DataFrame) -> DataFrame:
    return outcome.filter(F.col("outcome") == "rejected")


def add_transfers(spark: SparkSession, root: str) -> DataFrame:
    new, out = changes.add_transfers(_db(spark, root), _edits(spark, root, "transfer_edits"))
    return write_change(spark, "add_transfers", {"transfers": new.transfers, "players": new.players}, out, {"rejects": _rejected(out)})


def edit_transfers(spark: SparkSession, root: str) -> DataFrame:
    new, out = changes.edit_transfers(_db(spark, root), _edits(spark, root, "transfer_edits"))
    return write_change(spark, "edit_transfers", {"transfers": new.transfers, "players": new.players}, out, {"rejects": _rejected(out)})


def delete_transfers(spark: SparkSession, root: str) -> DataFrame:
    new, out = changes.delete_transfers(_db(spark, root), _edits(spark, root, "transfer_edits"))
    return write_change(spark, "delete_transfers", {"transfers": new.transfers}, out)


def replay_transfer_edits(spark: SparkSession, root: str) -> DataFrame:
    """Replay the transfer form log in order; write transfers, players and rejected forms; return the transfers."""
    new, rejects = changes.replay_transfer_edits(_db(spark, root), _edits(spark, root, "transfer_edits"))
    tables = {"transfers": new.transfers, "players": new.players}
    return commit_tables(spark, new_output_dir(spark, "replay_transfer_edits"), tables, {"rejects": rejects})["transfers"]


def sync_current_club(spark: SparkSession, root: str) -> DataFrame:
    new, out = changes.sync_current_club(_db(spark, root))
    return write_change(spark, "sync_current_club", {"players": new.players}, out)


def insert_players(spark: SparkSession, root: str) -> DataFrame:
    new, out = changes.insert_players(_db(spark, root), _edits(spark, root, "player_edits"))
    return write_change(spark, "insert_players", {"players": new.players}, out, {"rejects": _rejected(out)})


def update_players(spark: SparkSession, root: str) -> DataFrame:
    new, values, rejects = changes.update_players(_db(spark, root), _edits(spark, root, "player_edits"))
    return write_change(spark, "update_players", {"players": new.players}, values, {"rejects": rejects})


def delete_players_cascade(spark: SparkSession, root: str) -> DataFrame:
    new, report, not_found = changes.delete_players(_db(spark, root), _edits(spark, root, "player_edits"))
    return write_change(
        spark, "delete_players", {"players": new.players, "transfers": new.transfers}, report, {"not_found": not_found}
    )


def replay_player_edits(spark: SparkSession, root: str) -> DataFrame:
    """Replay the player change log in order; batches are saved so a stopped run resumes."""
    progress = progress_dir(spark, "replay_player_edits")
    new, deleted = changes.replay_player_edits(
        _db(spark, root), _edits(spark, root, "player_edits"), progress=progress
    )
    written = commit_tables(spark, new_output_dir(spark, "replay_player_edits"), {"players": new.players, "transfers": new.transfers}, {"deleted": deleted})
    return written["players"]
