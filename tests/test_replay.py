"""Replaying a player change log equals applying the changes one at a time."""

from __future__ import annotations

import random

from touchline import model
from touchline.model import Tables
from touchline.plans import changes

FIELDS = model.column_names("players")
UPDATED = ["last_season", "position", "sub_position", "foot", "market_value", "image_url"]


def _brute_force(players, log, club_ids):
    table = {p[0]: dict(zip(FIELDS, p)) for p in players}
    for seq, action, pid, row in sorted(log, key=lambda e: e[0]):
        row = {k: (None if v in ("", 0) and k != "player_id" else v) for k, v in row.items()}
        if action == "insert":
            if row["name"] is None:
                continue
            if row["current_club_id"] is not None and row["current_club_id"] not in club_ids:
                continue
            new_id = max(table) + 1 if table else 1
            table[new_id] = {**row, "player_id": new_id}
        elif action == "update":
            if pid in table:
                for k in UPDATED:
                    table[pid][k] = row[k]
        elif action == "delete":
            table.pop(pid, None)
    return table


def _log(rng, n, start_ids):
    # Made-up change log: inserts, updates and deletes, some aimed at new or top ids.
    log, guess = [], max(start_ids)
    for seq in range(1, n + 1):
        action = rng.choice(["insert", "insert", "update", "update", "delete"])
        pid = None if action == "insert" else rng.choice(start_ids + [guess, guess + 1, guess + 2, 999])
        if action == "insert":
            guess += 1
        row = {
            "player_id": pid,
            "name": rng.choice(["New Player", "", None]) if action == "insert" else None,
            "current_club_id": rng.choice([1, 2, 0, 77]),
            "last_season": rng.choice([2024, 0]),
            "country_of_citizenship": "X",
            "date_of_birth": None,
            "position": rng.choice(["Attack", ""]),
            "sub_position": None,
            "foot": rng.choice(["left", ""]),
            "market_value": rng.choice([10.0, 0.0]),
            "image_url": None,
        }
        log.append((seq, action, pid, row))
    return log


def _check_replay(spark, seed, size):
    rng = random.Random(seed)
    players = [(i, f"P{i}", 1, 2020, None, None, None, None, None, 1.0, None) for i in (1, 2, 3, 5, 8)]
    clubs = spark.createDataFrame([(1, "A"), (2, "B")], "club_id long, name string")
    log = _log(rng, size, [1, 2, 3, 5, 8])
    cols = "seq long, action string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in model.schema("players"))
    edits = spark.createDataFrame([(s, a, *[row[f] for f in FIELDS]) for s, a, _, row in log], cols)
    empty = {t: spark.createDataFrame([], model.schema(t)) for t in ("competitions", "games", "transfers")}
    db = Tables(
        competitions=empty["competitions"],
        clubs=clubs,
        players=spark.createDataFrame(players, model.schema("players")),
        games=empty["games"],
        transfers=empty["transfers"],
    )
    new, _ = changes.replay_player_edits(db, edits)
    got = {r.player_id: {f: r[f] for f in FIELDS} for r in new.players.collect()}
    expected = _brute_force(players, log, {1, 2})
    assert got == expected


def test_replay_matches_sequential_application(spark):
    _check_replay(spark, 11, 40)


def test_edits_of_new_players_need_no_batches_of_their_own(spark, monkeypatch):
    rounds, apply_round = [], changes._apply_round
    monkeypatch.setattr(changes, "_apply_round", lambda *args: rounds.append(1) or apply_round(*args))
    _check_replay(spark, 5, 300)
    assert len(rounds) == 1


def test_a_log_cut_into_batches_gives_the_same_players(spark, monkeypatch):
    monkeypatch.setattr(changes, "BATCH_CHANGES", 25)
    _check_replay(spark, 7, 60)
