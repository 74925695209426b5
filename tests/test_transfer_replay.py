"""Replaying a transfer form log equals applying its forms strictly one at a time."""

from __future__ import annotations

import random

import pytest

from touchline import model
from touchline.model import Tables
from touchline.plans import changes

FORM = "seq long, action string, transfer_id long, player_id string, player_manual string, from_club_id string, from_club_manual string, to_club_id string, to_club_manual string, transfer_date string, transfer_season string, transfer_fee string"


def _rows(spark, table, rows):
    names = model.column_names(table)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], model.schema(table))


def _log(rng, n):
    # Made-up forms: ids of transfers yet to be added, already deleted ones, and unknown ones all occur.
    log = []
    for seq in range(1, n + 1):
        action = rng.choice(["add", "edit", "edit", "delete"])
        target = None if action == "add" else rng.choice([1, 2, 3, 4, 5, 6, 7, 99, None])
        if action == "delete":
            log.append((seq, action, target) + (None,) * 9)
            continue
        player = rng.choice(["1", "2", "77"]) if action == "add" else None
        log.append(
            (seq, action, target, player, None, rng.choice(["10", "11", "12"]), None, rng.choice(["10", "11", "12"]), None)
            + (rng.choice(["2025-07-01", "2024-01-02", "1/1/2024"]), "24/25", rng.choice(["5", "0", "abc"]))
        )
    return log


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_equals_one_form_at_a_time(spark, seed):
    players = {1: ("Ann", 5.0, 10), 2: ("Bo", None, None)}
    clubs = {10: "Ten", 11: "Eleven", 12: "Twelve"}
    stored = {i: {"transfer_id": i, "player_id": 1, "transfer_season": "20/21", "player_name": "Old"} for i in (1, 2, 3)}
    log = _log(random.Random(seed), 40)
    db = Tables(
        _rows(spark, "competitions", []),
        _rows(spark, "clubs", [{"club_id": i, "name": n} for i, n in clubs.items()]),
        _rows(spark, "players", [{"player_id": i, "name": n, "market_value": v, "current_club_id": c} for i, (n, v, c) in players.items()]),
        _rows(spark, "games", []),
        _rows(spark, "transfers", list(stored.values())),
    )
    new, rejects = changes.replay_transfer_edits(db, spark.createDataFrame(log, FORM))

    state, next_id, rejected = {i: dict(r) for i, r in stored.items()}, 4, set()
    at = {i: c for i, (_, _, c) in players.items()}
    for seq, action, tid, pid, _, fid, _, to, _, day, season, fee in log:
        if action == "delete":
            if state.pop(tid, None) is None:
                rejected.add(seq)
            continue
        bad = fid == to or "/" in day or fee == "abc" or (action == "add" and pid == "77") or (action == "edit" and tid not in state)
        if bad:
            rejected.add(seq)
            continue
        if action == "add":
            name, value, _ = players[int(pid)]
            tid, next_id = next_id, next_id + 1
            state[tid] = {"transfer_id": tid, "player_id": int(pid), "player_name": name, "market_value_in_eur": value}
        state[tid] |= {"from_club_id": int(fid), "to_club_id": int(to), "from_club_name": clubs[int(fid)], "to_club_name": clubs[int(to)]}
        state[tid] |= {"transfer_date": day, "transfer_season": season, "transfer_fee": float(fee)}
        if day >= "2025-06-30":
            at[state[tid]["player_id"]] = int(to)

    got = {r["transfer_id"]: {k: str(v) for k, v in r.asDict().items() if v is not None} for r in new.transfers.collect()}
    assert got == {i: {k: str(v) for k, v in r.items() if v is not None} for i, r in state.items()}
    assert {r["player_id"]: r["current_club_id"] for r in new.players.collect()} == at
    assert sorted(r["seq"] for r in rejects.collect()) == sorted(rejected)
