"""Builds a tiny landing folder from hand-written rows.

All players, matches and ids here are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from arenastat.sources.tables import LANDING_TABLES

ROLES = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]


def player(pid: int, team: int, champ: int, role: str | None, win: bool, kills: int = 1, **extra) -> dict:
    p = {"participantId": pid, "teamId": team, "championId": champ, "teamPosition": role or "",
         "puuid": f"player-{pid}", "win": win, "kills": kills, "deaths": 2, "assists": 3, "goldEarned": 1000,
         "totalDamageDealtToChampions": 500, "totalMinionsKilled": 10, "neutralMinionsKilled": 5,
         "item0": 1001, "item1": 0, "item2": 3340, "item3": 1002, "item4": 1003, "item5": 1004, "item6": 3363,
         "summoner1Id": 4, "summoner2Id": 12,
         "perks": {"statPerks": {"offense": 5001, "flex": 5002, "defense": 5003},
                   "styles": [{"style": 8000, "description": "primaryStyle", "selections": [{"perk": 8005}]},
                              {"style": 8100, "description": "subStyle", "selections": [{"perk": 8126}]}]}}
    p.update(extra)
    return p


def match(match_id: str, champs: list[int], duration=1800, queue=420, version="16.9.1.1", players=None) -> str:
    if players is None:
        players = [player(i + 1, 100 if i < 5 else 200, champs[i], ROLES[i % 5], i < 5) for i in range(10)]
    return json.dumps({"metadata": {"matchId": match_id}, "info": {
        "queueId": queue, "mapId": 11, "gameDuration": duration, "gameStartTimestamp": 1772000000000,
        "gameEndTimestamp": 1772001800000, "gameVersion": version, "platformId": "EUW1",
        "participants": players,
        "teams": [{"teamId": 100, "win": True, "bans": [{"championId": 7, "pickTurn": 1}],
                   "objectives": {"baron": {"first": True, "kills": 1}}},
                  {"teamId": 200, "win": False, "bans": [{"championId": -1, "pickTurn": 2}],
                   "objectives": {"baron": {"first": False, "kills": 0}}}]}})


def timeline(match_id: str, frames: int = 2) -> str:
    return json.dumps({"metadata": {"matchId": match_id}, "info": {"frameInterval": 60000, "frames": [
        {"timestamp": i * 60000, "participantFrames": {"1": {"participantId": 1, "totalGold": 500 + i}},
         "events": [{"type": "ITEM_PURCHASED", "timestamp": i * 60000 + 1, "participantId": 1, "itemId": 1001},
                    {"type": "CHAMPION_KILL", "timestamp": i * 60000 + 2, "killerId": 1, "victimId": 6,
                     "assistingParticipantIds": [2, 2, 99]}]} for i in range(frames)]}})


def write_folder(root: str, schema_folder: str, rows: dict[str, list[dict]], as_folders=()) -> str:
    """Write every landing table (empty unless given) with the schema of
    ``schema_folder``; tables named in ``as_folders`` are written as a folder
    holding ``part-0.parquet``, so more parts can arrive later."""
    os.makedirs(root, exist_ok=True)
    for name in LANDING_TABLES:
        schema = pq.read_schema(os.path.join(schema_folder, f"{name}.parquet"))
        data = rows.get(name, [])
        table = pa.Table.from_pylist(data, schema=schema) if data else schema.empty_table()
        target = os.path.join(root, f"{name}.parquet")
        if name in as_folders:
            os.makedirs(target, exist_ok=True)
            target = os.path.join(target, "part-0.parquet")
        pq.write_table(table, target)
    return root
