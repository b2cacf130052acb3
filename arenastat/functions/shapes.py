"""Types of the landed JSON bodies, as Spark type names.

Fields that a body lacks read as NULL, fields that a type lacks are ignored,
and a value of another kind makes the whole body invalid (see
``typed_json``).  Objects with free keys are maps.
"""

from __future__ import annotations

MATCH = """struct<
metadata: struct<matchId: string, participants: array<string>>,
info: struct<
  queueId: bigint, mapId: bigint, gameDuration: bigint, gameStartTimestamp: bigint, gameEndTimestamp: bigint,
  gameVersion: string, platformId: string, gameMode: string, gameType: string, endOfGameResult: string,
  participants: array<struct<
    participantId: bigint, teamId: bigint, championId: bigint, championName: string, puuid: string,
    riotIdGameName: string, teamPosition: string, individualPosition: string, lane: string, role: string, win: boolean,
    champLevel: bigint, kills: bigint, deaths: bigint, assists: bigint, goldEarned: bigint, goldSpent: bigint,
    totalMinionsKilled: bigint, neutralMinionsKilled: bigint, totalDamageDealtToChampions: bigint, visionScore: bigint,
    item0: bigint, item1: bigint, item2: bigint, item3: bigint, item4: bigint, item5: bigint, item6: bigint,
    summoner1Id: bigint, summoner2Id: bigint, gameEndedInEarlySurrender: boolean, gameEndedInSurrender: boolean,
    perks: struct<
      statPerks: struct<offense: bigint, flex: bigint, defense: bigint>,
      styles: array<struct<style: bigint, description: string,
        selections: array<struct<perk: bigint, var1: bigint, var2: bigint, var3: bigint>>>>>>>,
  teams: array<struct<teamId: bigint, win: boolean, bans: array<struct<championId: bigint, pickTurn: bigint>>,
    objectives: map<string, struct<`first`: boolean, kills: bigint>>>>>>"""

TIMELINE = """struct<
metadata: struct<matchId: string>,
info: struct<frameInterval: bigint, frames: array<struct<
  `timestamp`: bigint,
  participantFrames: map<string, struct<
    participantId: bigint, totalGold: bigint, currentGold: bigint, xp: bigint, level: bigint, minionsKilled: bigint,
    jungleMinionsKilled: bigint, position: struct<x: bigint, y: bigint>,
    damageStats: struct<totalDamageDoneToChampions: bigint, totalDamageTaken: bigint>,
    championStats: struct<health: double, healthMax: double, armor: double, attackDamage: double, abilityPower: double>>>,
  events: array<struct<
    type: string, `timestamp`: bigint, participantId: bigint, killerId: bigint, victimId: bigint,
    assistingParticipantIds: array<bigint>, itemId: bigint, beforeId: bigint, afterId: bigint, skillSlot: bigint,
    levelUpType: string, monsterType: string, monsterSubType: string, buildingType: string, towerType: string,
    laneType: string, teamId: bigint, killerTeamId: bigint, position: struct<x: bigint, y: bigint>>>>>>>"""

#: Base values and growth of a champion, in the catalog's order.
CHAMPION_STATS = (
    "hp", "hpperlevel", "mp", "mpperlevel", "movespeed", "armor", "armorperlevel", "spellblock", "spellblockperlevel",
    "attackrange", "hpregen", "hpregenperlevel", "mpregen", "mpregenperlevel", "crit", "critperlevel", "attackdamage",
    "attackdamageperlevel", "attackspeedperlevel", "attackspeed",
)
CHAMPION = f"""struct<id: string, key: string, name: string, title: string, blurb: string, partype: string,
tags: array<string>, stats: struct<{', '.join(f'{s}: double' for s in CHAMPION_STATS)}>>"""
ITEM = """struct<name: string, description: string, `from`: array<string>,
gold: struct<total: bigint, base: bigint, sell: bigint, purchasable: boolean>, stats: map<string, double>,
maps: map<string, boolean>>"""
SPELL = "struct<id: string, key: string, name: string, description: string, summonerLevel: bigint, maxrank: bigint>"
STYLE = """struct<id: bigint, key: string, name: string, icon: string, slots: array<struct<runes: array<struct<
id: bigint, key: string, name: string, icon: string, longDesc: string, shortDesc: string>>>>>"""

ACCOUNT = "struct<puuid: string, gameName: string, tagLine: string>"
SUMMONER = """struct<puuid: string, profileIconId: bigint, revisionDate: bigint, summonerLevel: bigint, id: string,
accountId: string>"""
MASTERY = "struct<puuid: string, championId: bigint, championLevel: bigint, championPoints: bigint, lastPlayTime: bigint>"
CHALLENGE = "struct<challengeId: bigint, level: string, value: double, percentile: double, achievedTime: bigint>"
RANK = """struct<puuid: string, queueType: string, tier: string, `rank`: string, leaguePoints: bigint, wins: bigint,
losses: bigint>"""
