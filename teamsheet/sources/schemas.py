"""Declared schemas of the club feed tables.

Every reader applies these schemas instead of inferring types, so a feed that
changes shape fails loudly rather than producing silently different results.
"""

from __future__ import annotations

from pyspark.sql import types as T

SKILLS = ["power", "speed", "stamina", "agility", "defensive_skill", "offensive_skill"]


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.strip().split()
        fields.append(T.StructField(name, _TYPES[typ.lower()](), True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType,
    "bigint": T.LongType,
    "double": T.DoubleType,
    "date": T.DateType,
}

ROSTER = _schema(
    "team_name string, name string, position string, power bigint, speed bigint, stamina bigint, "
    "agility bigint, defensive_skill bigint, offensive_skill bigint"
)
SUBSTITUTES = _schema("name string, sub_status string")
WARMUPS = _schema("name string, warm_up_status string")
APPEARANCES = _schema(
    "player_name string, team_name string, entry_time string, match_date date, opponent string, "
    "goals bigint, assists bigint, yellow_cards bigint, red_cards bigint, minutes_played bigint"
)
TRAINING = _schema(
    "name string, position string, power bigint, speed bigint, stamina bigint, agility bigint, "
    "defensive_skill bigint, offensive_skill bigint, match_frequency bigint, experience bigint, "
    "selected bigint, avg_goals double, avg_assists double, avg_minutes_played double, "
    "yellow_card_rate double, red_card_rate double, coach_rating bigint, player_rating bigint"
)
MATCH_HISTORY = _schema(
    "match_date date, team_name string, opponent string, plan_offensive_focus string, "
    "plan_defensive_style string, plan_pace string, selected_players string, winning_team string, "
    "goals_scored bigint, assists_made bigint, yellow_cards_received bigint, red_cards_received bigint"
)
REQUESTS = _schema("team_name string, match_date date, opponent string")
COACH_OVERRIDES = _schema("name string, coach_rating bigint")
POSITIONS = _schema("position_code string, position_name string")
FORMATION_SLOTS = _schema("formation string, slot bigint, position_code string")

TABLES: dict[str, T.StructType] = {
    "roster": ROSTER,
    "substitutes": SUBSTITUTES,
    "warmups": WARMUPS,
    "appearances": APPEARANCES,
    "training": TRAINING,
    "match_history": MATCH_HISTORY,
    "requests": REQUESTS,
    "coach_overrides": COACH_OVERRIDES,
    "positions": POSITIONS,
    "formation_slots": FORMATION_SLOTS,
}
