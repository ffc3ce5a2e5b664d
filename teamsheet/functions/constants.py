"""Football vocabularies and model settings shared by the jobs."""

from __future__ import annotations

# Twelve position codes and their names.
POSITIONS = {
    "GK": "Goalkeeper",
    "LB": "Left Back",
    "RB": "Right Back",
    "CB": "Center Back",
    "CDM": "Central Defensive Midfielder",
    "CM": "Central Midfielder",
    "CAM": "Central Attacking Midfielder",
    "LM": "Left Midfielder",
    "RM": "Right Midfielder",
    "LW": "Left Winger",
    "RW": "Right Winger",
    "ST": "Striker",
}

# Formations and the position codes of their slots 1 to 11, in fill order.
FORMATIONS = {
    "4-3-3": ["GK", "LB", "RB", "CB", "CB", "CDM", "CM", "CAM", "LW", "RW", "ST"],
    "4-4-2": ["GK", "LB", "RB", "CB", "CB", "LM", "RM", "CM", "CM", "ST", "ST"],
    "3-5-2": ["GK", "CB", "CB", "CB", "LM", "RM", "CM", "CM", "CAM", "ST", "ST"],
}
FORMATION_NAMES = list(FORMATIONS)

# Tactical plan values, from lowest to highest.
OFFENSIVE_FOCUS = ["Low", "Medium", "High"]
DEFENSIVE_STYLE = ["Passive", "Balanced", "Aggressive"]
PACE = ["Slow", "Normal", "Fast"]
NEUTRAL_PLAN = ("Medium", "Balanced", "Normal")

# Band thresholds on squad means and the win rate below which a plan is reset.
BAND_HIGH = 80.0
BAND_LOW = 70.0
MIN_WIN_RATE = 0.3

# Line-up size.
SQUAD_SIZE = 11

# The eight selection-model features, in model order.
SELECTION_FEATURES = [
    "power",
    "match_frequency",
    "experience",
    "defensive_skill",
    "offensive_skill",
    "avg_goals",
    "avg_assists",
    "coach_rating",
]
