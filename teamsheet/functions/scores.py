"""Per-row player scores, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four skills summed into the total performance score.
PERFORMANCE_SKILLS = ["power", "speed", "stamina", "agility"]


def anti_action(defensive: str = "defensive_skill", offensive: str = "offensive_skill") -> Column:
    """Mean of defensive and offensive skill; null when either is null."""
    return ((F.col(defensive) + F.col(offensive)) / F.lit(2)).cast("double")


def total_performance_score(*skills: str) -> Column:
    """Power + speed + stamina + agility as a double, a missing skill counting as 0."""
    cols = skills or PERFORMANCE_SKILLS
    total = None
    for c in cols:
        term = F.coalesce(F.col(c), F.lit(0))
        total = term if total is None else total + term
    return total.cast("double")


def offensive_stamina_ratio(offensive: str = "offensive_skill", stamina: str = "stamina") -> Column:
    """Offence per unit of stamina; null when stamina is 0 or either value is null."""
    return F.try_divide(F.col(offensive).cast("double"), F.col(stamina).cast("double"))
