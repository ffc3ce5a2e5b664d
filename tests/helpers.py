"""Builders of small feed tables for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from teamsheet.sources import schemas


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def roster(spark, rows):
    return frame(spark, schemas.ROSTER, rows)


def appearances(spark, rows):
    return frame(spark, schemas.APPEARANCES, rows)


def names(spark, schema, names_):
    return frame(spark, schema, [(n, "active") for n in names_])


D1 = dt.date(2024, 3, 2)
D2 = dt.date(2024, 3, 9)


def player(team, name, power=70, speed=70, stamina=70, agility=70, defence=70, offence=70, position="Forward"):
    return (team, name, position, power, speed, stamina, agility, defence, offence)


def appearance(name, team, date=D1, opponent="Rivals", goals=1, assists=0, yellow=0, red=0, minutes=90):
    return (name, team, "start", date, opponent, goals, assists, yellow, red, minutes)
