"""Tactical plans: bands from squad means, win rates of past plans, plan labels.

A plan is (offensive_focus, defensive_style, pace) plus a formation. The rule
plan bands the line-up's mean skills and falls back to a neutral plan when
the team has won less than 30% of its past matches with the banded plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamsheet.functions.constants import BAND_HIGH, BAND_LOW, FORMATION_NAMES, MIN_WIN_RATE, NEUTRAL_PLAN
from teamsheet.functions.hashing import pick
from teamsheet.operators.fixtures import REQUEST_KEY, valid_requests
from teamsheet.operators.lineup import SQUAD_PROFILE_CTE, rule_lineup, squad_profile_of

PLAN_COLUMNS = ["plan_offensive_focus", "plan_defensive_style", "plan_pace"]
PLAN_FIELDS = ["offensive_focus", "defensive_style", "pace"]


def _band(mean: Column, high: str, low: str, middle: str) -> Column:
    # Strict comparisons: exactly 70 or 80, and a null mean, give the middle value.
    return F.when(mean > BAND_HIGH, high).when(mean < BAND_LOW, low).otherwise(middle)


def tactic_bands(offence: Column, defence: Column, speed: Column, stamina: Column) -> list[Column]:
    """The three band columns; pace reads speed first, so Fast wins over Slow."""
    return [
        _band(offence, "High", "Low", "Medium").alias("offensive_focus"),
        _band(defence, "Aggressive", "Passive", "Balanced").alias("defensive_style"),
        F.when(speed > BAND_HIGH, "Fast").when(stamina < BAND_LOW, "Slow").otherwise("Normal").alias("pace"),
    ]


def bands_of(profile: DataFrame) -> DataFrame:
    return profile.select(
        *REQUEST_KEY,
        *tactic_bands(
            F.col("avg_offensive_skill"), F.col("avg_defensive_skill"), F.col("avg_speed"), F.col("avg_stamina")
        ),
    )


def squad_tactic_bands(
    requests: DataFrame, roster: DataFrame, substitutes: DataFrame, warmups: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Bands of each valid request's line-up means."""
    lineup = rule_lineup(requests, roster, substitutes, warmups, appearances)
    return bands_of(squad_profile_of(lineup, valid_requests(requests, appearances)))


def plan_win_rates(match_history: DataFrame) -> DataFrame:
    """Matches, wins and win rate per team and fully specified plan (values compared exactly)."""
    complete = match_history.where(" AND ".join(f"{c} IS NOT NULL" for c in PLAN_COLUMNS))
    won = F.col("winning_team") == F.col("team_name")
    return (
        complete.groupBy("team_name", *PLAN_COLUMNS)
        .agg(F.count(F.lit(1)).alias("matches"), F.count_if(F.coalesce(won, F.lit(False))).alias("wins"))
        .withColumn("win_rate", (F.col("wins") / F.col("matches")).cast("double"))
    )


def formation_choice(*keys: str) -> Column:
    """A uniform, reproducible formation per key."""
    return pick("formation", FORMATION_NAMES, *keys)


def rule_plan_of(bands: DataFrame, match_history: DataFrame) -> DataFrame:
    """Attach the team's win rate with the banded plan and apply the neutral fallback."""
    rates = plan_win_rates(match_history).select(
        "team_name",
        *[F.col(c).alias(f) for c, f in zip(PLAN_COLUMNS, PLAN_FIELDS)],
        "win_rate",
    )
    joined = bands.join(rates, ["team_name", *PLAN_FIELDS], "left").withColumn(
        "win_rate", F.coalesce(F.col("win_rate"), F.lit(0.0))
    )
    reset = F.col("win_rate") < F.lit(MIN_WIN_RATE)
    return joined.select(
        *REQUEST_KEY,
        *[F.when(reset, F.lit(n)).otherwise(F.col(f)).alias(f) for f, n in zip(PLAN_FIELDS, NEUTRAL_PLAN)],
        "win_rate",
        formation_choice(*REQUEST_KEY).alias("formation"),
    )


def rule_plan(
    requests: DataFrame,
    roster: DataFrame,
    substitutes: DataFrame,
    warmups: DataFrame,
    appearances: DataFrame,
    match_history: DataFrame,
) -> DataFrame:
    """Each valid request's plan: bands, win-rate fallback and a formation."""
    lineup = rule_lineup(requests, roster, substitutes, warmups, appearances)
    bands = bands_of(squad_profile_of(lineup, valid_requests(requests, appearances)))
    return rule_plan_of(bands, match_history)


def lineup_members(match_history: DataFrame) -> Column:
    """The listed names of a recorded line-up: split on commas, without white space around them, empties dropped."""
    pieces = F.transform(F.split(F.col("selected_players"), ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(pieces, lambda x: x != F.lit(""))


def history_lineup_members(match_history: DataFrame) -> DataFrame:
    """One row per recorded match and listed player, numbered in list order."""
    return match_history.select(
        "match_date", "team_name", "opponent", F.posexplode(lineup_members(match_history)).alias("_pos", "name")
    ).select("match_date", "team_name", "opponent", (F.col("_pos") + 1).cast("bigint").alias("member_no"), "name")


def plan_label(*fields: Column | str) -> Column:
    """Hyphen-joined class label of plan fields."""
    return F.concat_ws("-", *fields)


def decode_plan_label(label: Column) -> list[Column]:
    """Split a label at its first three hyphens: focus, style, pace and the formation."""
    parts = F.split(label, "-", 4)
    names = ["decoded_offensive_focus", "decoded_defensive_style", "decoded_pace", "decoded_formation"]
    return [F.try_element_at(parts, F.lit(i + 1)).alias(n) for i, n in enumerate(names)]


def plan_label_codec(match_history: DataFrame) -> DataFrame:
    """Encode complete past plans with a drawn formation as labels, and decode them back."""
    complete = match_history.where(" AND ".join(f"{c} IS NOT NULL" for c in PLAN_COLUMNS))
    row_key = [F.col(c) for c in match_history.columns]
    labelled = complete.withColumn(
        "plan_label", plan_label(*PLAN_COLUMNS, pick("history_formation", FORMATION_NAMES, *row_key))
    )
    return labelled.select("match_date", "team_name", "opponent", "plan_label", *decode_plan_label(F.col("plan_label")))


def plan_one_hot(match_history: DataFrame) -> DataFrame:
    """Long-form one-hot indicators of the three plan columns.

    The vocabulary (distinct non-null values per plan column) is small and
    collected once, like a fitted encoder; each history row then expands into
    one row per indicator with a literal array, without any join.
    """
    vocab_rows = (
        match_history.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                        for c in PLAN_COLUMNS
                    ]
                )
            ).alias("kv")
        )
        .where(F.col("kv.value").isNotNull())
        .distinct()
        .collect()
    )
    vocab = sorted((r.kv.column, r.kv.value) for r in vocab_rows)
    if not vocab:
        empty = match_history.select("match_date", "team_name", "opponent").where(F.lit(False))
        return empty.select("*", F.lit("").alias("indicator"), F.lit(0).cast("bigint").alias("value"))
    items = F.array(
        *[
            F.struct(
                F.lit(f"{c}_{v}").alias("indicator"),
                F.coalesce(F.col(c) == F.lit(v), F.lit(False)).cast("bigint").alias("value"),
            )
            for c, v in vocab
        ]
    )
    return match_history.select("match_date", "team_name", "opponent", F.explode(items).alias("_i")).select(
        "match_date", "team_name", "opponent", "_i.indicator", "_i.value"
    )


def plan_feature_table(match_history: DataFrame, roster: DataFrame) -> DataFrame:
    """Mean skills of each recorded line-up beside the plan it used.

    The roster is first reduced to per-(team, name) sums and counts, so the
    member lookup is a many-to-one join; each history row is then regrouped by
    a row id it carries through a single pass.
    """
    complete = match_history.where(
        F.col("selected_players").isNotNull() & F.expr(" AND ".join(f"{c} IS NOT NULL" for c in PLAN_COLUMNS))
    )
    skills = ["offensive_skill", "defensive_skill", "speed", "stamina"]
    roster_sums = roster.groupBy("team_name", "name").agg(
        *[F.sum(s).alias(f"_sum_{s}") for s in skills],
        *[F.count(s).alias(f"_n_{s}") for s in skills],
    )
    members = complete.withColumn("_hid", F.monotonically_increasing_id()).select(
        "_hid",
        "match_date",
        "team_name",
        "opponent",
        plan_label(*PLAN_COLUMNS).alias("plan_label"),
        F.explode_outer(F.array_distinct(lineup_members(complete))).alias("name"),
    )
    matched = members.join(roster_sums.withColumn("_matched", F.lit(1)), ["team_name", "name"], "left")
    aggs = [F.count("_matched").cast("bigint").alias("matched_players")]
    for s in skills:
        aggs.append(F.try_divide(F.sum(f"_sum_{s}").cast("double"), F.sum(f"_n_{s}").cast("double")).alias(f"avg_{s}"))
    return (
        matched.groupBy("_hid", "match_date", "team_name", "opponent", "plan_label")
        .agg(*aggs)
        .select(
            "match_date",
            "team_name",
            "opponent",
            "matched_players",
            "avg_offensive_skill",
            "avg_defensive_skill",
            "avg_speed",
            "avg_stamina",
            "plan_label",
        )
    )


_COMPLETE = "plan_offensive_focus IS NOT NULL AND plan_defensive_style IS NOT NULL AND plan_pace IS NOT NULL"

PLAN_WIN_RATES_SQL = f"""
SELECT team_name, plan_offensive_focus, plan_defensive_style, plan_pace,
       count(*) AS matches,
       count(*) FILTER (WHERE winning_team = team_name) AS wins,
       (count(*) FILTER (WHERE winning_team = team_name) / count(*))::DOUBLE AS win_rate
FROM match_history WHERE {_COMPLETE}
GROUP BY team_name, plan_offensive_focus, plan_defensive_style, plan_pace
"""

BANDS_CTE = (
    SQUAD_PROFILE_CTE
    + """,
bands AS (
  SELECT team_name, match_date,
    CASE WHEN avg_offensive_skill > 80 THEN 'High' WHEN avg_offensive_skill < 70 THEN 'Low' ELSE 'Medium' END
      AS offensive_focus,
    CASE WHEN avg_defensive_skill > 80 THEN 'Aggressive' WHEN avg_defensive_skill < 70 THEN 'Passive'
      ELSE 'Balanced' END AS defensive_style,
    CASE WHEN avg_speed > 80 THEN 'Fast' WHEN avg_stamina < 70 THEN 'Slow' ELSE 'Normal' END AS pace
  FROM profile)
"""
)

SQUAD_TACTIC_BANDS_SQL = BANDS_CTE + "SELECT * FROM bands\n"

HISTORY_LINEUP_MEMBERS_SQL = """
WITH pieces AS (
  SELECT match_date, team_name, opponent,
         list_filter(list_transform(string_split(selected_players, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') AS names
  FROM match_history WHERE selected_players IS NOT NULL)
SELECT match_date, team_name, opponent, i::BIGINT AS member_no, names[i] AS name
FROM pieces, range(1, len(names) + 1) t(i)
"""

PLAN_ONE_HOT_SQL = """
WITH vocab AS (
  SELECT DISTINCT 'plan_offensive_focus' AS col, plan_offensive_focus AS val FROM match_history
    WHERE plan_offensive_focus IS NOT NULL
  UNION SELECT DISTINCT 'plan_defensive_style', plan_defensive_style FROM match_history
    WHERE plan_defensive_style IS NOT NULL
  UNION SELECT DISTINCT 'plan_pace', plan_pace FROM match_history WHERE plan_pace IS NOT NULL)
SELECT h.match_date, h.team_name, h.opponent, v.col || '_' || v.val AS indicator,
       (CASE WHEN (v.col = 'plan_offensive_focus' AND h.plan_offensive_focus = v.val)
              OR (v.col = 'plan_defensive_style' AND h.plan_defensive_style = v.val)
              OR (v.col = 'plan_pace' AND h.plan_pace = v.val) THEN 1 ELSE 0 END)::BIGINT AS value
FROM match_history h CROSS JOIN vocab v
"""

PLAN_FEATURE_TABLE_SQL = f"""
WITH h AS (
  SELECT row_number() OVER () AS hid, * FROM match_history
  WHERE selected_players IS NOT NULL AND {_COMPLETE}),
m AS (
  SELECT DISTINCT hid, regexp_replace(x, '^\\s+|\\s+$', '', 'g') AS name
  FROM h, unnest(string_split(selected_players, ',')) t(x) WHERE regexp_matches(x, '\\S')),
r AS (
  SELECT m.hid, m.name, ro.offensive_skill, ro.defensive_skill, ro.speed, ro.stamina
  FROM m JOIN h ON m.hid = h.hid JOIN roster ro ON ro.team_name = h.team_name AND ro.name = m.name)
SELECT h.match_date, h.team_name, h.opponent,
       (SELECT count(DISTINCT name) FROM r WHERE r.hid = h.hid)::BIGINT AS matched_players,
       (SELECT avg(offensive_skill) FROM r WHERE r.hid = h.hid)::DOUBLE AS avg_offensive_skill,
       (SELECT avg(defensive_skill) FROM r WHERE r.hid = h.hid)::DOUBLE AS avg_defensive_skill,
       (SELECT avg(speed) FROM r WHERE r.hid = h.hid)::DOUBLE AS avg_speed,
       (SELECT avg(stamina) FROM r WHERE r.hid = h.hid)::DOUBLE AS avg_stamina,
       h.plan_offensive_focus || '-' || h.plan_defensive_style || '-' || h.plan_pace AS plan_label
FROM h
"""


def _duck_pick(salt: str, options: list[str], key_sql: str) -> str:
    """DuckDB spelling of :func:`teamsheet.functions.hashing.pick` for reference SQL."""
    opts = ", ".join(f"'{o}'" for o in options)
    return f"[{opts}][(('0x' || substr(md5('42|{salt}|' || {key_sql}), 1, 8))::BIGINT % {len(options)}) + 1]"


RULE_PLAN_SQL = (
    BANDS_CTE
    + f""",
rates AS (
  SELECT team_name, plan_offensive_focus, plan_defensive_style, plan_pace,
         (count(*) FILTER (WHERE winning_team = team_name))::DOUBLE / count(*) AS win_rate
  FROM match_history WHERE {_COMPLETE}
  GROUP BY team_name, plan_offensive_focus, plan_defensive_style, plan_pace),
j AS (
  SELECT b.*, coalesce(r.win_rate, 0.0) AS win_rate FROM bands b LEFT JOIN rates r
    ON r.team_name = b.team_name AND r.plan_offensive_focus = b.offensive_focus
   AND r.plan_defensive_style = b.defensive_style AND r.plan_pace = b.pace)
SELECT team_name, match_date,
       CASE WHEN win_rate < 0.3 THEN 'Medium' ELSE offensive_focus END AS offensive_focus,
       CASE WHEN win_rate < 0.3 THEN 'Balanced' ELSE defensive_style END AS defensive_style,
       CASE WHEN win_rate < 0.3 THEN 'Normal' ELSE pace END AS pace,
       win_rate::DOUBLE AS win_rate,
       {_duck_pick("formation", FORMATION_NAMES, "team_name || '|' || strftime(match_date, '%Y-%m-%d')")} AS formation
FROM j
"""
)


_ROW_KEY_SQL = " || '|' || ".join(
    f"coalesce({c}::VARCHAR, '∅')"
    for c in [
        "strftime(match_date, '%Y-%m-%d')", "team_name", "opponent", "plan_offensive_focus", "plan_defensive_style",
        "plan_pace", "selected_players", "winning_team", "goals_scored", "assists_made", "yellow_cards_received",
        "red_cards_received",
    ]
)

PLAN_LABEL_CODEC_SQL = f"""
WITH l AS (
  SELECT match_date, team_name, opponent, plan_offensive_focus, plan_defensive_style, plan_pace,
         {_duck_pick("history_formation", FORMATION_NAMES, _ROW_KEY_SQL)} AS formation
  FROM match_history WHERE {_COMPLETE})
SELECT match_date, team_name, opponent,
       plan_offensive_focus || '-' || plan_defensive_style || '-' || plan_pace || '-' || formation AS plan_label,
       plan_offensive_focus AS decoded_offensive_focus, plan_defensive_style AS decoded_defensive_style,
       plan_pace AS decoded_pace, formation AS decoded_formation
FROM l
"""
