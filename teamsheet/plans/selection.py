"""Model-based selection jobs: scoring eligible players, squad selection, plan and position models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.functions.constants import DEFENSIVE_STYLE, OFFENSIVE_FOCUS, PACE, SELECTION_FEATURES
from teamsheet.learning import forest, models
from teamsheet.operators import backtest, lineup, positions, reports, tactics
from teamsheet.operators.fixtures import REQUEST_KEY, rejected_requests, valid_requests
from teamsheet.operators.scoring import eligible_scoring_rows
from teamsheet.plans import learning as learning_jobs
from teamsheet.plans.squads import best_eleven, rule_squad
from teamsheet.session import work_dir
from teamsheet.sources import files
from teamsheet.sources.schemas import SKILLS
from teamsheet.sources.tables import Tables


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir, verify=True)


def scored_candidates(t: Tables, model: models.SelectionModel, teams: DataFrame) -> DataFrame:
    """Every eligible roster row of the given teams (team_name) with its selection probability."""
    rows = eligible_scoring_rows(teams, t.roster, t.substitutes, t.warmups, t.appearances, t.coach_overrides, t.training)
    return model.score(rows).withColumnRenamed("probability", "selection_probability").drop("prediction")


def scored_eligible(t: Tables, model: models.SelectionModel) -> DataFrame:
    """Every eligible row of every valid request with its selection probability."""
    valid = valid_requests(t.requests, t.appearances)
    return scored_candidates(t, model, valid).join(valid.select(*REQUEST_KEY), "team_name")


def eligible_player_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities from the leaderboard winner refitted on all (oversampled) feature rows."""
    t = _tables(spark, base_dir)
    _, chosen, params = learning_jobs.leaderboard_choice(spark, base_dir)
    model = models.SelectionModel.fit(learning_jobs.selection_training(t), chosen, params)
    return scored_eligible(t, model).select(
        *REQUEST_KEY, "name", "match_frequency", "experience", "avg_goals", "avg_assists", "coach_rating",
        "selection_probability",
    )


SQUAD_COLUMNS = [
    *REQUEST_KEY,
    "lineup_rank",
    "name",
    "selection_probability",
    "position",
    "offensive_focus",
    "defensive_style",
    "pace",
    "formation",
]


def squads_of(t: Tables, scored: DataFrame, valid: DataFrame) -> DataFrame:
    """Top eleven scored candidates per valid request, the rule plan on them and a slot each."""
    top = lineup.best_of_requests(scored, valid, F.col("selection_probability"))
    plan = tactics.rule_plan_of(tactics.bands_of(lineup.squad_profile_of(top, valid)), t.match_history)
    dealt = positions.deal_into_slots(top, plan, t.formation_slots, t.positions)
    return dealt.join(plan.select(*REQUEST_KEY, "offensive_focus", "defensive_style", "pace"), REQUEST_KEY).select(
        *REQUEST_KEY,
        "lineup_rank",
        "name",
        "selection_probability",
        F.col("position_name").alias("position"),
        "offensive_focus",
        "defensive_style",
        "pace",
        "formation",
    )


def squad_selection(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    family: str = "random_forest",
    params: dict | None = None,
) -> DataFrame:
    """End-to-end selection for every request.

    Reads the feeds with declared schemas, writes rejected requests, trains
    the selection model once (by default a 100-tree forest; pass the
    leaderboard's ``family`` and ``params`` to use a tuned model), writes the
    squads (line-up, plan and position per player) and one text report per
    request, and returns the squads as written.
    """
    t = _tables(spark, base_dir)
    out = out_dir or work_dir(spark, "squad-selection")
    rejected_requests(t.requests, t.appearances).write.mode("overwrite").parquet(f"{out}/rejected")
    model = models.SelectionModel.fit(learning_jobs.selection_training(t), family, params)
    valid = valid_requests(t.requests, t.appearances)
    squads = squads_of(t, scored_candidates(t, model, valid), valid)
    squads.repartition(files.writing_tasks(spark), "match_date").write.mode("overwrite").partitionBy("match_date").parquet(f"{out}/squads")
    written = spark.read.schema(squads.schema).parquet(f"{out}/squads").select(*SQUAD_COLUMNS)
    lines = reports.report_lines(written, F.col("selection_probability"))
    files.write_text_reports(reports.report_texts(lines), f"{out}/reports", ["match_date", "team_name"])
    return written


def selection_backtest(spark: SparkSession, base_dir: str, since: str = "2024-07-01") -> DataFrame:
    """How many of each later match's starters a model of the earlier matches picks, beside the performance score."""
    t = _tables(spark, base_dir)
    return backtest.selection_backtest(t.appearances, t.roster, since)


#: Fewer recorded line-ups than this are too few for a plan model.
LEAST_LINEUPS = 10


def _plan_training(t: Tables) -> DataFrame:
    table = tactics.plan_feature_table(t.match_history, t.roster)
    means = ["avg_offensive_skill", "avg_defensive_skill", "avg_speed", "avg_stamina"]
    return table.where(" AND ".join(f"{m} IS NOT NULL" for m in means))


def _means(prefix: str = "avg_") -> F.Column:
    return F.array(*[F.col(f"{prefix}{m}").cast("double") for m in ["offensive_skill", "defensive_skill", "speed", "stamina"]])


def trained_plan_model(t: Tables) -> forest.TunedForest:
    """A forest tuned on all recorded line-ups and their plans; an untrained one if there are too few of them."""
    train = _plan_training(t).checkpoint(eager=True)
    if train.count() < LEAST_LINEUPS:
        return forest.untrained(train.sparkSession)
    return forest.tune_forest(train, _means(), "plan_label")


def learned_plans(t: Tables, valid: DataFrame, model: forest.TunedForest) -> DataFrame:
    """The plan that the model predicts for each row (team_name, match_date) of ``valid``.

    The rule plan stands in where a skill mean is missing or the prediction is not a known plan; ``source``
    tells which of the two it is.
    """
    profile = lineup.squad_profile_of(best_eleven(t, valid), valid)
    rule = tactics.rule_plan_of(tactics.bands_of(profile), t.match_history)
    rule = rule.select(*REQUEST_KEY, *[F.col(f).alias(f"rule_{f}") for f in tactics.PLAN_FIELDS], "formation")
    filled = F.transform(_means(), lambda x: F.coalesce(x, F.lit(0.0)))
    predicted = model.predict(profile.join(rule, REQUEST_KEY), filled, "predicted_label")
    parts = F.split(F.col("predicted_label"), "-", 3)
    part = {f: F.try_element_at(parts, F.lit(i + 1)) for i, f in enumerate(tactics.PLAN_FIELDS)}
    known = [part[f].isin(values) for f, values in zip(tactics.PLAN_FIELDS, (OFFENSIVE_FOCUS, DEFENSIVE_STYLE, PACE))]
    usable = F.coalesce(known[0] & known[1] & known[2], F.lit(False)) & ~F.exists(_means(), lambda x: x.isNull())
    return predicted.select(
        *REQUEST_KEY,
        *[F.when(usable, part[f]).otherwise(F.col(f"rule_{f}")).alias(f) for f in tactics.PLAN_FIELDS],
        "formation",
        F.when(usable, "model").otherwise("rule").alias("source"),
    )


def plan_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plans predicted from line-up skill means, with the rule plan as fallback."""
    t = _tables(spark, base_dir)
    return learned_plans(t, valid_requests(t.requests, t.appearances), trained_plan_model(t))


def position_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position codes predicted from each line-up player's own training skills, or formation slots."""
    t = _tables(spark, base_dir)
    sq = rule_squad(t)
    names = positions.position_names(t.positions)
    complete = " AND ".join(f"{s} IS NOT NULL" for s in SKILLS)
    train = (
        t.training.where(complete)
        .join(names, F.col("position") == F.col("position_name"), "inner")
        .select(*SKILLS, "position_code")
        .checkpoint(eager=True)
    )
    n_train = train.count()
    skills = F.array(*[F.col(s).cast("double") for s in SKILLS])
    if n_train < 10:
        return sq.dealt.select(*REQUEST_KEY, "lineup_rank", "name", "position_code", F.lit("formation").alias("source"))
    tuned = forest.tune_forest(train, skills, "position_code")
    # One training record per name, complete ones first, then the smallest skill vector. A missing
    # skill counts as the mean of the training rows.
    means = t.training.agg(*[F.avg(s).alias(s) for s in SKILLS]).first()
    filled = [F.coalesce(F.col(s).cast("double"), F.lit(means[s]), F.lit(0.0)).alias(s) for s in SKILLS]
    own = (
        t.training.groupBy("name")
        .agg(F.min(F.struct(F.expr(f"NOT ({complete})").alias("incomplete"), *filled)).alias("_s"))
        .select("name", *[F.col(f"_s.{s}").alias(s) for s in SKILLS])
    )
    found = sq.lineup.select(*REQUEST_KEY, "lineup_rank", "name").join(own, "name", "left")
    has = found.where(F.col("power").isNotNull())
    missing = found.where(F.col("power").isNull())
    pred = tuned.predict(has, skills, "position_code").select(
        *REQUEST_KEY, "lineup_rank", "name", "position_code", F.lit("model").alias("source")
    )
    unknown = missing.select(*REQUEST_KEY, "lineup_rank", "name", F.lit("unknown").alias("position_code"),
                             F.lit("model").alias("source"))
    return pred.unionByName(unknown)
