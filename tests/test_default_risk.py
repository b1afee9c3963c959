"""Default risk: the score's laws on outcomes that follow from made-up rules."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from mkopo.operators import default_risk
from mkopo.plans import jobs
from mkopo.plans.folders import job_folder
from mkopo.sources.store import TableStore


@pytest.fixture(scope="module")
def contracts(spark, data_root):
    return jobs.portfolio(spark, f"{data_root}/sf0.001").first_payment_outcomes().checkpoint()


def test_score_of_the_exports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    scores = jobs.default_risk_score(spark, folder).toPandas()
    assert len(scores) == jobs.loan_tape(spark, folder).count() and scores.default_probability.between(0, 1).all()
    known = scores[scores.defaulted.notna()]
    outcome, share = known.defaulted.astype(float), known.defaulted.astype(float).mean()
    assert abs(known.default_probability.mean() - share) < 0.03
    assert ((known.default_probability - outcome) ** 2).mean() <= share * (1 - share) + 0.005
    quality = TableStore(spark, job_folder(spark, "default_risk_score", folder)).read("Default_Risk_Quality").first()
    assert 0 < quality.contracts < len(known) / 3


def test_a_family_that_always_defaults_scores_high_on_contracts_left_out(contracts):
    bad = F.coalesce(F.col("_product_family") == "lantern", F.lit(False))
    chosen, left_out = default_risk.split(contracts.withColumn("defaulted", bad))
    model = default_risk.learn(chosen)
    scored = default_risk.score(left_out, model)
    means = dict(scored.join(contracts.select("contract_id", bad.alias("bad")), "contract_id").groupBy("bad").agg(F.avg("default_probability")).collect())
    assert means[True] - means[False] > 0.5
    assert default_risk.quality(scored).first().auc > 0.95


def test_equal_contracts_score_alike_and_unseen_values_get_a_score(contracts):
    model = default_risk.learn(contracts)
    one = contracts.limit(1)
    names = [c for c in contracts.columns if c.startswith("_")]
    odd = one.withColumns({c: F.lit("never seen") for c in names}).unionByName(one.withColumns({c: F.lit(None).cast("string") for c in names}))
    rows = default_risk.score(one.unionByName(one.withColumn("contract_id", F.lit(5))).unionByName(odd), model).collect()
    assert rows[0].default_probability == rows[1].default_probability and all(0 < r.default_probability < 1 for r in rows)


@pytest.mark.parametrize("outcome", [None, True])
def test_scores_without_both_outcomes(contracts, outcome):
    same = contracts.withColumn("defaulted", F.lit(outcome).cast("boolean"))
    scores = default_risk.score(same, default_risk.learn(same)).agg(F.min("default_probability"), F.max("default_probability")).first()
    assert 0 < scores[0] <= scores[1] < 1 and (outcome is None or scores[0] > 0.9)


def test_contracts_are_scored_after_an_observed_query_in_the_same_session(spark, contracts):
    seen = Observation()
    contracts.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    scores = default_risk.score(contracts, default_risk.learn(contracts))
    assert scores.where("default_probability between 0 and 1").count() == seen.get["rows"] > 0
