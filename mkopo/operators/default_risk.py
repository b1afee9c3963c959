"""Probability that a contract misses its first payment, learned from contracts whose first month is over.

A logistic regression over the contract's own columns. Values of different columns are weighed
separately, so nulls and values that no past contract had just add nothing.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mkopo.operators.ledger import financed
from mkopo.plans.folders import shared_folder
from mkopo.settings import Settings

NAMES = ("company", "country", "product_family", "baseunit_productname", "gender", "occupation", "source_of_light")
AMOUNTS = ("household_size", "has_accessory", "down_payment_usd", "daily_payment_amount_usd", "contract_tenor_days", "contract_value_usd")
#: Slots for the values of all columns; values that share one are weighed alike.
SLOTS = 1 << 12
#: Contracts that must speak for a value before it counts half: rare values stay near the average.
CAUTION = 20
#: One contract in HELD_OUT is left out of learning, to measure the score on.
HELD_OUT = 5


def _value(column: str) -> Column:
    """Names without regard to case and spaces; amounts by the power of 1.5 that they reach, so that few values stand for all."""
    if column in NAMES:
        return F.lower(F.trim(F.regexp_replace(column, r"\s+", " ")))
    size = F.col(column).cast("double")
    return F.when(size > 0, F.floor(F.log(size) / F.log(F.lit(1.5)))).when(size <= 0, F.lit(-99)).cast("string")


def known_outcomes(prepared: DataFrame, fpd: DataFrame, cutoff: Column, settings: Settings) -> DataFrame:
    """Financed contracts with their features, and defaulted: whether the first payment was missed, null while unknown."""
    outcome = fpd.filter(F.col("fpd_month") <= cutoff).select("contract_id", F.col("FPD_flag").alias("defaulted"))
    columns = [c for c in (*NAMES, *AMOUNTS) if c in prepared.columns]
    features = [_value(c).alias(f"_{c}") for c in columns]
    return financed(prepared, settings).select("contract_id", "company", *features).join(outcome, "contract_id", "left")


def _hasher(contracts: DataFrame) -> FeatureHasher:
    return FeatureHasher(inputCols=[c for c in contracts.columns if c.startswith("_")], outputCol="features", numFeatures=SLOTS)


def learn(contracts: DataFrame) -> LogisticRegressionModel:
    """Fits the score on contracts with a known outcome.

    Contracts with the same features are counted first, so that the passes over the data read one
    row for each combination. Half a default and half a paid contract without features keep the
    score between 0 and 1 where all known outcomes agree or there are none.

    The model is saved under the shared folder and read back. A fitted model holds on to the session
    through its training summary and can't be sent to tasks once the session has observed a query; a
    saved one has no summary.
    """
    hasher = _hasher(contracts)
    features = hasher.getInputCols()
    known = contracts.filter(F.col("defaulted").isNotNull())
    counts = known.groupBy(*features, F.col("defaulted").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    prior = contracts.sparkSession.range(2).select(
        *(F.lit(None).cast("string").alias(c) for c in features), F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight")
    )
    rows = hasher.transform(counts.unionByName(prior)).select("features", "label", "weight").persist()
    try:
        total = rows.agg(F.sum("weight")).first()[0]
        # the penalty counts as much as CAUTION contracts at any size of the portfolio
        regression = LogisticRegression(weightCol="weight", regParam=CAUTION / (total + CAUTION), tol=1e-5, maxIter=50, standardization=False)
        model = regression.fit(rows)
    finally:
        rows.unpersist()
    path = f"{shared_folder(contracts.sparkSession)}/mkopo/default_risk_models/{uuid.uuid4().hex}"
    model.save(path)
    return LogisticRegressionModel.load(path)


def score(contracts: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """One row per contract with its outcome, null while unknown, and its default probability."""
    scored = model.transform(_hasher(contracts).transform(contracts))
    return scored.select("contract_id", "company", "defaulted", vector_to_array("probability")[1].alias("default_probability"))


def split(contracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The contracts to learn from, and those left out, by a hash of the id."""
    left_out = F.pmod(F.xxhash64("contract_id"), F.lit(HELD_OUT)) == 0
    return contracts.filter(~left_out), contracts.filter(left_out)


def quality(scored: DataFrame) -> DataFrame:
    """One row: how well the score fits known outcomes.

    squared_error is that of the score and flat_error that of giving every contract the share that
    defaulted; auc is the chance that a defaulted contract scores higher than a paid one, to a
    thousandth of the scale.
    """
    known = scored.filter(F.col("defaulted").isNotNull()).select(F.col("defaulted").cast("double").alias("y"), F.col("default_probability").alias("p"))
    steps = known.groupBy(F.floor(F.col("p") * 1000).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("bad"), F.sum("p").alias("p"), F.sum((F.col("p") - F.col("y")) ** 2).alias("error")
    )
    ordered = steps.selectExpr("*", "sum(n - bad) over (order by step) - (n - bad) / 2 as paid_below")
    share = F.sum("bad") / F.sum("n")
    return ordered.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("contracts"),
        share.alias("share_defaulted"),
        (F.sum("p") / F.sum("n")).alias("mean_probability"),
        (F.sum("error") / F.sum("n")).alias("squared_error"),
        (share * (1 - share)).alias("flat_error"),
        F.try_divide(F.sum(F.col("bad") * F.col("paid_below")), F.sum("bad") * F.sum(F.col("n") - F.col("bad"))).alias("auc"),
    )
