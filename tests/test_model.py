"""The click model beats the constant click rate on the holdout day."""

import math

from pyspark.sql import functions as F

from logsift.plans import model


def test_click_model_beats_constant_rate(spark, sf001):
    train, holdout = model.split_holdout(model.tagged_with_day(spark, sf001))
    rate = train.agg(F.avg("label")).first()[0]
    preds = model.click_model_train(spark, sf001).collect()
    assert len(preds) == holdout.count()
    assert all(0 < r.pred < 1 for r in preds)
    ll = -sum(r.label * math.log(r.pred) + (1 - r.label) * math.log(1 - r.pred) for r in preds) / len(preds)
    const = -sum(r.label * math.log(rate) + (1 - r.label) * math.log(1 - rate) for r in preds) / len(preds)
    assert ll < const


def test_scored_groups_are_calibrated(spark, sf001):
    g = model.group_likelihood_scored(spark, sf001)
    tot = g.where(F.col("group").startswith("advid:")).agg(F.sum("sumPred"), F.sum("sumLabel")).first()
    assert abs(tot[0] - tot[1]) <= 0.1 * tot[1]
    assert g.where(F.col("loglikelihoodratio") > 1e-9).count() == 0
