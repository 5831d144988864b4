"""Denial propensity learns something real: held-out ranking quality."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from claimstream.operators import propensity
from claimstream.plans.silver import full_load


def test_held_out_auc_beats_chance(spark, data_dir):
    # Denials are only weakly predictable here, so the check uses the largest
    # folder: about 2,400 held-out claims put chance (0.5) over three standard
    # errors below the bar.
    sf = f"{data_dir}/sf0.1"
    feats = propensity.claim_features(full_load(spark, sf, "claims"), full_load(spark, sf, "policies"),
                                      full_load(spark, sf, "fraud_signals"))
    data = propensity.labelled(feats)
    held = F.abs(F.xxhash64("claim_id")) % 5 == 0
    train, test = data.where(~held), data.where(held)
    model = propensity.pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test))
    assert test.count() > 1000
    assert auc > 0.54, auc


def test_scores_every_open_claim_once(spark, sf0001):
    out = propensity.denial_propensity_job(spark, sf0001)
    rows = out.collect()
    ids = [r.claim_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    probs = [r.denial_probability for r in rows]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert probs == sorted(probs, reverse=True)
    statuses = {r.claim_status.strip() for r in rows}
    assert statuses <= set(propensity.OPEN)


def test_nothing_stays_cached(spark, sf0001):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert propensity.denial_propensity_job(spark, sf0001).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before
