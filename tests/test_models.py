"""The model hook, the trained polarity model and the entity report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from postlens.operators.report import entity_report
from postlens.plans import job_runs
from postlens.plans.ratings import evaluate_scorer_against_ratings


def test_trained_model_meets_the_quality_bar(spark, data_root):
    root = f"{data_root}/sf0.1"
    test = job_runs.train_polarity_classifier(spark, root)
    acc = test.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    ids = test.select("id")
    lexicon = evaluate_scorer_against_ratings(spark, root)
    assert ids.count() > 50
    assert acc >= 0.45
    overall = lexicon.where("label = predicted").agg(F.sum("share")).first()[0]
    assert acc >= overall - 0.1
