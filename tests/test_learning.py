import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import expr
from sitesift.operators.evaluation import judged_pairs
from sitesift.plans import training
from sitesift.queries import inputs
from sitesift.sources.tables import load_table
from tests.brute_force import BruteForce
from tests.brute_force.corpus import words
from tests.helpers import assert_same_rows, collect_rows, write_table


@pytest.fixture(scope="module")
def sample(sample_dir):
    return BruteForce(sample_dir)


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir, store):
    index = inputs.build_scanned_index(spark, odd_dir)
    queries = load_table(spark, odd_dir, "saved_queries")
    judged = judged_pairs(
        load_table(spark, odd_dir, "result_ratings"), queries, index.docs
    )
    relabeled = judged.withColumn(
        "relevance", expr("if(query_id % 5 = 0, 3, relevance)")
    )
    predictions = (
        training.train_relevance(index, queries, pairs, store)
        for pairs in (judged, relabeled)
    )
    assert_same_rows(*(collect_rows(df.drop("relevance")) for df in predictions))


def test_latency_model_predicts_zero_with_empty_training_set(spark, odd_dir, store):
    holdout = inputs.load_search_requests(spark, odd_dir).where("request_id % 5 = 0")
    predictions = training.train_latency(
        inputs.build_scanned_index(spark, odd_dir), holdout, store
    )
    assert set(collect_rows(predictions.select("predicted_ms"))) == {(0.0,)}
