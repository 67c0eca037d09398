"""What the plans of the heavy jobs read and compute."""

import re

import pytest

from plyframe.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.game_accuracy, jobs.eval_swings, jobs.running_accuracy, jobs.accuracy_heatmap,
                                 jobs.accuracy_by_rating, jobs.family_accuracy,
                                 jobs.opening_comebacks, jobs.eval_coverage])
def test_scoring_reads_evaluations_alone(spark, sf001, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")  # the schema that is read, in full
    try:
        text = plan(job(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert set(re.findall(r"moves:array<struct<([^>]*)>", text)) == {"eval:double"}


@pytest.mark.parametrize("job", [jobs.accuracy_by_rating, jobs.accuracy_quantiles, jobs.player_samples])
def test_prefix_sums_are_computed_once_per_series(spark, sf001, job):
    df = job(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= text.count("aggregate(") <= 3


@pytest.mark.parametrize("job", [jobs.pgn_tags, jobs.game_headers, jobs.valid_games, jobs.select_games, jobs.pgn_rebuild])
def test_tags_are_folded_once(spark, sf001, job):
    text = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # the fold is the only expression that keeps each tag's first position
    assert len(re.findall(r"aggregate\(transform\(filter\(split", text)) == 1


def test_plies_are_written_as_json_once_a_game(spark, sf001):
    plan = jobs.games_encode(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("StructsToJsonEvaluator") == 4  # the plies and the three series
