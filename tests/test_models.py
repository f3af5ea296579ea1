"""Tests for regressions against dense linear algebra references and ML models on held-out data."""

from __future__ import annotations

import json
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.sql import functions as F

from giftloom.models import classifiers
from giftloom.models.amount_raised import amount_raised_regression
from giftloom.models.features import is_held_out, build_word_hasher
from giftloom.models.fixed_effects import estimate_goal_met_effect, panel_fixed_effects
from giftloom.models.giving_curves import giving_curve_clusters
from giftloom.models.spillovers import (
    crowding_out_regression,
    estimate_peer_effect,
    peer_effect_regression,
)
from giftloom.models.topics import description_topics, event_topic_mix
from giftloom.operators import lda
from giftloom.operators.least_squares import ordinary_least_squares
from giftloom.plans.dataset import Dataset
from giftloom.sources.tables import create_small_dataframe
from giftloom.sources.workspace import materialize
from tests.brute_force import (
    area_under_roc,
    clustered_fit,
    residuals,
    fixed_effects_slope,
)
from tests.helpers import as_tuples, assert_same_rows, run_spec
from tests.made_up import write_tables

CLASSIFIERS = [
    classifiers.goal_success_model,
    classifiers.missing_tag_model,
    classifiers.unlisted_event_fundraisers,
]


def test_amount_raised_regression(cluster_like, odd_dir):
    sql = """
        SELECT
            ln(1 + greatest(usd_total, 0)), 1, ln(goal), ln(1 + coalesce(length(description), 0)),
            (event_count > 0)::INT
        FROM result JOIN fundraiser_text USING (fund_id)
        WHERE isfinite(goal) AND goal > 0
    """
    rows = run_spec("fundraiser_mart", odd_dir, sql, also=["fundraiser_text"])
    sample = np.array(as_tuples(rows))
    outcome = sample[:, 0]
    design = sample[:, 1:]
    count = len(sample)
    design_pinv = np.linalg.pinv(design)
    std_errors = np.sqrt(
        design_pinv**2 @ residuals(design, outcome) ** 2 * count / (count - 4)
    )
    terms = ["intercept", "log_goal", "log_length", "in_event"]
    expected = zip(
        terms,
        (design_pinv @ outcome).tolist(),
        std_errors.tolist(),
        [count] * 4,
        strict=True,
    )
    assert_same_rows(amount_raised_regression(cluster_like, odd_dir), expected)


@pytest.mark.parametrize(
    ("count", "second"),
    [
        (0, "id * id"),
        (3, "id * id"),
        (50, "ln(1000.0)"),
        (50, "0"),
        (50, "0.1 * id + 7"),
    ],
)
def test_unidentified_regressions_return_nulls(count, second, spark):
    df = spark.range(count).selectExpr(
        "sin(id) y", "double(id) a", f"double({second}) b"
    )
    coefficients = ordinary_least_squares(df, "y", ["a", "b"])
    assert {row[1:] for row in coefficients} == {(None, None, count)}


def test_fixed_effects_match_dummy_variable_regression(cluster_like, odd_dir):
    panel = (
        run_spec("fundraiser_day_panel", odd_dir)
        .to_pandas()
        .dropna(subset="goal_met_before")
    )
    effects = [panel.fund_id, panel.day_no.clip(upper=30)]
    fit = fixed_effects_slope(
        panel.goal_met_before, np.log1p(panel.donation_count), effects
    )
    assert_same_rows(
        panel_fixed_effects(cluster_like, odd_dir), [("goal_met_before", *fit)]
    )


@pytest.mark.parametrize("kind", ["odd", "sample"])
def test_crowding_out_matches_dummy_variable_regression(kind, open_tables):
    tables = open_tables(kind)
    sql = """
        SELECT upper(trim(state)) AS state, week_start, sum(COLUMNS('_donations$'))::INT
        FROM result WHERE state NOT IN ('N/A', 'None') GROUP BY 1, 2
    """
    panel = run_spec("state_week_panel", tables.folder, sql).to_pandas()
    x = np.log1p(panel.event_donations)
    y = np.log1p(panel.other_donations)
    expected = (
        "log_event_donations",
        *fixed_effects_slope(x, y, [panel.state, panel.week_start]),
    )
    assert_same_rows(crowding_out_regression(*tables), [expected])


def test_peer_effect_matches_first_difference_regression(cluster_like, odd_dir):
    sql = """
        SELECT
            fund_id,
            lag(size) OVER gifts - lag(size, 2) OVER gifts AS x,
            2 * size - lag(size) OVER gifts - lag(size, 2) OVER gifts AS y
        FROM (SELECT *, CASE WHEN amount > 0 THEN ln(amount) END AS size FROM result)
        WINDOW gifts AS (PARTITION BY fund_id, currencycode ORDER BY gift_no)
    """
    diffs = run_spec("prior_giving_panel", odd_dir, sql).to_pandas().dropna()
    expected = ("log_previous_amount", *clustered_fit(diffs.x, diffs.y, diffs.fund_id))
    assert_same_rows(peer_effect_regression(cluster_like, odd_dir), [expected])


@pytest.mark.parametrize("planted", [0.0, 0.4])
def test_recovers_simulated_peer_effect_from_short_sequences(planted, spark):
    rng, rows = Random(0), []
    for fund_id in range(3000):
        fund_mean = rng.gauss(3, 1)
        deviation = rng.gauss(0, 1)
        for second in range(5):
            deviation = planted * deviation + rng.gauss(0, (1 - planted**2) ** 0.5)
            rows.append(
                (
                    f"{fund_id}-{second}",
                    str(fund_id),
                    "USD",
                    second,
                    np.exp(fund_mean + deviation),
                )
            )
    schema = "donation_id string, fund_id string, currencycode string, second long, amount double"
    donations_df = create_small_dataframe(spark, rows, schema)
    fit = estimate_peer_effect(
        donations_df.withColumn("created_at", F.timestamp_seconds("second"))
    ).first()
    assert fit.std_error < 0.03 and fit.estimate == pytest.approx(
        planted, abs=3 * fit.std_error
    )


@pytest.mark.parametrize("query", [crowding_out_regression, peer_effect_regression])
def test_spillovers_on_empty_tables(query, spark, empty_dir):
    assert as_tuples(query(spark, empty_dir).drop("term")) == [(None, None, 0, 0)]


@pytest.mark.parametrize(
    ("lengths", "met_from"), [([], 0), ([1, 1], 0), ([9, 40], 99), ([9, 40, 3], 4)]
)
def test_regressor_absorbed_by_fixed_effects_has_null_estimate(
    lengths, met_from, spark
):
    rows = [
        (str(fund_id), day, (day * 7 + fund_id) % 5, day >= met_from)
        for fund_id, length in enumerate(lengths)
        for day in range(length)
    ]
    schema = "fund_id string, day_no int, donation_count long, goal_met_before boolean"
    expected = ("goal_met_before", None, None, len(rows), len(lengths))
    assert as_tuples(
        estimate_goal_met_effect(create_small_dataframe(spark, rows, schema))
    ) == [expected]


@pytest.mark.parametrize(
    ("query", "label", "floor"),
    [
        (classifiers.goal_success_model, "met_goal", 0.68),
        (classifiers.unlisted_event_fundraisers, "in_event", 0.75),
    ],
)
def test_held_out_auc(query, label, floor, spark, sample_dir, tmp_path):
    test_set = (
        query(spark, sample_dir, str(tmp_path)).filter("held_out").toArrow().to_pydict()
    )
    auc = area_under_roc(test_set[label], test_set["probability"])
    report = json.loads(next(tmp_path.glob("*/quality.json")).read_text())
    assert auc >= floor and report["area_under_roc"] == pytest.approx(auc)
    assert report["converged"] and list(tmp_path.glob("*/model/stages"))


def test_held_out_tag_accuracy(spark, sample_dir, tmp_path):
    predictions = (
        classifiers.missing_tag_model(spark, sample_dir, str(tmp_path))
        .toPandas()
        .dropna()
    )
    test_set = predictions[predictions.held_out]
    train_set = predictions[~predictions.held_out]
    accuracy = (test_set.tag == test_set.predicted_tag).mean()
    assert (
        accuracy >= 0.45 and accuracy > (test_set.tag == train_set.tag.mode()[0]).mean()
    )
    assert set(predictions.predicted_tag) <= set(train_set.tag)
    report = json.loads((tmp_path / "missing_tags" / "quality.json").read_text())
    assert report["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize("label", ["tag", "met_goal", "in_event"])
def test_models_have_no_label_leakage_and_are_case_insensitive(
    label, spark, sample_dir, tmp_path
):
    dataset = Dataset(spark, sample_dir)
    altered_pages_df = dataset.pages.withColumns(
        {
            "tag": F.when(is_held_out() & (label == "tag"), "Leaked").otherwise(
                F.col("tag")
            ),
            "progress": F.when(is_held_out(), -F.col("progress")).otherwise(
                F.col("progress")
            ),
            "description": F.translate("description", "aeiou", "AEIOU"),
        }
    )
    predict = {
        "tag": lambda pages_df, _, folder: classifiers.predict_tags(pages_df, folder),
        "met_goal": classifiers.predict_goal_success,
        "in_event": classifiers.predict_listing,
    }[label]
    baseline_df = predict(dataset.pages, dataset.links, str(tmp_path / "plain"))
    links_df = (
        dataset.links.filter(~is_held_out()) if label == "in_event" else dataset.links
    )
    actual_df = predict(altered_pages_df, links_df, str(tmp_path / "altered"))
    assert (
        not actual_df.select("fund_id", label)
        .subtract(baseline_df.select("fund_id", label))
        .isEmpty()
    )
    assert_same_rows(
        actual_df.drop(label, "suggested"), baseline_df.drop(label, "suggested")
    )


@pytest.mark.parametrize("query", CLASSIFIERS)
@pytest.mark.parametrize(
    "fund_ids", [["10", "11"], ["10", "12"]], ids=["untrained", "one_example"]
)
def test_classifiers_score_every_row_with_minimal_training_data(
    query, fund_ids, spark, tmp_path
):
    pages = [
        {"fund_id": fund_id, "goal": "5", "progress": "1", "tag": "A"}
        for fund_id in fund_ids
    ]
    rows = query(spark, write_tables(tmp_path, raw_fundraisers=pages)).collect()
    assert sorted(row.fund_id for row in rows) == fund_ids
    if query is classifiers.missing_tag_model:
        assert {row[-2:] for row in rows} == {
            ("A", 1.0) if "12" in fund_ids else (None, None)
        }
    else:
        assert all(0 <= row.probability <= 1 for row in rows)


@pytest.mark.parametrize(
    "query", [*CLASSIFIERS, description_topics, giving_curve_clusters]
)
def test_ml_models_on_empty_tables(query, spark, empty_dir):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", [*CLASSIFIERS, description_topics])
def test_ml_models_on_dirty_data(query, cluster_like, odd_dir):
    scores = (
        query(cluster_like, odd_dir)
        .toPandas()
        .select_dtypes(float)
        .squeeze(axis="columns")
    )
    assert len(scores) and scores.between(0, 1).all()


def test_giving_curve_clusters(spark, sample_dir, tmp_path):
    sql = """
        SELECT
            fund_id,
            len(list_filter([1, 3, 7, 14, 30], lambda start: start <= day_no)) AS period,
            donation_count
        FROM result WHERE donation_count > 0
    """
    panel = run_spec("fundraiser_day_panel", sample_dir, sql).to_pandas()
    expected = pd.crosstab(
        panel.fund_id,
        panel.period,
        panel.donation_count,
        aggfunc="sum",
        normalize="index",
    )
    curves = (
        giving_curve_clusters(spark, sample_dir, str(tmp_path))
        .orderBy("fund_id")
        .toPandas()
    )
    points = np.stack(curves.shares)
    labels = curves.cluster_no.to_numpy()
    assert list(curves.fund_id) == list(expected.index) and np.allclose(
        points, expected
    )

    centroids = np.stack([points[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert np.choose(labels, sq_distances.T).sum() <= 0.6 * points.var(
        axis=0
    ).sum() * len(points)
    assert len(pd.read_parquet(tmp_path / "giving_curve_centres.parquet")) == 5


@pytest.mark.parametrize(("themes", "draws"), [("abcdef", 12), ("abcd", 200)])
def test_topic_model_recovers_synthetic_topics(themes, draws, spark, tmp_path):
    rng, suffixes = Random(0), "klmnopqrstuvwxyz"
    documents = [
        (
            f"{theme}{index}",
            " ".join(theme * 3 + suffix for suffix in rng.choices(suffixes, k=draws)),
        )
        for theme in themes
        for index in range(120)
    ]
    documents.append(("a-wordless", "1 2"))
    texts_df = create_small_dataframe(
        spark, documents, "fund_id string, description string"
    )
    links_df = texts_df.select(
        F.substring("fund_id", 1, 1).alias("event_id"), "fund_id"
    )

    mix = event_topic_mix(texts_df, links_df, str(tmp_path)).toPandas()

    assert np.allclose(mix.groupby("event_id").share.sum(), [1] * len(themes))
    assert mix.groupby("event_id").story_count.max().tolist() == [121] + [120] * (
        len(themes) - 1
    )
    top_word_precision = [
        np.mean([word[0] == event for word in words])
        for event, words in zip(mix.event_id, mix.top_words, strict=True)
    ]
    assert (mix.share * top_word_precision).sum() / len(themes) > 0.7


def test_topic_model_is_trained_in_parallel_and_saved(spark, tmp_path, monkeypatch):
    def spy_map_in_arrow(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return map_in_arrow(df, *args)

    # Generate synthetic descriptions in a single partition.
    description = F.translate(
        F.format_string("%d %d", F.col("id") % 7, "id"), "0123456789", "abcdefghij"
    )
    texts_df = spark.range(0, 2000, 1, 1).select(
        F.col("id").cast("string"), description
    )
    texts_df = texts_df.toDF("fund_id", "description")
    partition_counts = []
    map_in_arrow = type(texts_df).mapInArrow
    monkeypatch.setattr(type(texts_df), "mapInArrow", spy_map_in_arrow)

    event_topic_mix(
        texts_df,
        texts_df.select(F.lit("e").alias("event_id"), "fund_id"),
        str(tmp_path),
    )

    assert partition_counts == [min(spark.sparkContext.defaultParallelism, 2)] * 12
    model = PipelineModel.load(str(tmp_path / "model"))
    stored_df = texts_df.join(
        spark.read.parquet(str(tmp_path / "fundraiser_topics.parquet")), "fund_id"
    )
    rows = model.transform(
        stored_df.withColumn("words", F.split("description", " "))
    ).collect()
    assert len(rows) == 2000 and all(
        np.allclose(row.topics, row.shares) for row in rows
    )


@pytest.mark.parametrize("lengths", [[3], [0, 4], [0, 1, 5, 30, 150] * 40], ids=len)
def test_block_lda_training_matches_mllib(lengths, spark, monkeypatch):
    monkeypatch.setattr(lda, "BLOCK_WORDS", 100)
    monkeypatch.setattr(lda, "LEAST_TASK_DOCUMENTS", 40)
    rng = Random(0)
    rows = [
        ([str(word) for word in rng.sample(range(300), length)],) for length in lengths
    ]
    words_df = create_small_dataframe(spark, rows, "words array<string>").repartition(3)
    documents_df = materialize(
        build_word_hasher().setNumFeatures(512).transform(words_df)
    )
    estimator = LDA(
        featuresCol="slots",
        k=3,
        maxIter=5,
        subsamplingRate=1.0,
        learningOffset=0.1,
        topicConcentration=0.002,
        docConcentration=[0.3],
        optimizeDocConcentration=False,
        seed=0,
    )

    expected = estimator.fit(documents_df)
    actual = lda.fit_online_lda(estimator, documents_df)

    assert np.allclose(
        actual.topicsMatrix().toArray(), expected.topicsMatrix().toArray(), rtol=1e-6
    )
