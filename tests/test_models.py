"""Test model accuracy on held-out data, absence of data leakage, and handling of edge cases."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from studyclock import models
from studyclock.definitions import load_definition, expand_references
from studyclock.sinks.table import VersionedTable
from tests.compare import assert_matches_sql, collect_by_key, connect_duckdb
from tests.rows import make_qc_check, make_tat_metric, report, make_study

MARCH = datetime(2024, 3, 1)
SHARE_COLUMNS = ["xray_share", "ct_share", "mri_share", "nm_share", "night_share"]

# The rows that each model scores, with their ground-truth labels.
SCORED_ROWS_SQL = {
    models.predict_tat_breach: """
        SELECT study_id, CAST(tat_min > limit_min AS INTEGER) AS breached
        FROM $timed_studies WHERE date >= '2024-03-01' AND limit_min IS NOT NULL""",
    models.predict_tat_minutes: """
        SELECT study_id, if(tat_min >= 0, tat_min, NULL) AS tat_min
        FROM $timed_studies WHERE date >= '2024-03-01'""",
    models.predict_qc_rejection: """
        SELECT id AS report_id, if(is_checked, CAST(is_rejected AS INTEGER), NULL) AS rejected
        FROM $judged_reports WHERE created_at >= '2024-03-01'""",
}

SITE_PROFILES_SQL = """
    SELECT
        client_fk AS client_id, count(*) AS studies,
        count(*) FILTER (modalities = 'XRAY') / count(*) AS xray_share,
        count(*) FILTER (modalities = 'CT') / count(*) AS ct_share,
        count(*) FILTER (modalities = 'MRI') / count(*) AS mri_share,
        count(*) FILTER (modalities = 'NM') / count(*) AS nm_share,
        count(*) FILTER (hour(created_at) NOT BETWEEN 8 AND 19) / count(*) AS night_share
    FROM studies WHERE client_fk IS NOT NULL GROUP BY client_fk HAVING count(*) >= 10"""


def area_under_curve(label: pd.Series, score: pd.Series) -> float:
    positives = (label == 1).sum()
    negatives = (label == 0).sum()
    rank_sum = score.rank()[label == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / positives / negatives


def timed_studies(source_dir: str) -> pd.DataFrame:
    with connect_duckdb(source_dir) as conn:
        return conn.sql(load_definition("timed_studies")).df()


@pytest.mark.parametrize(
    ("predict", "label", "least_area", "most_bias"),
    [
        (models.predict_tat_breach, "breached", 0.70, 0.03),
        (models.predict_qc_rejection, "rejected", 0.64, 0.04),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, large_sample, predict, label, least_area, most_bias
):
    scored = predict(spark, large_sample).toPandas()
    assert scored.probability.between(0, 1).all()
    labeled = scored.dropna()
    assert area_under_curve(labeled[label], labeled.probability) >= least_area
    assert abs(labeled.probability.mean() - labeled[label].mean()) <= most_bias


@pytest.fixture
def after_publishing(spark, tmp_path):
    """Return the session after an observed write, which makes it unserializable for tasks."""
    VersionedTable(spark, str(tmp_path)).replace_unless_empty(spark.range(1))
    return spark


def test_predicts_breaches_after_session_has_published(after_publishing, make_source):
    train_studies = [
        make_study(id, datetime(2024, 2, 1), client_fk=id % 2) for id in range(20)
    ]
    source = make_source(
        studies=[
            *train_studies,
            make_study(20, client_fk=0),
            make_study(21, client_fk=1),
        ],
        client_tat_metrics=[make_tat_metric(id, 9999 * (id % 2)) for id in range(20)],
    )
    risk = collect_by_key(
        models.predict_tat_breach(after_publishing, source), "study_id", "probability"
    )
    assert 0 < risk[20] < 0.5 < risk[21] < 1


def test_predicts_rejections_after_session_has_published(after_publishing, make_source):
    train_reports = [report(id, None, id % 2, datetime(2024, 2, 1)) for id in range(20)]
    source = make_source(
        reports=[*train_reports, report(20, None, 0), report(21, None, 1)],
        report_qcs=[
            make_qc_check(id, id, "REJECTED" if id % 2 else "APPROVED")
            for id in range(20)
        ],
    )
    risk = collect_by_key(
        models.predict_qc_rejection(after_publishing, source),
        "report_id",
        "probability",
    )
    assert 0 < risk[20] < 0.5 < risk[21] < 1


def test_predicted_minutes_beat_modality_mean_baseline(spark, large_sample):
    studies = timed_studies(large_sample).query("tat_min >= 0").set_index("study_id")
    studies["log"] = np.log1p(studies.tat_min.astype(float))
    train = studies[studies.date < MARCH]
    holdout = studies[studies.date >= MARCH]
    baseline = holdout.modalities.map(train.groupby("modalities").log.mean()).fillna(
        train.log.mean()
    )

    predicted = (
        models.predict_tat_minutes(spark, large_sample).toPandas().set_index("study_id")
    )
    assert predicted.predicted_min.between(0, 1e9).all()
    log_mae = (
        (np.log1p(predicted.predicted_min[holdout.index]) - holdout.log).abs().mean()
    )
    assert log_mae <= 0.92 * (baseline - holdout.log).abs().mean()


@pytest.mark.parametrize(
    ("predict", "column", "subjects", "outcomes", "link"),
    [
        (
            models.predict_tat_breach,
            "probability",
            "studies",
            "client_tat_metrics",
            "study_id",
        ),
        (
            models.predict_tat_minutes,
            "predicted_min",
            "studies",
            "client_tat_metrics",
            "study_id",
        ),
        (
            models.predict_qc_rejection,
            "probability",
            "reports",
            "report_qcs",
            "report_fk",
        ),
    ],
)
def test_predictions_have_no_label_leakage(
    spark, make_source, messy, messy_rows, predict, column, subjects, outcomes, link
):
    train_ids = {row["id"] for row in messy_rows[subjects] if row["created_at"] < MARCH}
    train_outcomes = [row for row in messy_rows[outcomes] if row[link] in train_ids]
    masked_source = make_source(**messy_rows | {outcomes: train_outcomes})
    full_df = predict(spark, messy)
    masked_df = predict(spark, masked_source)
    assert_matches_sql(
        full_df.drop(column), expand_references(SCORED_ROWS_SQL[predict]), messy
    )

    key = full_df.columns[0]
    predictions = collect_by_key(full_df, key, column)
    assert predictions and all(
        0 <= value < float("inf") for value in predictions.values()
    )
    assert collect_by_key(masked_df, key, column) == pytest.approx(
        predictions, rel=1e-9
    )


@pytest.mark.parametrize(
    "past", [[], [make_tat_metric(1, 999)]], ids=["no examples", "one outcome"]
)
def test_predicts_with_insufficient_training_data(spark, make_source, past):
    studies = [
        make_study(1, datetime(2024, 2, 1)),
        make_study(2, client_fk=None, rules=None),
    ]
    source = make_source(
        studies=studies, client_tat_metrics=past, reports=[report(1, None, None)]
    )
    for name in ("predict_tat_breach", "predict_tat_minutes", "predict_qc_rejection"):
        (row,) = getattr(models, name)(spark, source).collect()
        assert row[1] is None and 0 <= row[2] < 1_000


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample):
    counts = timed_studies(large_sample).groupby(["client_id", "date"]).size().to_dict()
    error = baseline_error = 0
    for site, day, actual, forecast in models.forecast_site_volume(
        spark, large_sample
    ).collect():
        assert actual == counts.get((site, pd.Timestamp(day)), 0) and forecast >= 0
        error += abs(forecast - actual)
        baseline_error += abs(
            counts.get((site, pd.Timestamp(2024, 3, 4 + day.weekday())), 0) - actual
        )
    assert error <= 0.95 * baseline_error


def test_forecast_covers_all_known_sites_and_ignores_holdout_data(spark, make_source):
    forecast_start = datetime(2024, 3, 11)
    train = [
        make_study(1, datetime(2004, 1, 1)),
        make_study(2, forecast_start - timedelta(seconds=1), client_fk=2),
    ]
    holdout = [
        make_study(3, forecast_start),
        make_study(4, forecast_start, client_fk=3),
    ]
    forecasts = [
        {
            row[:2]: row.forecast
            for row in models.forecast_site_volume(spark, source).collect()
        }
        for source in (make_source(studies=train), make_source(studies=train + holdout))
    ]
    assert forecasts[0].keys() == {
        (site, date(2024, 3, day)) for site in (1, 2) for day in range(11, 25)
    }
    assert forecasts[0] == pytest.approx(forecasts[1])


@pytest.mark.parametrize("tables", ["messy", "sample", "large_sample"])
def test_sites_are_assigned_to_nearest_centroid(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    segments_df = models.site_segments(spark, source_dir)
    assert_matches_sql(segments_df.drop("segment"), SITE_PROFILES_SQL, source_dir)
    sites = segments_df.toPandas()
    assert list(sites.sort_values("client_id").segment.unique()) == [1, 2, 3, 4]

    profiles = sites[SHARE_COLUMNS].to_numpy()
    centroids = sites.groupby("segment")[SHARE_COLUMNS].mean().to_numpy()
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(sites)), sites.segment - 1]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    if len(sites) >= 100:
        assert (assigned_distances**2).sum() <= 0.35 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_few_distinct_profiles_get_one_segment_each(spark, make_source):
    site_modality = {1: "MRI", 2: "CT", 3: "MRI"}
    studies = [
        make_study(id, client_fk=id // 10, modalities=site_modality[id // 10])
        for id in range(10, 40)
    ]
    segments_df = models.site_segments(
        spark, make_source(studies=[*studies, make_study(1, client_fk=4)])
    )
    assert collect_by_key(segments_df, "client_id", "segment") == {1: 1, 2: 2, 3: 1}


def test_injected_slowdown_ranks_first_and_contributions_sum_to_total(
    spark, make_source
):
    rng, studies, metrics = Random(2), [], []
    for id in range(8_000):
        month, site, modality = map(rng.choice, [(2, 3), range(5), ("CT", "NM")])
        is_slow = rng.random() < (
            0.7 if (month, site, modality) == (3, 4, "CT") else 0.1
        )
        studies.append(
            make_study(
                id, datetime(2024, month, 9), client_fk=site, modalities=modality
            )
        )
        metrics.append(make_tat_metric(id, 9_999 if is_slow else 1))
    source = make_source(studies=studies, client_tat_metrics=metrics)

    rows = sorted(models.explain_breach_change(spark, source).collect())
    assert rows[0].segment == "client_id = 4 and modality = 'CT'"
    assert rows[0].rate_effect == pytest.approx(0.06, abs=0.015)
    assert sum(row.contribution for row in rows) == pytest.approx(rows[0].total_change)
    assert sum(row.studies_before + row.studies_now for row in rows) == len(studies)


def test_no_segment_is_significant_when_breach_rate_is_stable(spark, large_sample):
    rows = models.explain_breach_change(spark, large_sample).collect()
    assert abs(rows[0].total_change) < 0.01
    assert all(abs(row.z_score) < 4 for row in rows)


@pytest.mark.parametrize("name", models.__all__)
def test_empty_tables_return_empty_results(spark, empty, name):
    assert getattr(models, name)(spark, empty).collect() == []
