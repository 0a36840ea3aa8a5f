"""Test that training and forecasting collect little data to the driver, regardless of input size."""

import pickle
from datetime import date

import pytest

from curbcast.models import boosting
from curbcast.plans import snapshots, training
from tests.support import create_seasonal_features

SMALL_PARAMS = boosting.BoostingParams(max_iter=2, max_leaf_nodes=4)


def test_prediction_does_not_broadcast_per_zone_data(spark, folder, capsys):
    features_df = create_seasonal_features(spark)
    fitted_model = boosting.fit(features_df, SMALL_PARAMS)
    fitted_model.save(folder / "model")
    for model in (fitted_model, boosting.BoostedModel.load(folder / "model")):
        predictions_df = model.transform(features_df)
        assert len(predictions_df.collect()) == features_df.count()
        predictions_df.explain()
        plan = capsys.readouterr().out
        assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the pickled size in bytes of each ``DataFrame.collect`` result during the test."""
    df_class, sizes = type(spark.range(0)), []
    original_collect = df_class.collect

    def collect_and_record_size(df):
        rows = original_collect(df)
        sizes.append(len(pickle.dumps(rows)))
        return rows

    monkeypatch.setattr(df_class, "collect", collect_and_record_size)
    return sizes


def test_histograms_are_not_collected_even_at_minimum_parallelism(spark, collected):
    assert len(boosting.fit(create_seasonal_features(spark), SMALL_PARAMS).trees) == 2
    assert 0 < sum(collected) < 30_000


def test_collect_size_is_bounded_from_snapshot_to_registration(
    spark, project, collected
):
    snapshot = snapshots.create_snapshot(
        project, create_seasonal_features(spark), date(2025, 1, 26)
    )
    result = training.train_challenger(project, snapshot, {"small": SMALL_PARAMS})
    assert (result["train_rows"], result["validation_rows"]) == (
        6 * 14 * 24,
        6 * 5 * 24,
    )
    assert max(collected) < 15_000
