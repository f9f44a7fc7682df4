"""Tests comparing the ridge baseline with a reference least-squares fit on all rows."""

import pytest

from sidelined.models.encoding import Encoding
from sidelined.models.ridge import fit_ridge
from sidelined.plans import training
from tests import plain
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def labelled(odd_panel):
    return plain.to_sorted_pandas(odd_panel.labelled)


def test_coefficients_match_reference(spark, odd_dir, labelled):
    expected = plain.ridge(labelled[labelled.split == "train"]).to_dict()
    assert dict(training.ridge_coefficients(spark, odd_dir).collect()) == pytest.approx(
        expected, abs=1e-8
    )


def test_predictions_match_reference(spark, odd_dir, labelled):
    train_pdf = labelled[labelled.split == "train"]
    holdout_pdf = labelled[labelled.split != "train"]
    predictions = plain.to_sorted_pandas(training.ridge_predictions(spark, odd_dir))
    assert predictions.actual_days.tolist() == holdout_pdf.next_season_days.tolist()
    assert predictions.predicted_days.to_numpy() == pytest.approx(
        plain.predict_ridge_days(train_pdf, holdout_pdf), abs=1e-8
    )


def test_backtest_trains_only_on_prior_seasons(spark, odd_dir, labelled):
    expected = []
    for season, season_pdf in labelled[labelled.season_id >= 2019].groupby("season_id"):
        train_pdf = labelled[labelled.season_id < season]
        expected.append(
            (
                season,
                len(train_pdf),
                *plain.scores(
                    season_pdf.next_season_days,
                    plain.predict_ridge_days(train_pdf, season_pdf),
                ),
            )
        )
    assert to_sorted_tuples(training.ridge_backtest(spark, odd_dir)) == [
        pytest.approx(row) for row in expected
    ]


def test_constant_features_and_unseen_categories_do_not_affect_predictions(
    odd_panel, labelled
):
    train_df = (
        odd_panel.split("train")
        .where("position_group <> 'Goalkeeper'")
        .selectExpr("* EXCEPT (age)", "0.1D AS age")
    )
    model = fit_ridge(train_df, Encoding.fit(train_df))

    assert "position_group=Goalkeeper" not in model.encoding.names
    assert dict(model.terms())["age"] == 0
    predictions = plain.to_sorted_pandas(
        model.predict(odd_panel.labelled)
    ).predicted_days.to_numpy()
    assert predictions == pytest.approx(
        plain.predict_ridge_days(plain.to_sorted_pandas(train_df), labelled), abs=1e-7
    )


def test_fit_raises_on_empty_input(odd_panel):
    with pytest.raises(ValueError, match="no rows"):
        fit_ridge(odd_panel.split(), Encoding.for_levels([]))
