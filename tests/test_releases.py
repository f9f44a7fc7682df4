"""Tests for model directories with hundreds of releases."""

from datetime import datetime, timedelta
from math import expm1

import pytest

from sidelined.models import releases
from sidelined.plans import evaluation
from sidelined.sources.schemas import BUNDLES, REQUESTS
from sidelined.streaming import scoring
from tests.by_hand import make_simple_bundle, write_tables
from tests.support import make_input_df, to_sorted_tuples, write_rows

NUM_RELEASES = 250


def day(offset: float) -> datetime:
    return datetime(2026, 1, 1) + timedelta(offset)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    """Write one release per day, each adding ``model_id / 32`` to the predicted log-days."""
    output_dir = tmp_path_factory.mktemp("models")
    records = [
        make_simple_bundle(model_id, day(model_id), model_id / 32).to_record()
        for model_id in range(NUM_RELEASES)
    ]
    write_rows(output_dir / f"{BUNDLES}.parquet", BUNDLES, records)
    return str(output_dir)


def test_model_comparison_includes_all_releases(spark, model_dir, tmp_path):
    report = evaluation.model_comparison(
        spark, write_tables(tmp_path), model_dir
    ).collect()
    mae_by_model = {row.model_id: row.mae_days for row in report if row.split == "test"}
    assert len(report) == 3 * NUM_RELEASES
    assert mae_by_model == pytest.approx(
        {model_id: abs(61 - expm1(model_id / 32)) for model_id in range(NUM_RELEASES)}
    )


def test_streaming_uses_release_active_at_request_time(spark, model_dir, tmp_path):
    request_times = {
        request_id: day(request_id + request_id % 2 / 2)
        for request_id in range(-1, NUM_RELEASES)
    } | {-2: None}
    rows = [
        {"request_id": request_id, "received_at": received_at, "body": "{}"}
        for request_id, received_at in request_times.items()
    ]
    write_rows(tmp_path / "in" / "all.parquet", REQUESTS, rows)
    scoring.score_across_releases(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", model_dir
    ).awaitTermination()

    responses_df = scoring.release_replies(spark, f"{tmp_path}/out").read()
    assert to_sorted_tuples(
        responses_df.selectExpr("request_id", "model_id", "predicted_days_missed")
    ) == [
        (-2, None, None),
        (-1, None, None),
        *((i, i, round(expm1(i / 64), 1)) for i in range(NUM_RELEASES)),
    ]


def test_release_cache_loads_only_required_weights_once(spark, model_dir, monkeypatch):
    loaded_releases = []
    original_load = releases.load_releases
    monkeypatch.setattr(
        releases,
        "load_releases",
        lambda *args: loaded_releases.extend(args[-1]) or original_load(*args),
    )
    cache = releases.ReleaseCache(spark, model_dir)
    for day_offsets in ([3.5, 400], [400], [], [3, 7]):
        list(
            cache.deal(
                make_input_df(
                    spark,
                    REQUESTS,
                    [{"received_at": day(offset)} for offset in day_offsets],
                )
            )
        )
    assert [release.model_id for release in loaded_releases] == [3, 249, 7]
