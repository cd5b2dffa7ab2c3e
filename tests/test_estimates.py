"""Tests for sketch accuracy against exact results and model quality on holdout sets."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from decimal import Decimal

import pytest

from reelsync.plans.models.genres import genre_suggestion
from reelsync.plans.models.ratings import rating_estimate
from reelsync.plans.monitoring import estimates
from reelsync.sources.tables import read_published
from tests.compare import (
    assert_rows_equal,
    collect_dicts,
    sql_rows,
    collect_sorted_tuples,
)
from tests.odd_catalog import (
    at,
    make_change_row,
    generate_edge_case_tables,
    write_tables,
)


@pytest.fixture(scope="module", params=["data", "crowded"])
def log_dir(request, tmp_path_factory):
    """Return the standard data directory, or one whose change log has too many ids for any sketch to be exact."""
    if request.param != "crowded":
        return request.getfixturevalue(f"{request.param}_dir")
    rng = random.Random(5)
    ids = [f"row{i}" for i in range(90_000)]
    ids += [f"hot{count}" for count in range(80, 260, 3) for _ in range(count)]
    rng.shuffle(ids)
    rows = []
    for change_id, row_id in enumerate(ids):
        committed_at = at("2025-01-01") + timedelta(seconds=10 * change_id)
        updated_at = committed_at - timedelta(seconds=rng.lognormvariate(0, 3) - 1)
        rows.append(
            make_change_row(
                change_id, "filmwork", row_id, updated_at, committed_at=committed_at
            )
        )
    return write_tables(tmp_path_factory.mktemp("crowded"), {"catalog_change": rows})


def test_approx_changed_id_counts_are_within_five_percent(spark, log_dir):
    ids_by_day = defaultdict(list)
    for row in sql_rows(log_dir, "SELECT entity, id, committed_at FROM catalog_change"):
        ids_by_day[row["entity"], row["committed_at"].astimezone(UTC).date()].append(
            row["id"]
        )
    rows = collect_sorted_tuples(estimates.approx_changed_ids(spark, log_dir))
    assert sorted(row[:2] for row in rows) == sorted(ids_by_day)
    for entity, day, deliveries, daily_estimate, weekly_estimate in rows:
        weekly_ids = {
            row_id
            for days_ago in range(7)
            for row_id in ids_by_day.get((entity, day - timedelta(days_ago)), [])
        }
        assert deliveries == len(ids_by_day[entity, day])
        assert daily_estimate == pytest.approx(
            len(set(ids_by_day[entity, day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_ids), rel=0.05, abs=2)


def test_commit_lag_percentiles_are_observed_values_within_rank_tolerance(
    spark, log_dir
):
    lags = defaultdict(list)
    lag_sql = "SELECT DISTINCT change_id, entity, epoch_us(committed_at) - epoch_us(updated_at) AS lag"
    for row in sql_rows(
        log_dir,
        f"{lag_sql} FROM catalog_change WHERE updated_at IS NOT NULL ORDER BY lag",
    ):
        lags[row["entity"]].append(row["lag"])
    rows = collect_sorted_tuples(estimates.approx_commit_lag(spark, log_dir))
    assert sorted(row[:2] for row in rows) == [
        (entity, pct) for entity in sorted(lags) for pct in (50, 90, 95, 99)
    ]
    for entity, percentile, num_changes, lag in rows:
        min_rank = bisect_left(lags[entity], lag) + 1
        max_rank = bisect_right(lags[entity], lag)
        tolerance = 0.002 * num_changes + 1
        assert num_changes == len(lags[entity]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= num_changes * percentile / 100
            <= max_rank + tolerance
        )


def test_hot_rows_include_all_heavy_hitters_and_exclude_infrequent_ids(spark, log_dir):
    counts = Counter(
        (row["entity"], row["id"])
        for row in sql_rows(log_dir, "SELECT entity, id FROM catalog_change")
    )
    totals = Counter(entity for entity, _ in counts.elements())
    rows = collect_sorted_tuples(estimates.approx_hot_rows(spark, log_dir))
    assert {row[:2] for row in rows} >= {
        key for key, count in counts.items() if count >= 0.002 * totals[key[0]]
    }
    for entity, row_id, deliveries, feed_deliveries in rows:
        assert feed_deliveries == totals[entity]
        assert (
            counts[entity, row_id]
            >= 0.001 * feed_deliveries
            >= abs(deliveries - counts[entity, row_id])
        )


def is_held_out(film_id):
    return film_id.endswith(("0", "1", "2"))


def test_genre_model_beats_majority_class_baseline(spark, large_sample_dir, tmp_path):
    genres_by_film = {
        film["id"]: {genre["id"] for genre in film["genres"]}
        for film in sql_rows(large_sample_dir, "FROM {{genres_per_film}}")
    }
    rows = collect_dicts(genre_suggestion(spark, large_sample_dir, str(tmp_path)))
    splits = {
        film: "holdout" if labels else "unlabeled"
        for film, labels in genres_by_film.items()
        if not labels or is_held_out(film)
    }
    assert sorted((row["film_id"], row["split"]) for row in rows) == sorted(
        splits.items()
    )

    train_label_counts = Counter(
        genre
        for film, labels in genres_by_film.items()
        if film not in splits
        for genre in labels
    )
    assert all(
        row["genre_id"] in train_label_counts and 0 < row["confidence"] <= 1
        for row in rows
    )
    holdout = [row for row in rows if row["split"] == "holdout"]
    hit_rate = sum(
        row["genre_id"] in genres_by_film[row["film_id"]] for row in holdout
    ) / len(holdout)
    baseline = sum(
        train_label_counts.most_common(1)[0][0] in genres_by_film[row["film_id"]]
        for row in holdout
    ) / len(holdout)
    assert hit_rate >= baseline + 0.3
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/genre_model/scores"),
        [(len(holdout), hit_rate, baseline)],
    )


def test_rating_model_beats_mean_baseline(spark, large_sample_dir, tmp_path):
    ratings = {
        film["id"]: film["rating"]
        for film in sql_rows(large_sample_dir, "SELECT id, rating FROM film")
    }
    rows = collect_dicts(rating_estimate(spark, large_sample_dir, str(tmp_path)))
    non_train_ratings = {
        film: rating
        for film, rating in ratings.items()
        if rating is None or is_held_out(film)
    }
    assert (
        len(rows) == len(non_train_ratings)
        and {row["film_id"]: row["rating"] for row in rows} == non_train_ratings
    )
    assert all(
        0 <= row["estimate"] <= 10
        and (row["split"] == "unrated") == (row["rating"] is None)
        for row in rows
    )

    train_ratings = [
        float(rating)
        for film, rating in ratings.items()
        if film not in non_train_ratings
    ]
    holdout = [
        (float(row["rating"]), row["estimate"])
        for row in rows
        if row["split"] == "holdout"
    ]
    rmse = math.sqrt(
        sum((rating - estimate) ** 2 for rating, estimate in holdout) / len(holdout)
    )
    baseline_rmse = math.sqrt(
        sum(
            (rating - sum(train_ratings) / len(train_ratings)) ** 2
            for rating, _ in holdout
        )
        / len(holdout)
    )
    assert rmse <= 0.75 * baseline_rmse
    [scores] = collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/rating_model/scores")
    )
    assert scores == pytest.approx((len(holdout), rmse, baseline_rmse))


@pytest.mark.parametrize("job", [genre_suggestion, rating_estimate])
def test_models_are_independent_of_holdout_labels_and_row_order(
    spark, odd_dir, tmp_path, job, request
):
    expected = collect_sorted_tuples(job(spark, odd_dir).drop("rating"))
    tables = {name: rows[::-1] for name, rows in generate_edge_case_tables().items()}
    genre_ids = {genre[0] for genre in tables["genre"]}
    if job is genre_suggestion:
        tables["film_genre"] = [
            (film, "g3" if is_held_out(film) and genre in genre_ids else genre)
            for film, genre in tables["film_genre"]
        ]
    else:
        tables["film"] = [
            (
                (*row[:3], Decimal(1), *row[4:])
                if is_held_out(row[0]) and row[3] is not None
                else row
            )
            for row in tables["film"]
        ]
    request.getfixturevalue("as_on_a_cluster")
    assert (
        collect_sorted_tuples(job(spark, write_tables(tmp_path, tables)).drop("rating"))
        == expected
    )


def test_models_predict_null_without_training_data(spark, tmp_path):
    films = [
        ("a0", "Held out", None, Decimal(5), None, None),
        ("b7", None, None, None, None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "film": films,
            "genre": [("g", None, None, None)],
            "film_genre": [("a0", "g")],
        },
    )
    assert collect_sorted_tuples(genre_suggestion(spark, data_dir)) == [
        ("a0", "holdout", None, None),
        ("b7", "unlabeled", None, None),
    ]
    assert collect_sorted_tuples(rating_estimate(spark, data_dir)) == [
        ("a0", "holdout", 5, None),
        ("b7", "unrated", None, None),
    ]
