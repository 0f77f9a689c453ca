"""Tests for the profile models: accuracy on held-out rows and absence of label leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import DAY, create_df, read_rows, table, view
from tillhouse.functions.people import AGE_BANDS
from tillhouse.plans.profiles.labels import REPORTING_DAY
from tillhouse.plans.profiles.models import (
    EXPLICIT_RATINGS,
    age_band_model,
    cluster_users_by_behaviour,
    comment_rating_model,
    predict_age_bands,
    predict_ratings,
    user_behaviour_segments,
)


@pytest.mark.parametrize(
    ("model", "classes", "margin"),
    [(age_band_model, AGE_BANDS, 0.15), (comment_rating_model, EXPLICIT_RATINGS, 0.12)],
)
def test_held_out_accuracy_beats_majority_class_baseline(
    spark, sample_data, model, classes, margin
):
    rows = collect_sorted_rows(model(spark, str(sample_data / "sf0.1")))
    assert len({row[0] for row in rows}) == len(rows)
    assert all(
        held_out == (key[-1] in "05") and prediction in classes
        for key, _, held_out, prediction in rows
    )
    test_rows = [
        (label, prediction)
        for _, label, held_out, prediction in rows
        if held_out and label
    ]
    majority_count = max(Counter(label for label, _ in test_rows).values())
    assert len(test_rows) >= 500
    assert sum(
        label == prediction for label, prediction in test_rows
    ) - majority_count >= margin * len(test_rows)


def test_age_band_predictions_ignore_held_out_birthdays(spark):
    def make_birthday(years_ago, days_later=0):
        birthday = REPORTING_DAY.replace(
            year=REPORTING_DAY.year - years_ago
        ) + timedelta(days_later)
        return str((birthday - date(1970, 1, 1)).days)

    def predict(held_out_birthday):
        birthdays = [(uid, make_birthday(18)) for uid in "123"] + [
            (uid, make_birthday(50)) for uid in "6789"
        ]
        birthdays += [
            ("4", make_birthday(18, days_later=1)),
            ("11", "N/A"),
            *[(uid, held_out_birthday) for uid in ("5", "10")],
        ]
        search_terms = dict.fromkeys("12345", "games") | dict.fromkeys(
            [*"6789", "10"], "tea"
        )
        views = [
            view(1, uid=uid, page={"item_type": "keyword", "item": term})
            for uid, term in search_terms.items()
        ]
        pages_df = table(
            spark,
            "page_log",
            [*views, view(2, uid="11"), view(3, uid="12"), view(4, uid=""), view(5)],
        )
        dimension_dfs = table(spark, "dim_sku_info", []), table(spark, "dim_base", [])
        return predict_age_bands(
            pages_df,
            create_df(spark, "id string, birthday string", birthdays),
            *dimension_dfs,
            REPORTING_DAY,
        )

    predictions_df = predict(make_birthday(30))
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(predictions_df)
        if row[0] not in "2379"
    } == {
        "1": ("18_24", False, "18_24"),
        "4": (None, False, "18_24"),
        "5": ("30_34", True, "18_24"),
        "6": ("50", False, "50"),
        "8": ("50", False, "50"),
        "10": ("30_34", True, "50"),
        "11": (None, False, "50"),
        "12": (None, False, "50"),
    }
    assert_same_rows(
        predict(make_birthday(45)).drop("true_band"), predictions_df.drop("true_band")
    )


def test_rating_predictions_depend_only_on_comment_text(spark):
    def predict(held_out_rating):
        train_rows = [(key, "1201", "Great 好用") for key in "1234"] + [
            (key, "1203", "awful太差了") for key in "678"
        ]
        test_rows = [(f"{n}5", held_out_rating, "真差") for n in range(1, 9)] + [
            ("9", "1204", "真差"),
            ("11", None, None),
        ]
        return predict_ratings(
            create_df(
                spark,
                "id string, appraise string, comment_txt string",
                train_rows + test_rows,
            )
        )

    predictions = {
        row.id: (row.true_code, row.predicted_code) for row in predict("1202").collect()
    }
    assert [predictions[key] for key in ("1", "15", "9", "11")] == [
        ("1201", "1201"),
        ("1202", "1203"),
        (None, "1203"),
        (None, "1201"),
    ]
    assert_same_rows(
        predict("1201").drop("true_code"), predict("1202").drop("true_code")
    )


def test_segments_have_exact_counts_and_explain_most_variance(spark, shop):
    views_by_user = defaultdict(list)
    for row in read_rows(shop, "page_log"):
        views_by_user[(row["common"] or {}).get("uid") or None].append(
            (row["ts"] // DAY, row["page"] or {})
        )
    views_by_user.pop(None)

    def count_views(views, field, value):
        return sum(page.get(field) == value for _, page in views)

    rows = collect_sorted_rows(user_behaviour_segments(spark, shop))
    page_filters = [
        ("item_type", "keyword"),
        ("page_id", "good_detail"),
        ("page_id", "payment"),
    ]
    assert [row[:-1] for row in rows] == [
        (
            uid,
            len(views),
            len({day for day, _ in views}),
            *[count_views(views, *page_filter) for page_filter in page_filters],
        )
        for uid, views in sorted(views_by_user.items())
    ]
    assert len({row[1:] for row in rows}) == len({row[1:-1] for row in rows})
    features = np.log1p([row[1:-1] for row in rows])
    segments = np.array([row[-1] for row in rows])
    within_cluster_sse = sum(
        features[segments == segment].var(axis=0).sum() * (segments == segment).sum()
        for segment in set(segments)
    )
    assert set(segments) <= set(range(6)) and within_cluster_sse <= 0.3 * features.var(
        axis=0
    ).sum() * len(features)


def test_clustering_handles_fewer_points_than_clusters(spark):
    views = [view(1, uid="a"), view(2, uid="b"), view(3, uid=""), view(4)]
    assert collect_sorted_rows(
        cluster_users_by_behaviour(table(spark, "page_log", views))
    ) == [(uid, 1, 1, 0, 0, 0, 0) for uid in "ab"]
    assert cluster_users_by_behaviour(table(spark, "page_log", views[2:])).count() == 0
