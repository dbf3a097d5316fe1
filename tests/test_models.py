"""Tests for the models: holdout quality, parity with brute force, and no target leakage.

All names are synthetic.
"""

import datetime
import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger import open_warehouse
from starledger.plans import models
from starledger.plans.models import recommendations
from starledger.sources.scratch import materialize
from starledger.sources.tables import StoredTable
from tests.support import (
    assert_rows_equal,
    make_calendar,
    make_line,
    query_duckdb,
    collect_rows,
    sample_folder,
    make_warehouse,
)


def read_quality_metrics(spark, target):
    return StoredTable(spark, target / "quality").read().first()


def area_under_curve(scores, labels):
    score_diffs = scores[labels][:, None] - scores[~labels]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


class BruteForceRecommender:
    """Reference recommender that scores every candidate artist for every customer."""

    def __init__(self, folder):
        purchases = query_duckdb(
            folder,
            """
            SELECT customer_key, artist_name, genre_name, min(date)
            FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_track USING (track_key)
            WHERE quantity > 0 AND customer_key IS NOT NULL AND artist_name IS NOT NULL
            GROUP BY customer_key, artist_name, genre_name
            ORDER BY min(date), artist_name
            """,
        )
        self.bought = defaultdict(dict)
        self.later = defaultdict(set)
        artist_genres = defaultdict(Counter)
        for customer, artist, genre, purchase_date in purchases:
            if purchase_date.year >= 2012:
                self.later[customer].add(artist)
            else:
                self.bought[customer].setdefault(artist, purchase_date)
                artist_genres[artist].update([] if genre is None else [genre])
        self.genre = {
            artist: min(
                genre_counts,
                key=lambda genre: (-genre_counts[genre], genre),
                default=None,
            )
            for artist, genre_counts in artist_genres.items()
        }
        self.buyers = Counter(
            artist for history in self.bought.values() for artist in history
        )
        self.popular = sorted(
            self.buyers, key=lambda artist: (-self.buyers[artist], artist)
        )
        self.genre_buyers = Counter(
            self.genre[artist] for artist in self.buyers.elements()
        )
        pair_weights = Counter()
        self.related = defaultdict(Counter)
        for history in self.bought.values():
            for _, same_day_artists in itertools.groupby(history, history.get):
                basket = list(same_day_artists)
                for pair in itertools.permutations(basket, 2):
                    pair_weights[pair] += 10**6 // (len(basket) - 1)
        for (artist, other_artist), weight in pair_weights.items():
            if (affinity := weight // (self.buyers[artist] + 10)) >= 10_000:
                self.related[artist][other_artist] = affinity

    def unbought(self, customer):
        return [
            artist for artist in self.popular if artist not in self.bought[customer]
        ]

    def best(self, customer):
        genre_counts = Counter(self.genre[artist] for artist in self.bought[customer])
        total_purchases = self.buyers.total()
        affinities = Counter()
        for artist in self.bought[customer]:
            affinities.update(self.related[artist])

        def score_artist(artist):
            buyer_count = self.buyers[artist]
            genre = self.genre[artist]
            genre_score = genre_counts[genre] * (buyer_count / self.genre_buyers[genre])
            return (
                20 * (buyer_count / total_purchases)
                + genre_score
                + 10 * (affinities[artist] / 10**6)
            )

        candidates = [
            (artist, score_artist(artist)) for artist in self.unbought(customer)
        ]
        return sorted(candidates, key=lambda entry: -entry[1])[:10]

    def rows(self):
        return [
            (customer, position, *entry)
            for customer in self.bought
            for position, entry in enumerate(self.best(customer), start=1)
        ]


def test_recommendations_match_brute_force(spark, messy_folder, monkeypatch):
    monkeypatch.setattr("starledger.plans.models.recommendations._PAGE_SIZE", 4)
    expected = BruteForceRecommender(messy_folder).rows()
    assert_rows_equal(models.recommend_artists(spark, messy_folder), expected)


def test_low_affinity_artist_pairs_are_not_materialized(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    rng = random.Random(0)
    lines = [
        make_line(key, key, track)
        for key in range(40)
        for track in rng.sample(range(600), 60)
    ]
    warehouse = make_warehouse(
        spark,
        fact_sales=lines,
        dim_track=[(track, "Rock", f"Artist {track}") for track in range(600)],
        dim_date=make_calendar("2010-06-15", "2010-06-15"),
    )
    assert models.recommend_artists(spark, warehouse).count() == 400
    assert max(df.count() for df in materialized_dfs) <= len(lines)


def test_recommendation_scores_are_independent_of_artist_names(spark, messy_folder):
    warehouse = open_warehouse(spark, messy_folder)
    renamed_df = warehouse.dim_track.withColumn("artist_name", F.md5("artist_name"))
    result_df = models.recommend_artists(spark, warehouse.replace(dim_track=renamed_df))
    expected = [
        (*row[:2], row[3]) for row in BruteForceRecommender(messy_folder).rows()
    ]
    assert_rows_equal(result_df.drop("artist_name"), expected)


def test_recommendations_outperform_popularity_baseline(spark, tmp_path):
    folder = sample_folder("sf0.01")
    oracle = BruteForceRecommender(folder)
    assert_rows_equal(
        models.recommend_artists(spark, folder, target=tmp_path), oracle.rows()
    )
    eval_customers = [
        key for key in oracle.bought if oracle.later[key] & set(oracle.unbought(key))
    ]
    hit_rate = np.mean(
        [
            bool(oracle.later[key] & set(dict(oracle.best(key))))
            for key in eval_customers
        ]
    )
    baseline = np.mean(
        [
            bool(oracle.later[key] & set(oracle.unbought(key)[:10]))
            for key in eval_customers
        ]
    )
    assert tuple(read_quality_metrics(spark, tmp_path)) == pytest.approx(
        (len(eval_customers), hit_rate, baseline)
    )
    assert hit_rate > baseline + 0.1


def test_segments_have_low_inertia_and_exact_centroid_distances(spark, tmp_path):
    folder = sample_folder("sf0.01")
    rows = collect_rows(models.customer_taste_segments(spark, folder, target=tmp_path))
    purchase_counts = Counter(
        query_duckdb(
            folder,
            """
            SELECT customer_key, genre_name FROM fact_sales JOIN dim_track USING (track_key)
            WHERE quantity > 0 AND customer_key IS NOT NULL AND genre_name IS NOT NULL
            """,
        )
    )
    genres = sorted({genre for _, genre in purchase_counts})
    customers, line_counts, segments, distances = map(np.array, zip(*rows, strict=True))
    genre_counts = np.array(
        [
            [purchase_counts[customer, genre] for genre in genres]
            for customer in customers
        ]
    )
    profiles = genre_counts / line_counts[:, None]
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    assert sorted(customers) == sorted({customer for customer, _ in purchase_counts})
    assert (genre_counts.sum(axis=1) == line_counts).all()
    assert distances == pytest.approx(squared_distances[np.arange(len(rows)), segments])
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances.sum() <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    segments_df = StoredTable(spark, tmp_path / "segments").read()
    assert_rows_equal(
        segments_df.filter(segments_df.genre_name == genres[-1]),
        [
            (n, (segments == n).sum(), genres[-1], float(centroids[n, -1]))
            for n in range(8)
        ],
    )


def test_each_distinct_profile_gets_a_segment_when_fewer_than_k(spark):
    sales = [make_line(customer=key, track=min(key, 2)) for key in range(40)]
    excluded_sales = [
        make_line(customer=None),
        make_line(customer=50, track=9),
        make_line(customer=51, quantity=-1),
    ]
    tracks = [(0, "Rock", None), (1, "", None), (2, "rock", None), (9, None, None)]
    tracks += [(key, f"Unsold {key}", None) for key in range(10, 30)]
    warehouse = make_warehouse(
        spark, fact_sales=sales + excluded_sales, dim_track=tracks
    )
    rows = models.customer_taste_segments(spark, warehouse, starts=1).collect()
    assert sorted(Counter(row.segment for row in rows).values()) == [1, 1, 38]
    assert {row.distance for row in rows} == {0}


def test_segmentation_handles_high_genre_cardinality(spark):
    tracks = [(key, f"Genre {key}", None) for key in range(25_002)]
    sales = [make_line(customer=key, track=key) for key in range(2, 25_002)]
    sales += [make_line(customer=key, track=key % 2) for key in range(2, 25_002)] * 3
    warehouse = make_warehouse(spark, fact_sales=sales, dim_track=tracks)
    result_df = models.customer_taste_segments(spark, warehouse, segments=2)
    sizes_df = result_df.groupBy(
        "segment", F.col("customer_key") % 2, F.round("distance", 3)
    ).count()
    assert_rows_equal(
        sizes_df.drop("segment"), [(0, 0.062, 12_500), (1, 0.062, 12_500)]
    )


def test_empty_kmeans_clusters_are_filled(spark, monkeypatch):
    def assign_single_cluster(profiles_df, *args):
        return profiles_df.withColumn("segment", F.lit(1))

    monkeypatch.setattr(
        "starledger.plans.models.segments._cluster", assign_single_cluster
    )
    sales = [make_line(customer=key, track=key % 3) for key in range(7)]
    tracks = [(0, "Rock", None), (1, "Jazz", None), (2, "Pop", None)]
    warehouse = make_warehouse(spark, fact_sales=sales, dim_track=tracks)
    rows = models.customer_taste_segments(spark, warehouse, segments=3).collect()
    assert {(row.segment, row.distance) for row in rows} == {(0, 0), (1, 0), (2, 0)}


def test_repeat_purchase_model_generalizes_to_holdout_period(spark, tmp_path):
    folder = sample_folder("sf0.01")
    result_df = models.repeat_purchase_model(spark, folder, target=tmp_path)
    expected = query_duckdb(
        folder,
        """
        SELECT customer_key,
               DATE '2011-12-31' - max(date) FILTER (date <= DATE '2011-12-31') AS recency,
               bool_or(date BETWEEN DATE '2012-01-01' AND DATE '2012-06-30')
        FROM fact_sales JOIN dim_date USING (date_key)
        WHERE quantity > 0 AND customer_key IS NOT NULL
        GROUP BY ALL
        HAVING recency IS NOT NULL
        """,
    )
    assert_rows_equal(result_df.drop("probability"), expected)
    _, recency, labels, probabilities = map(
        np.array, zip(*collect_rows(result_df), strict=True)
    )
    metrics = read_quality_metrics(spark, tmp_path)
    assert metrics.auc == pytest.approx(area_under_curve(probabilities, labels))
    assert metrics.recency_auc == pytest.approx(area_under_curve(-recency, labels))
    assert metrics.squared_error == pytest.approx(
        ((probabilities - labels) ** 2).mean()
    )
    assert metrics.auc >= metrics.recency_auc - 0.01
    assert metrics.squared_error < 0.8 * labels.var()


def test_purchases_after_cutoff_do_not_leak_into_probabilities(spark):
    def predict(sales):
        calendar = make_calendar("2010-01-01", "2012-12-31")
        warehouse = make_warehouse(spark, fact_sales=sales, dim_date=calendar)
        return models.repeat_purchase_model(spark, warehouse).select(
            "customer_key", "probability"
        )

    date_keys = [20100301, 20101231, 20110101, 20110630, 20110701, 20111231, None]
    past_sales = [
        make_line(customer=n % 17 or None, day=date_keys[n * n % 11 % 7])
        for n in range(40)
    ]
    future_sales = [make_line(customer=key, day=20120101) for key in (1, 2, 3, 99)]
    assert_rows_equal(
        predict(past_sales * 2 + future_sales), collect_rows(predict(past_sales))
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, tmp_path):
    folder = sample_folder("sf0.1")
    rows = collect_rows(models.genre_sales_forecast(spark, folder, target=tmp_path))
    monthly_sales = query_duckdb(
        folder,
        """
        SELECT genre_name, year(date), month(date), coalesce(sum(quantity), 0)
        FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_track USING (track_key)
        WHERE genre_name IS NOT NULL
        GROUP BY ALL
        """,
    )
    units = Counter({row[:3]: row[3] for row in monthly_sales})
    assert sorted(row[:4] for row in rows) == [
        (
            genre,
            datetime.date(2012, month, 1),
            units[genre, 2012, month],
            units[genre, 2011, month],
        )
        for genre in sorted({genre for genre, year, _ in units if year < 2012})
        for month in range(1, 13)
    ]
    total_abs_error = sum(abs(forecast - actual) for *_, actual, _, forecast in rows)
    metrics = read_quality_metrics(spark, tmp_path)
    assert metrics.forecast_error == pytest.approx(total_abs_error)
    assert total_abs_error < 0.8 * metrics.last_year_error


def test_forecast_extrapolates_trend_and_ignores_holdout_year(spark):
    month_start_keys = [
        year * 10000 + month * 100 + 1
        for year in (2010, 2011)
        for month in range(1, 13)
    ]
    trend_sales = [
        make_line(day=key, quantity=10 + step)
        for step, key in enumerate(month_start_keys)
    ]
    edge_cases = [
        make_line(day=20120301, quantity=9999),
        make_line(track=2, quantity=None),
        make_line(day=None),
    ]
    warehouse = make_warehouse(
        spark,
        fact_sales=[*trend_sales, *edge_cases, make_line(track=3, day=20120101)],
        dim_track=[(1, "Rock", None), (2, "Jazz", None), (3, "Too new", None)],
        dim_date=make_calendar("2010-01-01", "2012-12-31"),
    )
    result_df = models.genre_sales_forecast(spark, warehouse).select(
        "genre_name", "forecast_units"
    )
    assert_rows_equal(
        result_df, [("Rock", 34.0 + step) for step in range(12)] + [("Jazz", 0.0)] * 12
    )


def test_forecast_is_robust_to_single_day_outlier(spark):
    calendar = make_calendar("2010-01-01", "2011-12-31")
    sales = [
        *(make_line(day=key) for key, _, _ in calendar),
        make_line(day=20110615, quantity=100_000),
    ]
    warehouse = make_warehouse(
        spark, fact_sales=sales, dim_track=[(1, "Rock", None)], dim_date=calendar
    )
    forecasts = models.genre_sales_forecast(spark, warehouse).collect()
    assert all(27 < row.forecast_units < 33 for row in forecasts)


def test_genre_inference_outperforms_majority_class_baseline(spark, tmp_path):
    rows = collect_rows(
        models.infer_missing_genre(spark, sample_folder("sf0.01"), tmp_path)
    )
    label_counts = Counter(label for _, label, _, _ in rows if label is not None)
    accuracy = (
        sum(label == predicted for _, label, predicted, _ in rows)
        / label_counts.total()
    )
    baseline = max(label_counts.values()) / label_counts.total()
    assert all(
        genre in label_counts and 0 <= confidence <= 1 for *_, genre, confidence in rows
    )
    assert tuple(read_quality_metrics(spark, tmp_path)) == pytest.approx(
        (label_counts.total(), accuracy, baseline)
    )
    assert 1 - accuracy <= (1 - baseline) / 3


def test_track_label_does_not_leak_into_its_prediction(spark):
    def predict(genre_label):
        tracks = [(1, genre_label, "Alfa"), (2, "Rock", "alfa "), (3, "Jazz", "Beta")]
        unlabelled_tracks = [(4, "", None), (5, "Rock", None), (5, "Jazz", None)]
        sales = [
            make_line(track=1),
            make_line(track=3),
            make_line(customer=2, track=2),
            make_line(customer=2, track=4),
        ]
        warehouse = make_warehouse(
            spark, dim_track=tracks + unlabelled_tracks, fact_sales=sales
        )
        return {
            key: rest
            for key, *rest in collect_rows(models.infer_missing_genre(spark, warehouse))
        }

    rock_results = predict("Rock")
    ambient_results = predict("Ambient")
    assert rock_results[1][1:] == ambient_results[1][1:]
    assert ambient_results[4][:2] == [None, "Rock"]
    assert rock_results[5][:2] == [None, "Rock"]


def make_distinct_customers(country, first_key, count):
    """Return rows for unrelated customers with unique names."""
    names = (
        hashlib.sha256(b"%d" % key).hexdigest()
        for key in range(first_key, first_key + count)
    )
    return [
        (key, key, name[:6], name[6:14], country)
        for key, name in enumerate(names, start=first_key)
    ]


def test_identity_resolution_links_by_id_fuzzy_name_country_history_and_address(
    spark, tmp_path
):
    customers = [
        (1, 101, "Marta", "Ibáñez", "Spain"),
        (1, 101, "Marta", "Ibáñez", "Spain"),
        (2, 101, None, None, None),
        (3, 103, " MARTA", "Ibanz", "spain "),
        (4, 104, "Marta", "Ibáñez", "Peru"),
        (5, None, "Marta", "Ibáñez", None),
        (6, 106, "Marta", "Ibáñez", "Chile"),
        (7, None, "", "", "Spain"),
        (8, None, "", "", "Spain"),
        *((key, 100 + key, "John", "Smithson", "Wales") for key in range(10, 14)),
        *make_distinct_customers("Spain", 1000, 1000),
        *make_distinct_customers("Peru", 2000, 1000),
    ]
    warehouse = make_warehouse(
        spark,
        dim_customer=customers,
        customer_updates=[
            (1, 101, "Marta", "Ibáñez", "Peru", datetime.datetime(2011, 1, 1))
        ],
        fact_sales=[
            make_line(1, 1),
            make_line(1, 5),
            make_line(2, 4, location=None),
            make_line(3, 6, location=None),
        ],
    )
    people_df = models.resolve_customer_identities(spark, warehouse, target=tmp_path)
    unmatched_keys = [7, 8, 10, 11, 12, 13]
    assert_rows_equal(
        people_df.filter("person_key < 99").select(
            "person_key", "customer_keys", "invoices", "amount"
        ),
        [(1, 5, 2, 3), (6, 1, 1, 1), *((key, 1, 0, None) for key in unmatched_keys)],
    )
    assert_rows_equal(
        StoredTable(spark, tmp_path / "people").read().filter("person_key < 99"),
        [(key, 1) for key in range(1, 6)]
        + [(key, key) for key in (6, *unmatched_keys)],
    )
    assert_rows_equal(
        StoredTable(spark, tmp_path / "links").read().drop("chance"),
        [
            (1, 2, "same_id", None),
            (1, 3, "misspelled", "country:spain"),
            (4, 1, "same_name", "country:peru"),
            (5, 1, "same_name", "address:1"),
        ],
    )


def test_identity_resolution_accounts_for_name_and_location_frequency(spark, tmp_path):
    def make_accounts(keys, first_name, last_name, address):
        return [
            ((key, key, first_name, last_name, "Spain"), address or key) for key in keys
        ]

    shared_address = 9
    accounts = [
        *make_accounts(range(10, 14), "Iker", "Zubiri", 1),
        *make_accounts(range(100, 150), "Ana", "Perez", 2),
        *make_accounts([150], "Ana", "Peres", 2),
        *make_accounts(range(200, 400), "John", "Smith", None),
        *make_accounts([400, 401], "John", "Smith", shared_address),
        *(
            (customer, shared_address)
            for customer in make_distinct_customers("Spain", 1000, 300)
        ),
    ]
    warehouse = make_warehouse(
        spark,
        dim_customer=[customer for customer, _ in accounts],
        customer_updates=[],
        fact_sales=[
            make_line(customer=customer[0], location=address)
            for customer, address in accounts
        ],
    )
    people_df = models.resolve_customer_identities(spark, warehouse, target=tmp_path)
    merged_df = people_df.filter("customer_keys > 1").select(
        "person_key", "customer_keys"
    )
    assert_rows_equal(merged_df, [(10, 4), (100, 51)])
