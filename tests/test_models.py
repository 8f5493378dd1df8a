"""Model tests covering holdout accuracy, data leakage and detection of injected patterns."""

import math
from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lakewarden.models.anomalies import score_runs
from lakewarden.models.errors import cluster_errors
from lakewarden.models.failure import FEATURES, FailureModel, extract_attempt_features
from lakewarden.models.holdout import HOLDOUT
from lakewarden.models.volume import VolumeModel
from lakewarden.operators.cosine_join import find_similar_sets
from lakewarden.plans.models import queries
from lakewarden.schemas import RAW_ORDERS, RUN_EVENTS, RUN_REQUESTS
from lakewarden.sources.inputs import read_table
from tests import awkward_tables
from tests.support import at, make_df, collect_tuples


def test_volume_model_outperforms_per_dag_mean_baseline(spark, data_root):
    events_pdf = pd.read_parquet(data_root / "sf0.01" / "run_events.parquet")
    train_pdf = events_pdf[
        events_pdf.started_at < events_pdf.started_at.max() - HOLDOUT
    ]
    normal_runs_pdf = train_pdf.query("status == 'success' and records_in >= 100")
    dag_means = normal_runs_pdf.groupby("dag_id").records_in.mean()

    predictions_pdf = queries.volume_baseline_model(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    eval_pdf = predictions_pdf[
        (predictions_pdf.records_in >= 100)
        & predictions_pdf.dag_id.isin(dag_means.index)
    ]
    mae = (eval_pdf.records_in - eval_pdf.expected_records).abs().mean()
    assert len(eval_pdf) >= 200
    assert (
        mae <= 0.7 * (eval_pdf.records_in - eval_pdf.dag_id.map(dag_means)).abs().mean()
    )


def test_unseen_dag_falls_back_to_global_seasonality(spark):
    columns = "dag_id status started_at records_in"
    train_rows = [
        ("a", "success", at(3600 * h), 800 if h % 24 else 200) for h in range(24 * 14)
    ]
    model = VolumeModel.fit(make_df(spark, RUN_EVENTS, columns, *train_rows))
    runs_df = make_df(
        spark, RUN_EVENTS, "dag_id started_at", ("new", at(0)), ("new", at(3600))
    )
    off_peak, peak = collect_tuples(
        model.predict(runs_df), "started_at", "expected_records"
    )
    assert (off_peak[1], peak[1]) == pytest.approx((200, 800), rel=0.15)


def test_holdout_volumes_do_not_leak_into_training(spark, tmp_path_factory):
    def get_predictions(holdout_volume):
        events = [
            {
                "id": day,
                "dag_id": "a",
                "status": "success",
                "started_at": at(86_400 * day),
            }
            | {"records_in": holdout_volume if day >= 6 else 500}
            for day in range(10)
        ]
        data_dir = awkward_tables.write(
            tmp_path_factory.mktemp("events"), {"run_events": events}
        )
        return collect_tuples(
            queries.volume_baseline_model(spark, str(data_dir)),
            "id",
            "expected_records",
        )

    assert (
        get_predictions(100)
        == get_predictions(9000)
        == [(n, pytest.approx(500)) for n in range(6, 10)]
    )


def test_failure_model_meets_auc_threshold(spark, data_root):
    scores_pdf = queries.run_failure_model(spark, str(data_root / "sf0.1")).toPandas()
    failures = scores_pdf.failed.sum()
    successes = (~scores_pdf.failed).sum()
    u_statistic = (
        scores_pdf.risk.rank()[scores_pdf.failed].sum() - failures * (failures + 1) / 2
    )
    assert min(failures, successes) >= 300
    assert u_statistic / (failures * successes) >= 0.75


@pytest.mark.usefixtures("tiny_slices")
def test_features_use_only_strictly_earlier_events(spark, awkward_dir):
    events_df = read_table(spark, awkward_dir, RUN_EVENTS)
    cutoff = at(7 * 3600)
    should_flip = (col("started_at") >= cutoff) & (col("status") == "success")
    altered_df = events_df.withColumn(
        "status", when(should_flip, "failed").otherwise(col("status"))
    )
    before, after = (
        collect_tuples(
            extract_attempt_features(df).where(col("started_at") == cutoff),
            "id",
            *FEATURES,
        )
        for df in (events_df, altered_df)
    )
    assert len(before) > 1
    assert before == after


def test_failure_model_save_and_load_preserves_predictions(
    spark, awkward_dir, tmp_path
):
    features_df = extract_attempt_features(read_table(spark, awkward_dir, RUN_EVENTS))
    model = FailureModel.fit(features_df)
    model.save(str(tmp_path / "model"))
    loaded_model = FailureModel.load(str(tmp_path / "model"))
    assert collect_tuples(loaded_model.predict(features_df)) == collect_tuples(
        model.predict(features_df)
    )


def test_models_predict_without_training_data(spark, awkward_dir):
    volumes = queries.volume_baseline_model(spark, str(awkward_dir)).collect()
    risks = queries.run_failure_model(spark, str(awkward_dir)).collect()
    assert volumes and all(0 <= row.expected_records < math.inf for row in volumes)
    assert risks and all(0 <= row.risk <= 1 for row in risks)


def test_paraphrased_errors_share_a_cluster(spark):
    # Synthetic error messages.
    causes = [
        [
            "connection refused by database",
            "the database refuses connections",
            "database refused us",
        ],
        [
            "disk quota exceeded",
            "exceeding the quota of the disk",
            "write error\ndisk quota exceeds",
        ],
        ["worker lost its heartbeat"],
    ]
    rows = [("failed", text) for texts in causes for text in texts] + [("failed", None)]
    clustered_df = cluster_errors(
        make_df(spark, RUN_EVENTS, "status error_message", *rows)
    )
    cluster_by_template = dict(collect_tuples(clustered_df, "template", "cluster_id"))
    cluster_ids = [
        {cluster_by_template[text.replace("\n", " ")] for text in texts}
        for texts in causes
    ]
    assert sorted(map(sorted, [*cluster_ids, {cluster_by_template[""]}])) == [
        [1],
        [2],
        [3],
        [4],
    ]


def test_frequent_unrelated_messages_do_not_split_a_cluster(spark):
    # Synthetic error messages.
    related = [
        "disk quota exceeded",
        "exceeded the disk quota",
        "disk quota exceeded again",
    ]
    unrelated = ["disk controller firmware crashed", "api quota token expired today"]
    unrelated += ["deadline exceeded waiting upon upstream"]
    rows = [("failed", text) for text in related + unrelated * 5]
    clustered_df = cluster_errors(
        make_df(spark, RUN_EVENTS, "status error_message", *rows)
    )
    cluster_by_template = dict(collect_tuples(clustered_df, "template", "cluster_id"))
    assert (
        len({cluster_by_template[text] for text in related}) == 1
        and len(set(cluster_by_template.values())) == 4
    )


@pytest.mark.parametrize(("seed", "min_cosine"), [(1, 0.3), (2, 0.5), (3, 0.8)])
def test_cosine_join_matches_brute_force(spark, seed, min_cosine):
    rng = Random(seed)
    frequencies = [1 / rank for rank in range(1, 41)]
    word_sets = [
        set(rng.choices(range(40), frequencies, k=rng.randrange(8))) for _ in range(250)
    ]
    doc_freq = Counter(word for words in word_sets for word in words)

    def sum_squared_idf(words):
        return sum(
            (1 + math.log((1 + len(word_sets)) / (1 + doc_freq[word]))) ** 2
            for word in words
        )

    expected = {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(word_sets), 2)
        if a & b
        and sum_squared_idf(a & b) + 1e-9
        >= min_cosine * math.sqrt(sum_squared_idf(a) * sum_squared_idf(b))
    }
    rows = [
        (node, [str(word) for word in words]) for node, words in enumerate(word_sets)
    ]
    actual_df = find_similar_sets(
        spark.createDataFrame(rows, "node long, words array<string>"), min_cosine
    )
    assert {tuple(sorted(pair)) for pair in collect_tuples(actual_df)} == expected


def test_long_tail_noise_does_not_change_existing_clusters(spark, data_root):
    # Combine random words into 1000 unrelated synthetic messages.
    rng = Random(1)
    words = ["".join(rng.choices("bcfghjklmp", k=6)) for _ in range(3000)]
    noise_rows = [("failed", " ".join(rng.sample(words, 6))) for _ in range(1000)]
    events_df = read_table(spark, data_root / "sf0.01", RUN_EVENTS)
    noisy_df = events_df.union(
        make_df(spark, RUN_EVENTS, "status error_message", *noise_rows)
    )
    baseline_clusters, noisy_clusters = (
        set(collect_tuples(cluster_errors(df), "cause", "cluster_events"))
        for df in (events_df, noisy_df)
    )
    assert baseline_clusters <= noisy_clusters


def test_clusters_cover_all_failures(spark, awkward_dir):
    failure_count = (
        read_table(spark, awkward_dir, RUN_EVENTS).where("status = 'failed'").count()
    )
    clustered_df = queries.error_clusters(spark, str(awkward_dir))
    assert collect_tuples(clustered_df.agg(F.sum("events"))) == [(failure_count,)]


def test_only_injected_faults_are_flagged_as_anomalies(spark):
    rng = Random(2)
    run_ids = [*map(str, range(12)), "cents", "anonymous", "doubled", "empty"]
    rows = [
        (
            run_id,
            str(i // 2 if run_id == "doubled" else i),
            None if run_id == "anonymous" and i % 2 else "customer",
            date(2026, 5, 1),
            rng.uniform(10, 500) * (100 if run_id == "cents" else 1),
        )
        for run_id in run_ids[:-1]
        for i in range(rng.randint(180, 220))
    ]
    orders_df = make_df(
        spark, RAW_ORDERS, "run_id order_id customer_id sale_date amount", *rows
    )
    request_rows = [(run_id, "dag", at(0)) for run_id in run_ids]
    scores_df = score_runs(
        make_df(spark, RUN_REQUESTS, "run_id dag_id requested_at", *request_rows),
        orders_df,
    )
    assert dict(collect_tuples(scores_df.where("is_anomaly"), "run_id", "trait")) == {
        "cents": "amount_level",
        "anonymous": "null_customer_id",
        "doubled": "duplicates",
        "empty": "volume",
    }


def test_every_requested_run_gets_a_finite_score(spark, awkward_dir):
    scores_df = queries.run_anomaly_scores(spark, str(awkward_dir))
    requests_df = read_table(spark, awkward_dir, RUN_REQUESTS)
    assert collect_tuples(scores_df, "run_id") == collect_tuples(requests_df, "run_id")
    assert all(math.isfinite(score) for (score,) in collect_tuples(scores_df, "score"))
