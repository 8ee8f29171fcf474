"""Check that models beat simple baselines on an out-of-time test set, avoid data leakage, and can be reloaded."""

from datetime import date, timedelta
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegressionModel

from tests.compare import assert_tables_equal, bag, rows, run_sql, read_latest_output
from tests.tables import at, customer, make_log_entry, make_sale
from washline.catalog import jobs, with_ctes
from washline.clock import DEFAULT_AS_OF
from washline.models import buyers, delivery, response, segments
from washline.models.training import model_path
from washline.schemas import BUYER_KEY, MESSAGE_KEY, SEND_KEY
from washline.sources.inputs import Inputs
from washline.sources.workspace import Workspace

MODELS = [
    name
    for name, job in jobs().items()
    if job.__module__.startswith("washline.models.")
]

# Reference queries for the rows each model scores and the observed values it outputs with its predictions.
EXPECTED_SQL = {
    "lapse_model": """-- uses: purchases
        SELECT cnpj, cpf, NOT bool_or(day BETWEEN '2024-12-15' AND '2025-03-14') AS lapsed
        FROM purchases GROUP BY ALL HAVING bool_or(day BETWEEN '2024-09-16' AND '2024-12-14')""",
    "spend_forecast": """-- uses: purchases
        SELECT cnpj, cpf, coalesce(sum(amount) FILTER (day BETWEEN '2024-12-15' AND '2025-03-14'), 0)::DECIMAL(28, 2)
               AS actual_spend
        FROM purchases GROUP BY ALL HAVING min(day) < '2024-12-15'""",
    "response_model": """-- uses: sends, purchases
        SELECT cnpj, campaign_type, customer_id, sent_at,
               EXISTS (SELECT 1 FROM purchases p WHERE p.cnpj = s.cnpj AND p.cpf = s.cpf
                       AND sold_at > sent_at AND sold_at <= sent_at + INTERVAL 168 HOUR) AS converted
        FROM sends s WHERE cpf IS NOT NULL AND day BETWEEN '2025-01-15' AND '2025-03-07'""",
    "delivery_failure_model": """-- uses: messages
        SELECT cnpj, campaign_type, message_id, outcome = 'failed' AS failed
        FROM messages WHERE outcome <> 'open' AND day >= '2025-01-01'""",
    "buyer_segments": """-- uses: rfm_scores
        SELECT cnpj, cpf, recency_days, purchase_count, total_spent FROM rfm_scores""",
}


@pytest.fixture
def sample(spark, sample_data):
    return Inputs.of(spark, sample_data / "sf0.01")


def to_pandas(df):
    return df.toArrow().to_pandas()


def auc(labels, scores):
    n_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (len(labels) - n_positives)
    )


def with_sales_before(inputs, cutoff):
    return inputs.reading(
        shop_sales=lambda: inputs.sales().where(f"sold_at < TIMESTAMP'{cutoff}Z'")
    )


def test_lapse_model(spark, sample, out):
    result_df = buyers.lapse_model_job(spark, sample, out_dir=out)
    scored_pdf = to_pandas(result_df)
    brier_score = ((scored_pdf.probability - scored_pdf.lapsed) ** 2).mean()
    assert len(scored_pdf) > 1000 and brier_score <= 0.95 * scored_pdf.lapsed.var(
        ddof=0
    )
    assert read_latest_output(
        spark, out, "model_reports/lapse_model"
    ).first().brier == pytest.approx(brier_score)

    pre_cutoff_inputs = with_sales_before(sample, "2024-12-15 03:00:00")
    predictions = bag(result_df, *BUYER_KEY, "probability")
    assert (
        bag(buyers.lapse_model_job(spark, pre_cutoff_inputs), *BUYER_KEY, "probability")
        == predictions
    )

    model = GeneralizedLinearRegressionModel.load(
        model_path(Workspace(sample, out), "lapse")
    )
    features_df = buyers.build_active_buyer_snapshots(
        sample.sales(), sample.customers(), [date(2024, 12, 15)]
    )
    assert (
        bag(features_df.select(*BUYER_KEY, buyers.LAPSE_FEATURES.probability(model)))
        == predictions
    )


def test_spend_forecast(spark, sample, out):
    result_df = buyers.spend_forecast_job(spark, sample, out_dir=out)
    scored_pdf = to_pandas(result_df).astype({"actual_spend": float})
    baseline_error = (
        read_latest_output(spark, out, "model_reports/spend_forecast")
        .first()
        .repeat_error
    )
    assert (
        scored_pdf.predicted_spend - scored_pdf.actual_spend
    ).abs().mean() < baseline_error
    top_decile_pdf = scored_pdf.nlargest(ceil(len(scored_pdf) / 10), "predicted_spend")
    assert top_decile_pdf.actual_spend.sum() >= 0.4 * scored_pdf.actual_spend.sum()

    pre_cutoff_df = buyers.spend_forecast_job(
        spark, with_sales_before(sample, "2024-12-15 03:00:00")
    )
    assert bag(pre_cutoff_df, *BUYER_KEY, "predicted_spend") == bag(
        result_df, *BUYER_KEY, "predicted_spend"
    )


def test_buyer_outlook_scores_with_saved_models(spark, sample, out):
    lapse_pdf = to_pandas(buyers.lapse_model_job(spark, sample, out_dir=out))
    forecast_df = buyers.spend_forecast_job(spark, sample, out_dir=out)
    outlook_df = buyers.buyer_outlook_job(
        spark, sample, out_dir=out, as_of=DEFAULT_AS_OF - timedelta(days=90)
    )
    assert bag(outlook_df, *BUYER_KEY, "predicted_spend") == bag(
        forecast_df, *BUYER_KEY, "predicted_spend"
    )
    active_pdf = to_pandas(outlook_df.where("idle_days <= 90")).merge(
        lapse_pdf, "outer", BUYER_KEY
    )
    assert (active_pdf.lapse_probability == active_pdf.probability).all()
    assert model_path(Workspace(sample, out), "lapse").endswith("/v1")


def test_buyer_snapshots_use_local_midnight_cutoffs(spark, shop):
    sale_times_by_buyer = {
        1: ["2024-09-16 03:00", "2025-03-15 02:59"],
        2: ["2024-09-16 02:59", "2024-12-15 03:00"],
        3: ["2024-12-15 02:59", "2025-03-15 03:00"],
        4: ["2024-12-15 03:00"],
    }
    shop.add(
        shop_sales=[
            make_sale(buyer_id, sold_at)
            for buyer_id, sale_times in sale_times_by_buyer.items()
            for sold_at in sale_times
        ]
    )
    snapshots_df = buyers.build_buyer_snapshots(
        Inputs.of(spark, shop).sales(), [date(2024, 12, 15)]
    )
    assert rows(
        snapshots_df.selectExpr(
            "int(cpf)", "idle_days", "recent_visits", "lapsed", "int(actual_spend)"
        )
    ) == [
        (1, 90, 1, False, 10),
        (2, 91, 0, False, 10),
        (3, 1, 1, True, 0),
    ]


def test_response_model(spark, sample, out):
    result_df = response.response_model_job(spark, sample, out_dir=out)
    scored_pdf = to_pandas(result_df)
    roc_auc = auc(scored_pdf.converted, scored_pdf.probability)
    assert roc_auc >= 0.7
    assert read_latest_output(
        spark, out, "model_reports/response_model"
    ).first().auc == pytest.approx(roc_auc, abs=0.005)

    cutoff_filter = "sent_at < TIMESTAMP'2025-02-01 00:00:00Z'"
    pre_cutoff_df = response.response_model_job(
        spark, with_sales_before(sample, "2025-02-01 00:00:00")
    )
    assert (
        bag(pre_cutoff_df.where(cutoff_filter), *SEND_KEY, "probability")
        == bag(result_df.where(cutoff_filter), *SEND_KEY, "probability")
        != {}
    )


def test_delivery_failure_model(spark, sample, out):
    result_df = delivery.delivery_failure_model_job(spark, sample, out_dir=out)
    scored_pdf = to_pandas(result_df)
    roc_auc = auc(scored_pdf.failed, scored_pdf.probability)
    assert roc_auc >= 0.7 and not scored_pdf.duplicated(MESSAGE_KEY).any()
    assert read_latest_output(
        spark, out, "model_reports/delivery_failure_model"
    ).first().auc == pytest.approx(roc_auc, abs=0.005)

    # Leakage check: retrained only on rows logged before 1 January, the saved model must give the same predictions.
    cutoff_filter = "coalesce(updated_at, created_at) < TIMESTAMP'2025-01-01 03:00:00Z'"
    delivery.delivery_failure_model_job(
        spark,
        sample.reading(message_history=lambda: sample.history().where(cutoff_filter)),
        out_dir=out,
    )
    model = GeneralizedLinearRegressionModel.load(
        model_path(Workspace(sample, out), "delivery_failure")
    )
    features_df = delivery.messages_with_delivery_history(sample.history()).join(
        result_df, MESSAGE_KEY, "left_semi"
    )
    assert bag(
        features_df.select(*MESSAGE_KEY, delivery.FAILURE_FEATURES.probability(model))
    ) == bag(result_df, *MESSAGE_KEY, "probability")


def test_delivery_features_count_only_other_messages_logged_before_send(spark, shop):
    def make_status_entry(message_id, sent_at, status, logged_at):
        return make_log_entry(
            1,
            "loyalty",
            sent_at,
            status,
            message_id,
            phone="5511900000001",
            updated_at=at(logged_at),
        )

    history = [
        *[make_status_entry("a", "2025-01-01", "failed", "2025-01-02")] * 2,
        make_status_entry("b", "2025-01-02", "delivered", "2025-01-09"),
        make_status_entry("c", "2025-01-05", "failed", "2025-01-04"),
        make_status_entry("d", "2025-01-10", "sent", "2025-01-10"),
    ]
    features_df = delivery.messages_with_delivery_history(
        Inputs.of(spark, shop.add(message_history=history)).history()
    )
    assert rows(
        features_df, "message_id", "n_failed_before", "n_delivered_before", "failed"
    ) == [
        ("a", 0, 0, True),
        ("b", 0, 0, False),
        ("c", 1, 0, True),
        ("d", 2, 1, None),
    ]


def test_buyer_segments(spark, sample, out):
    result_df = segments.buyer_segments_job(spark, sample, out_dir=out)
    segments_pdf = to_pandas(result_df)
    features = np.log1p(
        segments_pdf[["recency_days", "purchase_count", "total_spent"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= (features**2).sum() / 3
    )

    segment_sizes = dict(
        rows(
            read_latest_output(spark, out, "model_reports/buyer_segments"),
            "segment",
            "n_buyers",
        )
    )
    assert segment_sizes == segments_pdf.segment.value_counts().to_dict()
    model = PipelineModel.load(model_path(Workspace(sample, out), "segments"))
    assert bag(segments.assign_segments(model, result_df.drop("segment"))) == bag(
        result_df
    )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_segmentation_handles_fewer_distinct_profiles_than_clusters(
    spark, shop, out, kinds
):
    shop.add(
        shop_sales=[
            make_sale(buyer_id, "2025-03-01", f"{10 ** (buyer_id % kinds)}.00")
            for buyer_id in range(12)
        ]
    )
    result_df = segments.buyer_segments_job(spark, shop, out_dir=out)
    assert list(bag(result_df, "segment").values()) == [12 // kinds] * kinds
    assert (
        rows(read_latest_output(spark, out, "model_reports/buyer_segments"), "n_buyers")
        == [(12 // kinds,)] * kinds
    )
    model = PipelineModel.load(model_path(Workspace.at(spark, shop, out), "segments"))
    assert len(model.stages[-1].clusterCenters()) == kinds


def test_uplift_observations_use_non_failed_sends_with_optional_lookback(spark, shop):
    history = [
        make_log_entry(1, "welcome", "2019-01-01"),
        make_log_entry(1, "loyalty", "2025-01-01", "failed"),
        *(
            make_log_entry(1, "birthday", "2025-02-01", status)
            for status in ("failed", "delivered")
        ),
        make_log_entry(1, "promo", "2025-03-08 09:30:01"),
    ]
    inputs = Inputs.of(
        spark, shop.add(shop_customers=[customer(1)], message_history=history)
    )
    for lookback_days, expected_campaigns in [
        (None, [("birthday",), ("welcome",)]),
        (364, [("birthday",)]),
    ]:
        assert (
            rows(
                response.build_uplift_observations(
                    inputs, DEFAULT_AS_OF, lookback_days
                ).where("messaged"),
                "campaign_type",
            )
            == expected_campaigns
        )


def test_uplift_identifies_persuadable_customers(spark, shop):
    # Synthetic data with known ground truth: regulars (even ids) buy in most weeks regardless of treatment and get
    # more messages. Lapsed customers (odd ids) return only after a reactivation message, with probability 0.5.
    rng = Random(8)
    now = DEFAULT_AS_OF.replace(tzinfo=None)
    sales, history = [], []
    for customer_id in range(800):
        send_times = [
            now - timedelta(days=rng.uniform(10, 360))
            for _ in range(1 if customer_id % 2 else 3)
        ]
        history += [
            make_log_entry(
                customer_id, "reactivation" if customer_id % 2 else "loyalty", sent_at
            )
            for sent_at in send_times
        ]
        history.append(
            make_log_entry(
                customer_id, "birthday", now - timedelta(days=rng.uniform(10, 360))
            )
        )
        if customer_id % 2:
            sale_times = [
                now - timedelta(days=600),
                *(
                    sent_at + timedelta(days=2)
                    for sent_at in send_times
                    if rng.random() < 0.5
                ),
            ]
        else:
            sale_times = [now - timedelta(days=rng.uniform(0, 500)) for _ in range(70)]
        sales += [make_sale(customer_id, sold_at) for sold_at in sale_times]
    shop.add(
        shop_customers=map(customer, range(800)),
        shop_sales=sales,
        message_history=history,
    )
    shop.add(shop_customers=[customer(800, cpf=None)])
    uplift_pdf = to_pandas(response.campaign_uplift_job(spark, shop, min_uplift=0.2))
    assert set(uplift_pdf.customer_id[~uplift_pdf.scorable]) == {"800"}
    assert not uplift_pdf.persuadable[
        ~uplift_pdf.scorable | (uplift_pdf.campaign_type == "birthday")
    ].any()
    assigned_campaign = np.where(
        uplift_pdf.customer_id.astype(int) % 2, "reactivation", "loyalty"
    )
    scored_pdf = uplift_pdf[
        uplift_pdf.scorable & (uplift_pdf.campaign_type == assigned_campaign)
    ]
    is_lapsed = scored_pdf.customer_id.astype(int) % 2 == 1
    assert len(scored_pdf) == 800
    assert scored_pdf.uplift[is_lapsed].mean() == pytest.approx(0.5, abs=0.15)
    assert scored_pdf.uplift[~is_lapsed].mean() == pytest.approx(0, abs=0.06)
    assert (scored_pdf.persuadable == is_lapsed).mean() >= 0.9


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_observed_values_match_reference_sql(spark, messy, name):
    expected = run_sql(with_ctes(EXPECTED_SQL[name]), messy)
    assert_tables_equal(
        jobs()[name](spark, messy).select(*expected.column_names), expected
    )


@pytest.mark.parametrize("name", MODELS)
def test_model_output_is_non_null_and_finite_on_dirty_input(spark, messy, name):
    scored_pdf = to_pandas(jobs()[name](spark, messy))
    assert len(scored_pdf) > 0 and scored_pdf.notna().all(axis=None)
    assert np.isfinite(scored_pdf.select_dtypes(float)).all(axis=None)
