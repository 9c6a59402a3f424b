"""Test that artifacts saved to a query's ``output`` directory can be reloaded to reproduce its result."""

import numpy as np

from dishlane.analysis import queries as analysis
from dishlane.analysis.segments import BehaviorSegments, build_behavior_features
from dishlane.features import queries as features
from dishlane.features.cohorts import read_cohorts
from dishlane.features.customers import with_category_codes
from dishlane.features.expected_sql import CUSTOMER_ORDER_STATS
from dishlane.features.locations import LocationModel
from dishlane.operators.encoding import LabelEncoder
from dishlane.recommend import queries as recommend
from dishlane.sources import storage
from dishlane.sources.inputs import read_table
from tests.support import assert_rows, sql_to_pandas


def test_category_codes(spark, tiny_dir, tmp_path):
    result = features.customer_category_codes(spark, tiny_dir, str(tmp_path))
    encoder = storage.load_fitted_state(spark, f"{tmp_path}/codes.json", LabelEncoder)
    assert_rows(
        with_category_codes(
            result.drop("gender_encoded", "age_group_encoded"), encoder
        ),
        result,
    )


def test_trimmed_locations(spark, tiny_dir, tmp_path):
    result = features.approx_coordinate_trim(spark, tiny_dir, f"{tmp_path}/kept")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/kept").groupBy("dataset").count(),
        result.select("dataset", "n_kept"),
    )


def test_location_centers(spark, tiny_dir, tmp_path):
    result = features.location_clusters(spark, tiny_dir, str(tmp_path))
    model = storage.load_fitted_state(spark, f"{tmp_path}/model.json", LocationModel)
    assert_rows(
        model.transform(read_cohorts(spark, tiny_dir, "locations")).select(
            result.columns
        ),
        result,
    )


def test_behavior_segments(spark, tiny_dir, tmp_path):
    result = analysis.customer_behavior_segments(spark, tiny_dir, str(tmp_path))
    model = storage.load_fitted_state(spark, f"{tmp_path}/model.json", BehaviorSegments)
    assert_rows(
        model.assign(
            build_behavior_features(read_table(spark, tiny_dir, "train_orders"))
        ),
        result,
    )


def test_component_scores(spark, tiny_dir, tmp_path):
    result = analysis.customer_principal_components(
        spark, tiny_dir, f"{tmp_path}/scores"
    ).toPandas()
    loadings = result.pivot(index="feature", columns="component", values="loading")
    statistics = sql_to_pandas(tiny_dir, CUSTOMER_ORDER_STATS).set_index("customer_id")[
        loadings.index
    ]
    scores = (
        spark.read.parquet(f"{tmp_path}/scores")
        .toPandas()
        .set_index("customer_id")
        .loc[statistics.index]
    )
    np.testing.assert_allclose(
        scores,
        (statistics - statistics.mean()) / statistics.std(ddof=0) @ loadings,
        atol=1e-9,
    )
