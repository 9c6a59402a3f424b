"""Brute-force DuckDB reference SQL that the tests compare against each exact recommendation query."""

from dishlane.features.expected_sql import (
    INTERACTION_MATRIX,
    VENDOR_MODEL_RANKS,
    percentile_rank_sql,
    interaction_matrix_sql,
)
from dishlane.sources.expected_sql import ORDERS, TEST_LOCATIONS, VENDORS

_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"

# A degree of latitude is over 111 km, so the join's latitude band never excludes a vendor within range.
_OPEN_VENDOR_DISTANCES = f"""
SELECT p.latitude, p.longitude, v.id AS vendor_id, v.serving_distance,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(v.latitude - p.latitude) / 2), 2)
        + cos(radians(p.latitude)) * cos(radians(v.latitude))
        * pow(sin(radians(v.longitude - p.longitude) / 2), 2)))) AS distance_km
FROM (SELECT DISTINCT latitude, longitude FROM {TEST_LOCATIONS} WHERE {_VALID_COORDINATES}) p
JOIN (SELECT *, greatest(serving_distance, 20) / 111 AS band FROM {VENDORS} WHERE is_open = 1 AND {_VALID_COORDINATES}) v
    ON p.latitude BETWEEN v.latitude - band AND v.latitude + band
"""

_USED_VENDORS = """
SELECT DISTINCT customer_id, vendor_id FROM train_orders WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL
"""

MOST_ORDERED_VENDOR = """
SELECT vendor_id FROM train_orders WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL
GROUP BY vendor_id ORDER BY count(order_id) DESC, vendor_id LIMIT 1
"""

REQUEST_GRID = "SELECT customer_id, unnest([0, 1, 2, 3, 4, 5, 6]) AS location_number FROM test_customers"

CUSTOMER_TOP_VENDORS = f"""
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY round(interaction_score, 9) DESC, vendor_id)::INT
        AS vendor_rank,
    vendor_id, interaction_score
FROM ({INTERACTION_MATRIX}) QUALIFY vendor_rank <= 5
"""

NEAREST_VENDORS = f"""
SELECT customer_id, location_number, latitude, longitude,
    row_number() OVER (
        PARTITION BY customer_id, location_number, latitude, longitude ORDER BY round(distance_km, 6), vendor_id
    )::INT AS vendor_rank,
    vendor_id, distance_km
FROM (SELECT DISTINCT * EXCLUDE (location_type) FROM test_locations)
JOIN ({_OPEN_VENDOR_DISTANCES}) USING (latitude, longitude)
WHERE customer_id IS NOT NULL AND location_number IS NOT NULL AND distance_km <= 20
QUALIFY vendor_rank <= 5
"""

LOCAL_POPULARITY_RECOMMENDATIONS = f"""
WITH popularity AS (
    SELECT vendor_id, count(order_id) FILTER (customer_id IS NOT NULL) AS n
    FROM train_orders WHERE vendor_id IS NOT NULL GROUP BY ALL
),
served AS (
    SELECT latitude, longitude, vendor_id, distance_km, count(*) OVER (PARTITION BY latitude, longitude) AS n_serving
    FROM ({_OPEN_VENDOR_DISTANCES}) LEFT JOIN popularity USING (vendor_id)
    WHERE distance_km <= serving_distance
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY coalesce(n, 0) DESC, vendor_id) = 1
)
SELECT customer_id, location_number,
    coalesce(vendor_id, (SELECT vendor_id FROM popularity ORDER BY n DESC, vendor_id LIMIT 1)) AS vendor_id,
    distance_km, coalesce(n_serving, 0) AS n_serving
FROM test_locations LEFT JOIN served USING (latitude, longitude)
"""

VENDOR_SIMILARITY = f"""
WITH used AS (SELECT *, count(*) OVER (PARTITION BY vendor_id) AS size FROM ({_USED_VENDORS})),
pairs AS (
    SELECT a.vendor_id, b.vendor_id AS similar_vendor_id, count(*) AS n_shared,
        count(*) / sqrt(a.size * b.size) AS similarity
    FROM used a JOIN used b ON a.customer_id = b.customer_id AND a.vendor_id <> b.vendor_id
    GROUP BY a.vendor_id, b.vendor_id, a.size, b.size
)
SELECT vendor_id,
    row_number() OVER (PARTITION BY vendor_id ORDER BY round(similarity, 9) DESC, similar_vendor_id)::INT
        AS similar_rank,
    similar_vendor_id, n_shared, similarity
FROM pairs QUALIFY similar_rank <= 10
"""

SIMILAR_VENDOR_RECOMMENDATIONS = f"""
WITH used AS ({_USED_VENDORS}),
scores AS (
    SELECT customer_id, similar_vendor_id AS vendor_id, sum(similarity) AS score
    FROM used JOIN ({VENDOR_SIMILARITY}) USING (vendor_id) GROUP BY customer_id, similar_vendor_id
)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, vendor_id)::INT AS vendor_rank,
    vendor_id, score
FROM scores ANTI JOIN used USING (customer_id, vendor_id) QUALIFY vendor_rank <= 5
"""

RECOMMENDATION_BACKTEST = """
WITH dated AS (
    SELECT customer_id, location_number, vendor_id, ordered_at < TIMESTAMPTZ '2024-09-15 00:00:00+00' AS is_past
    FROM train_orders WHERE customer_id IS NOT NULL AND location_number IS NOT NULL AND vendor_id IS NOT NULL
),
cases AS (SELECT customer_id, location_number, list(vendor_id) AS ordered FROM dated WHERE NOT is_past GROUP BY ALL),
by_customer AS (
    SELECT customer_id, vendor_id AS customer_pick FROM dated WHERE is_past GROUP BY customer_id, vendor_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, vendor_id) = 1
),
by_address AS (
    SELECT customer_id, location_number, vendor_id AS address_pick
    FROM dated WHERE is_past GROUP BY customer_id, location_number, vendor_id
    QUALIFY row_number() OVER (PARTITION BY customer_id, location_number ORDER BY count(*) DESC, vendor_id) = 1
),
picks AS (
    SELECT ordered, unnest(['overall', 'customer', 'location']) AS strategy,
        unnest([overall, coalesce(customer_pick, overall), coalesce(address_pick, customer_pick, overall)]) AS pick
    FROM (
        SELECT *, (SELECT vendor_id FROM dated WHERE is_past GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS overall
        FROM cases
    )
    LEFT JOIN by_customer USING (customer_id) LEFT JOIN by_address USING (customer_id, location_number)
)
SELECT strategy, count(ordered) AS n_cases, count(*) FILTER (list_contains(ordered, pick)) AS n_hits,
    n_hits / nullif(n_cases, 0) AS hit_rate, count(DISTINCT pick) AS n_vendors
FROM (VALUES ('overall'), ('customer'), ('location')) strategies(strategy) LEFT JOIN picks USING (strategy)
GROUP BY strategy
"""

POPULARITY_RANKS = f"SELECT vendor_id, popularity_rank FROM ({VENDOR_MODEL_RANKS})"

FOREST_TRAINING_SET = f"""
SELECT customer_id, vendor_id, popularity_rank, order_count, total_spent, interaction_score AS label
FROM ({INTERACTION_MATRIX}) JOIN ({POPULARITY_RANKS}) USING (vendor_id)
"""

# Scores each vendor by traversing every tree of a saved forest. $nodes names the Parquet files that hold the trees.
SAVED_FOREST_VENDOR_SCORES = f"""
WITH RECURSIVE nodes AS (
    SELECT (parse_dirpath(filename), treeID) AS tree, nodeData AS node FROM read_parquet($nodes, filename = true)
),
visits(vendor_id, features, tree, node) AS (
    SELECT vendor_id, [popularity_rank, 1, 10], tree, node FROM ({POPULARITY_RANKS}), nodes WHERE node.id = 0
    UNION ALL
    SELECT vendor_id, features, n.tree, n.node
    FROM visits v JOIN nodes n ON n.tree = v.tree AND n.node.id = if(
        features[v.node.split.featureIndex + 1] <= v.node.split.leftCategoriesOrThreshold[1],
        v.node.leftChild, v.node.rightChild)
),
labels AS (SELECT avg(label) AS mean, min(label) AS lowest, max(label) AS highest FROM ({FOREST_TRAINING_SET}))
SELECT vendor_id, features[1] AS popularity_rank, least(greatest(avg(node.prediction) + mean, lowest), highest) AS score
FROM visits, labels WHERE node.leftChild = -1
GROUP BY vendor_id, features, mean, lowest, highest
"""


def _ranked_pairs_sql(orders: str) -> str:
    return f"""
WITH pairs AS ({interaction_matrix_sql(orders)}), totals AS (SELECT vendor_id, sum(order_count) AS n FROM pairs GROUP BY ALL)
SELECT customer_id, vendor_id, popularity_rank, order_count, total_spent, interaction_score AS label
FROM pairs JOIN (SELECT vendor_id, {percentile_rank_sql("n")} AS popularity_rank FROM totals) USING (vendor_id)
"""


_EARLIER_PAIRS = _ranked_pairs_sql(
    f"(SELECT * FROM {ORDERS} WHERE epoch(ordered_at) < epoch(DATE '2024-09-15'))"
)

FOREST_FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT is_before, unnest(['popularity_rank', 'order_count', 'total_spent', 'label']) AS feature,
        unnest([popularity_rank, order_count, total_spent, label]) AS value
    FROM (SELECT true AS is_before, * FROM ({_EARLIER_PAIRS}) UNION ALL SELECT false, * FROM ({FOREST_TRAINING_SET}))
),
deciles AS (
    SELECT feature,
        quantile_cont(round_even(value * 1e6, 0), [.1, .2, .3, .4, .5, .6, .7, .8, .9]) FILTER (is_before) AS edges
    FROM cells GROUP BY ALL
),
bins AS (
    SELECT feature, count(*) FILTER (is_before) + 0.5e0 AS earlier, count(*) FILTER (NOT is_before) + 0.5e0 AS later
    FROM cells JOIN deciles USING (feature)
    GROUP BY feature, value IS NULL, len([edge FOR edge IN edges IF round(edge, 2) < round_even(value * 1e6, 0)])
),
shares AS (
    SELECT feature, earlier / sum(earlier) OVER own AS p, later / sum(later) OVER own AS q
    FROM bins WINDOW own AS (PARTITION BY feature)
)
SELECT feature, count(*) FILTER (is_before) AS n_before, count(*) FILTER (NOT is_before) AS n_after,
    avg(value) FILTER (is_before) AS mean_before, avg(value) FILTER (NOT is_before) AS mean_after,
    if(least(n_before, n_after) > 0, any_value(shift), NULL) AS stability_index
FROM cells JOIN (SELECT feature, sum((q - p) * ln(q / p)) AS shift FROM shares GROUP BY ALL) USING (feature)
GROUP BY feature
"""

# Covers only the columns of the one-month error report that do not depend on the trained trees.
BASELINE_ERRORS_AFTER_A_MONTH = f"""
WITH earlier AS (SELECT * FROM ({_EARLIER_PAIRS}) WHERE label IS NOT NULL)
SELECT CASE WHEN e.label IS NULL THEN 'new'
        WHEN e.order_count = t.order_count AND round(e.total_spent, 6) = round(t.total_spent, 6) THEN 'unchanged'
        ELSE 'changed' END AS status,
    count(*) AS n_pairs, sqrt(avg(pow(t.label - (SELECT avg(label) FROM earlier), 2))) AS baseline_rmse
FROM ({FOREST_TRAINING_SET}) t LEFT JOIN earlier e USING (customer_id, vendor_id)
WHERE t.label IS NOT NULL GROUP BY status
"""
