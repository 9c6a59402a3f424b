"""Independent DuckDB SQL reference implementations that the tests compare with each feature query.

K-means fitting cannot be expressed in SQL, so the ``..._WITHOUT_CLUSTER`` queries omit the cluster column.
"""

from dishlane.sources.expected_sql import CUSTOMERS, LOCATIONS, ORDERS, VENDORS


def percentile_rank_sql(expr: str) -> str:
    """Return SQL for the percentile rank: the ascending rank, averaged over ties, divided by the row count."""
    return (
        f"CASE WHEN {expr} IS NOT NULL THEN "
        f"(rank() OVER (ORDER BY {expr}) + (count(*) OVER (PARTITION BY {expr}) - 1) / 2) / count(*) OVER () END"
    )


def clean_customers_sql(median_filter: str = "true") -> str:
    """Return SQL that cleans both cohorts, imputing with the medians of the rows matching ``median_filter``."""
    return rf"""
WITH parsed AS (
    SELECT *, 2025 - dob AS age, CASE WHEN age < 13 THEN 13 WHEN age > 100 THEN 100 ELSE age END AS clamped,
        CASE WHEN regexp_full_match(created_at, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(created_at, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
                THEN try_strptime(created_at, '%m/%d/%Y %H:%M') END AS created,
        floor((epoch(TIMESTAMP '2024-10-15') - epoch(created)) / 86400) AS elapsed
    FROM {CUSTOMERS}
),
filled AS (
    SELECT *, coalesce(clamped, (SELECT median(clamped) FROM parsed WHERE {median_filter})) AS age_clean,
        coalesce(elapsed, (SELECT median(elapsed) FROM parsed WHERE {median_filter})) AS known_days
    FROM parsed
)
SELECT dataset, customer_id,
    CASE WHEN gender IN ('Male', 'male') THEN 'Male' WHEN gender = 'Female' THEN 'Female'
        ELSE 'Unknown' END AS gender_clean,
    age, age_clean,
    CASE WHEN age_clean <= 25 THEN 'Young' WHEN age_clean <= 35 THEN 'Adult' WHEN age_clean <= 45 THEN 'Middle'
        WHEN age_clean <= 55 THEN 'Senior' WHEN age_clean > 55 THEN 'Elder' END AS age_group,
    coalesce(verified, 0) AS is_verified, coalesce(status, 1) AS is_active,
    CASE WHEN known_days < 0 THEN 0 WHEN known_days > 3650 THEN 3650 ELSE known_days END AS account_age_days
FROM filled
"""


def interaction_matrix_sql(orders: str) -> str:
    """Return SQL that builds the interaction matrix from an orders table."""
    return f"""
SELECT *, 0.4e0 * order_count + 0.3e0 * total_spent / nullif(max(total_spent) OVER (), 0)
    + 0.2e0 * favorite_count + 0.02e0 * avg_rating AS interaction_score
FROM (
    SELECT customer_id, vendor_id, count(order_id) AS order_count, coalesce(sum(grand_total), 0) AS total_spent,
        count(*) FILTER (is_favorite = 'Yes') AS favorite_count, coalesce(avg(vendor_rating), 0) AS avg_rating
    FROM {orders} WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL GROUP BY ALL
)
"""


CUSTOMERS_CLEAN = clean_customers_sql()

_ENCODED_CUSTOMERS = f"""
WITH clean AS ({CUSTOMERS_CLEAN}), train AS (SELECT * FROM clean WHERE dataset = 'train')
SELECT *,
    list_position((SELECT list_sort(list(DISTINCT gender_clean)) FROM train), gender_clean) - 1 AS gender_encoded,
    list_position((SELECT list_sort(list(DISTINCT age_group)) FROM train), age_group) - 1 AS age_group_encoded
FROM clean
"""

CUSTOMER_CATEGORY_CODES = f"""
SELECT dataset, customer_id, gender_clean, age_group, gender_encoded, age_group_encoded FROM ({_ENCODED_CUSTOMERS})
"""

LOCATIONS_TRIMMED = f"""
SELECT dataset, customer_id, location_number, coalesce(location_type, 'Unknown') AS location_type_clean,
    latitude, longitude
FROM {LOCATIONS}
QUALIFY latitude BETWEEN quantile_cont(latitude, 0.01) OVER () AND quantile_cont(latitude, 0.99) OVER ()
    AND longitude BETWEEN quantile_cont(longitude, 0.01) OVER () AND quantile_cont(longitude, 0.99) OVER ()
"""

LOCATION_FEATURES_WITHOUT_CLUSTER = f"""
SELECT dataset, customer_id, count(location_number) AS num_locations, max(location_number) AS max_location_num,
    avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
    count(*) FILTER (location_type_clean = 'Home') / count(*) AS pct_home,
    count(*) FILTER (location_type_clean = 'Work') / count(*) AS pct_work,
    count(*) FILTER (location_type_clean = 'Other') / count(*) AS pct_other,
    count(*) FILTER (location_type_clean = 'Unknown') / count(*) AS pct_unknown
FROM ({LOCATIONS_TRIMMED}) WHERE customer_id IS NOT NULL GROUP BY ALL
"""

CUSTOMER_ORDER_STATS = f"""
SELECT customer_id, count(order_id) AS total_orders,
    coalesce(avg(grand_total), 0) AS avg_order_value, coalesce(stddev_samp(grand_total), 0) AS std_order_value,
    coalesce(sum(grand_total), 0) AS total_spent,
    coalesce(min(grand_total), 0) AS min_order_value, coalesce(max(grand_total), 0) AS max_order_value,
    coalesce(avg(item_count), 0) AS avg_items_per_order, coalesce(sum(item_count), 0) AS total_items,
    count(DISTINCT vendor_id) AS unique_vendors,
    coalesce(first(vendor_id ORDER BY vendor_rows DESC, vendor_id), -1) AS favorite_vendor,
    coalesce(avg(deliverydistance), 0) AS avg_delivery_distance,
    coalesce(stddev_samp(deliverydistance), 0) AS std_delivery_distance,
    coalesce(avg(preparationtime), 0) AS avg_prep_time, coalesce(stddev_samp(preparationtime), 0) AS std_prep_time,
    coalesce(avg(vendor_rating), 0) AS avg_vendor_rating, count(vendor_rating) AS num_ratings_given,
    coalesce(avg(driver_rating), 0) AS avg_driver_rating,
    coalesce(first(location_number ORDER BY location_rows DESC, location_number), 0) AS primary_location
FROM (
    SELECT *, count(vendor_id) OVER (PARTITION BY customer_id, vendor_id) AS vendor_rows,
        count(location_number) OVER (PARTITION BY customer_id, location_number) AS location_rows
    FROM {ORDERS} WHERE customer_id IS NOT NULL
)
GROUP BY customer_id
"""

CUSTOMER_ORDER_HABITS = f"""
SELECT customer_id, total_orders / nullif(max(total_orders) OVER (), 0) AS order_frequency,
    avg_order_value / nullif(median(avg_order_value) OVER (), 0) AS avg_order_value_normalized,
    (round(total_spent, 6) > quantile_cont(round(total_spent, 6), 0.8) OVER () + 1e-9)::INT
        AS is_high_value_customer,
    total_orders / (unique_vendors + 1) AS vendor_loyalty, (num_ratings_given > 0)::INT AS rating_activity,
    favorite_rate, rating_rate
FROM ({CUSTOMER_ORDER_STATS}) JOIN (
    SELECT customer_id, count(*) FILTER (is_favorite = 'Yes') / count(*) AS favorite_rate,
        count(*) FILTER (is_rated = 'Yes') / count(*) AS rating_rate
    FROM train_orders GROUP BY ALL
) USING (customer_id)
"""

CUSTOMER_FEATURES_WITHOUT_CLUSTER = f"""
WITH history AS (
    SELECT 'train' AS dataset, * FROM ({CUSTOMER_ORDER_STATS}) JOIN ({CUSTOMER_ORDER_HABITS}) USING (customer_id)
),
joined AS (
    SELECT * EXCLUDE (gender_clean, age, age_group)
    FROM ({_ENCODED_CUSTOMERS})
    LEFT JOIN ({LOCATION_FEATURES_WITHOUT_CLUSTER}) USING (dataset, customer_id)
    LEFT JOIN history USING (dataset, customer_id)
)
SELECT dataset, customer_id, age_clean, age_group_encoded, account_age_days, avg_latitude, avg_longitude,
    coalesce(COLUMNS(
        * EXCLUDE (dataset, customer_id, age_clean, age_group_encoded, account_age_days, avg_latitude, avg_longitude)
    ), 0)
FROM joined
"""

VENDOR_ATTRIBUTES_CLEAN = f"""
SELECT id, coalesce(vendor_category_en = 'Restaurants', false)::INT AS is_restaurant,
    coalesce(delivery_charge > 0, false)::INT AS has_delivery_charge, coalesce(is_open, 0) AS is_open,
    coalesce(verified, 0) AS is_verified_vendor,
    coalesce(vendor_rating, median(vendor_rating) OVER ()) AS vendor_rating_clean
FROM {VENDORS}
"""

TAG_TOKENS = r"""
SELECT id, regexp_replace(token, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS tag
FROM (SELECT id, unnest(string_split(vendor_tag_name, ',')) AS token FROM vendor_catalog)
"""

TAG_VOCABULARY = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS tag_rank, tag, count(*) AS n
FROM ({TAG_TOKENS}) GROUP BY tag QUALIFY tag_rank <= 20
"""

VENDOR_TAG_FLAGS = f"""
WITH defined AS (
    SELECT 'tag_' || replace(lower(tag), ' ', '_') AS feature, arg_max(tag, tag_rank) AS tag
    FROM ({TAG_VOCABULARY}) GROUP BY 1
)
SELECT id, entry.feature, coalesce(contains(vendor_tag_name, entry.tag), false)::INT AS flag
FROM (SELECT id, vendor_tag_name, unnest((SELECT list(defined) FROM defined)) AS entry FROM vendor_catalog)
"""

VENDOR_DEMAND = f"""
SELECT *, 0.4e0 * total_orders + 0.3e0 * unique_customers + 0.3e0 * total_favorites AS popularity_score,
    {percentile_rank_sql("round(total_revenue, 6)")} AS revenue_rank, {percentile_rank_sql("total_orders")} AS order_rank
FROM (
    SELECT vendor_id AS id, count(order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
        coalesce(avg(grand_total), 0) AS avg_order_value, coalesce(sum(grand_total), 0) AS total_revenue,
        coalesce(avg(vendor_rating), 0) AS avg_customer_rating,
        count(*) FILTER (is_favorite = 'Yes') AS total_favorites,
        coalesce(avg(deliverydistance), 0) AS avg_delivery_distance
    FROM {ORDERS} WHERE vendor_id IS NOT NULL GROUP BY ALL
)
"""

VENDOR_ORDER_FEATURES = f"""
SELECT id, coalesce(COLUMNS(* EXCLUDE (id)), 0)
FROM (SELECT * FROM (SELECT id FROM vendor_catalog) LEFT JOIN ({VENDOR_DEMAND}) USING (id))
"""

VENDOR_FEATURES_SCALED = f"""
WITH wide AS (
    SELECT *
    FROM (SELECT id, latitude, longitude, delivery_charge, verified, vendor_rating, serving_distance FROM {VENDORS})
    JOIN ({VENDOR_ATTRIBUTES_CLEAN}) USING (id) JOIN ({VENDOR_ORDER_FEATURES}) USING (id)
),
tall AS (
    SELECT * FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM wide)
    UNPIVOT INCLUDE NULLS (raw_value FOR feature IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL SELECT * FROM ({VENDOR_TAG_FLAGS})
)
SELECT id, feature, raw_value, if(is_constant, raw_value * 0, (raw_value - mean) / deviation) AS scaled_value
FROM tall JOIN (
    SELECT feature, avg(raw_value) AS mean, stddev_pop(raw_value) AS deviation,
        min(raw_value) = max(raw_value) AS is_constant
    FROM tall GROUP BY ALL
) USING (feature)
"""

INTERACTION_MATRIX = interaction_matrix_sql(ORDERS)

VENDOR_MODEL_RANKS = f"""
SELECT *, {percentile_rank_sql("order_count")} AS popularity_rank,
    {percentile_rank_sql("round(interaction_score, 9)")} AS quality_score
FROM (
    SELECT vendor_id, sum(order_count)::BIGINT AS order_count, avg(interaction_score) AS interaction_score,
        sum(total_spent) AS total_spent
    FROM ({INTERACTION_MATRIX}) GROUP BY ALL
)
"""

CUSTOMER_INTERACTION_PROFILES = f"""
SELECT customer_id, sum(order_count)::BIGINT AS order_count, avg(total_spent) AS avg_pair_spent,
    avg(interaction_score) AS avg_interaction_score
FROM ({INTERACTION_MATRIX}) GROUP BY ALL
"""
