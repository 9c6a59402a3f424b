"""DuckDB subqueries that replace NaN with null in the input tables, used to compute expected query results."""


def _nan_to_null_sql(table: str, *columns: str) -> str:
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def _union_train_test_sql(train: str, test: str) -> str:
    return f"(SELECT 'train' AS dataset, * FROM {train} UNION ALL SELECT 'test', * FROM {test})"


_ORDER_MEASURES = (
    "grand_total",
    "item_count",
    "deliverydistance",
    "preparationtime",
    "vendor_rating",
    "driver_rating",
)

ORDERS = _nan_to_null_sql("train_orders", *_ORDER_MEASURES)
ORDER_UPDATES = _nan_to_null_sql("order_updates", *_ORDER_MEASURES)
TRAIN_CUSTOMERS = _nan_to_null_sql("train_customers", "dob")
TEST_CUSTOMERS = _nan_to_null_sql("test_customers", "dob")
TRAIN_LOCATIONS = _nan_to_null_sql("train_locations", "latitude", "longitude")
TEST_LOCATIONS = _nan_to_null_sql("test_locations", "latitude", "longitude")
VENDORS = _nan_to_null_sql(
    "vendor_catalog",
    "latitude",
    "longitude",
    "delivery_charge",
    "vendor_rating",
    "serving_distance",
)
CUSTOMERS = _union_train_test_sql(TRAIN_CUSTOMERS, TEST_CUSTOMERS)
LOCATIONS = _union_train_test_sql(TRAIN_LOCATIONS, TEST_LOCATIONS)

INPUTS = {
    "train_customers": TRAIN_CUSTOMERS,
    "test_customers": TEST_CUSTOMERS,
    "train_locations": TRAIN_LOCATIONS,
    "test_locations": TEST_LOCATIONS,
    "train_orders": ORDERS,
    "vendor_catalog": VENDORS,
}
