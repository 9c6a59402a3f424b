"""Schema definitions for the marketplace tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


CUSTOMERS = StructType(
    _fields(
        customer_id=_TEXT,
        gender=_TEXT,
        dob=_DOUBLE,
        status=_INT,
        verified=_INT,
        language=_TEXT,
        created_at=_TEXT,
    )
)

LOCATIONS = StructType(
    _fields(
        customer_id=_TEXT,
        location_number=_INT,
        location_type=_TEXT,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
    )
)

VENDORS = StructType(
    _fields(
        id=_LONG,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        vendor_category_en=_TEXT,
        delivery_charge=_DOUBLE,
        is_open=_INT,
        verified=_INT,
        vendor_rating=_DOUBLE,
        vendor_tag_name=_TEXT,
        serving_distance=_DOUBLE,
    )
)

# Order files have no timestamps; the order table and the order stream do.
ORDER_FILE = StructType(
    _fields(
        order_id=_LONG,
        customer_id=_TEXT,
        vendor_id=_LONG,
        grand_total=_DOUBLE,
        item_count=_DOUBLE,
        deliverydistance=_DOUBLE,
        preparationtime=_DOUBLE,
        vendor_rating=_DOUBLE,
        driver_rating=_DOUBLE,
        is_favorite=_TEXT,
        is_rated=_TEXT,
        location_number=_INT,
    )
)
ORDERS = StructType(ORDER_FILE.fields + _fields(ordered_at=_TIME, received_at=_TIME))
ORDER_UPDATES = StructType(
    _fields(update_id=_LONG, updated_at=_TIME)
    + ORDER_FILE.fields
    + _fields(ordered_at=_TIME)
)

# Business columns of an order, excluding ingestion metadata.
ORDER_COLUMNS = [*ORDER_FILE.names, "ordered_at"]

# Composite key of a delivery location, which also identifies a recommendation request.
ADDRESS = ["customer_id", "location_number"]

DELIVERY_LINES = StructType(
    _fields(file_name=_TEXT, line_number=_LONG, line_text=_TEXT)
)

INTERACTIONS = StructType(
    _fields(
        customer_id=_TEXT,
        vendor_id=_LONG,
        order_count=_LONG,
        total_spent=_DOUBLE,
        favorite_count=_LONG,
        avg_rating=_DOUBLE,
        interaction_score=_DOUBLE,
    )
)

# Schemas of the six raw input files.
INPUT_FILES = {
    "train_customers": CUSTOMERS,
    "test_customers": CUSTOMERS,
    "train_locations": LOCATIONS,
    "test_locations": LOCATIONS,
    "train_orders": ORDER_FILE,
    "vendor_catalog": VENDORS,
}

# Schemas of all tables in a data folder.
TABLES = {
    **INPUT_FILES,
    "train_orders": ORDERS,
    "test_orders": StructType([ORDERS[name] for name in ORDER_COLUMNS]),
    "order_updates": ORDER_UPDATES,
    "export_lines": DELIVERY_LINES,
}
