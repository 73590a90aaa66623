"""Declared schemas of the raw inputs and the column lists of the tables built from them."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
COUNT = LongType()
PRICE = DecimalType(18, 4)
MONEY = DecimalType(38, 4)
TIMESTAMP = TimestampNTZType()


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


BRONZE = _struct(
    order_id=TEXT,
    order_date=TEXT,
    expected_delivery=TEXT,
    actual_delivery=TEXT,
    supplier_id=TEXT,
    supplier_name=TEXT,
    supplier_country=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    warehouse_id=TEXT,
    warehouse_city=TEXT,
    quantity_ordered=COUNT,
    quantity_received=COUNT,
    unit_cost=PRICE,
    shipping_cost=PRICE,
    defect_count=COUNT,
    carrier=TEXT,
    transport_mode=TEXT,
    order_status=TEXT,
    payment_terms=TEXT,
    buyer_name=TEXT,
    priority=TEXT,
    inspection_status=TEXT,
    remarks=TEXT,
)

ORDER_UPDATES = StructType(
    [*_struct(upload_id=COUNT, uploaded_at=TIMESTAMP, sheet_row=COUNT), *BRONZE]
)

WORKBOOK_FILES = _struct(
    workbook_id=COUNT,
    bucket_name=TEXT,
    object_key=TEXT,
    uploaded_at=TIMESTAMP,
    file_bytes=BinaryType(),
)

UPLOAD_NOTICES = _struct(notice_id=COUNT, received_at=TIMESTAMP, payload=TEXT)

JOB_EVENTS = _struct(
    event_id=TEXT,
    event_time=TIMESTAMP,
    event_source=TEXT,
    detail_type=TEXT,
    detail=_struct(
        job_name=TEXT,
        run_id=TEXT,
        run_state=TEXT,
        bucket_name=TEXT,
        object_key=TEXT,
        message_body=TEXT,
    ),
)

NAME_ALIASES = _struct(
    field_name=TEXT, variant_text=TEXT, canonical_text=TEXT, added_at=TIMESTAMP
)

ORDER_COLUMNS = tuple(BRONZE.names)
DATE_COLUMNS = ("order_date", "expected_delivery", "actual_delivery")

# Manually entered columns, where case and padding are not significant. IDs and supplier_country are compared verbatim.
TEXT_COLUMNS = (
    "supplier_name",
    "product_name",
    "category",
    "warehouse_city",
    "carrier",
    "transport_mode",
    "order_status",
    "payment_terms",
    "buyer_name",
    "priority",
    "inspection_status",
    "remarks",
)

# Silver validation flags, in schema order.
RULE_COLUMNS = (
    "quantity_issue",
    "invalid_unit_cost",
    "invalid_shipping_cost",
    "date_issue",
    "is_delayed",
    "supplier_missing",
    "warehouse_missing",
    "product_missing",
    "defect_mismatch",
    "inspection_failed",
)
LINEAGE_COLUMNS = ("etl_batch_id", "etl_processed_timestamp")
MEASURE_COLUMNS = (
    "delivery_delay_days",
    "lead_time_days",
    "procurement_cost",
    "total_cost",
)
SILVER_COLUMNS = (
    *ORDER_COLUMNS,
    *RULE_COLUMNS,
    "has_quality_issue",
    *LINEAGE_COLUMNS,
    *MEASURE_COLUMNS,
)

# Procurement fact table columns, in schema order.
FACT_COLUMNS = (
    "order_id",
    "order_date",
    "date_id",
    "supplier_id",
    "product_id",
    "warehouse_id",
    "quantity_ordered",
    "quantity_received",
    "unit_cost",
    "procurement_cost",
    "shipping_cost",
    "total_cost",
    "expected_delivery",
    "actual_delivery",
    "delivery_delay_days",
    "lead_time_days",
    "defect_count",
    "defect_rate",
    "transport_mode",
    "order_status",
    "priority",
    "has_quality_issue",
)


@dataclass(frozen=True)
class Dimension:
    """A business entity of the star schema, identified by its natural key."""

    entity: str
    attributes: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.entity}"

    @property
    def key(self) -> str:
        return f"{self.entity}_id"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)


SUPPLIER = Dimension("supplier", ("supplier_name", "supplier_country"))
PRODUCT = Dimension("product", ("product_name", "category"))
WAREHOUSE = Dimension("warehouse", ("warehouse_city",))
DIMENSIONS = (SUPPLIER, PRODUCT, WAREHOUSE)
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
