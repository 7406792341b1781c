"""Fixed vocabulary of the warehouse: markets, raw field names and table names."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Market:
    """One sales market and how its orders arrive and are priced."""

    country: str
    region: str
    local_currency: str
    rate_column: str
    file_format: str


# Market constants: country code, region, local currency, column of the daily
# rate table that holds local units per US dollar, and the landing file format.
MARKETS: tuple[Market, ...] = (
    Market("CHN", "East Asia", "YEN", "usd2jpy", "csv"),
    Market("FR", "Western Europe", "EUR", "usd2eur", "json"),
    Market("US", "North America", "USD", "usd2usd", "parquet"),
)

MARKET_BY_COUNTRY = {m.country: m for m in MARKETS}

# The 16 business fields of an order record: snake_case name used in the raw
# record table, and the field name written in the landing files.
RAW_FIELDS: tuple[tuple[str, str], ...] = (
    ("order_id", "Order ID"),
    ("customer_name", "Customer Name"),
    ("mobile_model", "Mobile Model"),
    ("quantity", "Quantity"),
    ("price_per_unit", "Price per Unit"),
    ("total_price", "Total Price"),
    ("promotion_code", "Promotion Code"),
    ("order_amount", "Order Amount"),
    ("gst", "GST"),
    ("order_date", "Order Date"),
    ("payment_status", "Payment Status"),
    ("shipping_status", "Shipping Status"),
    ("payment_method", "Payment Method"),
    ("payment_provider", "Payment Provider"),
    ("mobile", "Mobile"),
    ("delivery_address", "Delivery Address"),
)

FIELD_NAMES: tuple[str, ...] = tuple(name for name, _ in RAW_FIELDS)
FILE_FIELD_NAMES: tuple[str, ...] = tuple(label for _, label in RAW_FIELDS)

# Lineage columns carried by every raw record.
LINEAGE = ("file_path", "file_row_number", "file_modified", "source")

# Raw fields that must convert to a typed bronze value, in the order a
# rejected record reports its first failure.
CHECKED_FIELDS = ("quantity", "price_per_unit", "total_price", "order_amount", "gst", "order_date")

# Statuses that make an order settled; compared exactly.
PAID = "Paid"
DELIVERED = "Delivered"

# Text recorded for an order without a promotion code.
NO_PROMOTION = "NA"

# Tax rate applied to the discounted amount, not included in it.
TAX_RATE = "0.15"

# Landing order-file endings per format, compared case-sensitively.
ORDER_FILE_EXTENSIONS = {"csv": (".csv", ".csv.gz"), "json": (".json",), "parquet": (".parquet",)}
