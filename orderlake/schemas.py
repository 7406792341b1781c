"""Column lists and types of every warehouse table, as DDL strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.config import FIELD_NAMES

RAW_RECORDS = (
    "file_path string, file_row_number bigint, file_modified timestamp_ntz, source string, "
    + ", ".join(f"{name} string" for name in FIELD_NAMES)
)

RATES = "date date, usd2usd int, usd2eur decimal(10,4), usd2jpy decimal(10,4)"

BRONZE = (
    "sales_order_key bigint, order_id string, customer_name string, mobile_key string, "
    "order_quantity bigint, unit_price bigint, order_value bigint, promotion_code string, "
    "final_order_amount decimal(10,2), tax_amount decimal(10,2), order_date date, "
    "payment_status string, shipping_status string, payment_method string, "
    "payment_provider string, phone_number string, shipping_address string, "
    "_metadata_file_name string, _metadata_row_number bigint, "
    "_metadata_last_modified timestamp_ntz, country string"
)

REJECTS = (
    "file_path string, file_row_number bigint, source string, field string, raw_value string, "
    "file_modified timestamp_ntz"
)

# One row per version of a landed file that a load has read.
FILE_LOG = "file_path string, modified_at timestamp_ntz, source string, accepted bigint, rejected bigint"

SILVER = (
    "sales_order_key bigint, order_id string, order_date date, customer_name string, "
    "phone_number string, mobile_key string, country string, region string, "
    "order_quantity bigint, local_currency string, local_unit_price bigint, "
    "promotion_code string, local_total_order_amount decimal(10,2), "
    "local_tax_amount decimal(10,2), exchange_rate decimal(15,7), "
    "us_total_order_amount decimal(10,2), us_tax_amount decimal(10,2), "
    "payment_status string, shipping_status string, payment_method string, "
    "payment_provider string, shipping_address string"
)

# The stored silver table also keeps each row's version, so that a later batch
# can be merged without going back to bronze.
SILVER_STORED = SILVER + ", _metadata_last_modified timestamp_ntz"

REGION_DIM = "region_id_pk bigint, country string, region string, is_active string"
PRODUCT_DIM = (
    "product_id_pk bigint, mobile_key string, brand string, model string, color string, "
    "memory string, is_active string"
)
PROMO_CODE_DIM = (
    "promo_code_id_pk bigint, promotion_code string, country string, region string, "
    "is_active string"
)
CUSTOMER_DIM = (
    "customer_id_pk bigint, customer_name string, phone_number string, "
    "shipping_address string, country string, region string, is_active string"
)
PAYMENT_DIM = (
    "payment_id_pk bigint, payment_method string, payment_provider string, country string, "
    "region string, is_active string"
)
DATE_DIM = (
    "date_id_pk bigint, order_date date, order_year int, order_month int, order_quarter int, "
    "order_day int, order_dayofweek int, order_daycounter int, order_dayname string, "
    "order_dayofmonth int, order_weekday string"
)
SALES_FACT = (
    "order_id_pk bigint, order_code string, date_id_fk bigint, region_id_fk bigint, "
    "customer_id_fk bigint, payment_id_fk bigint, product_id_fk bigint, "
    "promo_code_id_fk bigint, order_quantity bigint, local_total_order_amount decimal(10,2), "
    "local_tax_amount decimal(10,2), exchange_rate decimal(15,7), "
    "us_total_order_amount decimal(23,8), us_tax_amount decimal(23,8)"
)


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def columns(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` by name, cast to their declared types.

    The cast is ANSI: a value that does not fit raises instead of silently
    becoming NULL.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct(ddl).fields])
