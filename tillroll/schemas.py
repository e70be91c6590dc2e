"""Table schemas and column names. In both raw formats, field order matches the schema's column order."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY_TYPE = LongType()
COUNT_TYPE = LongType()
TEXT_TYPE = StringType()
MONEY_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)

DAY = "ss_sold_date_sk"
ITEM = "ss_item_sk"
CUSTOMER = "ss_customer_sk"
STORE = "ss_store_sk"
TICKET = "ss_ticket_number"
QUANTITY = "ss_quantity"
PROFIT = "ss_net_profit"

STORE_DIM_KEY = "s_store_sk"
HEAD_COUNT = "s_number_employees"

SALE_KEY = (TICKET, ITEM)
SALE_SUMMARY_COLUMNS = (TICKET, ITEM, DAY, STORE, QUANTITY, PROFIT)


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SALES_SCHEMA = columns(
    ss_sold_date_sk=KEY_TYPE,
    ss_sold_time_sk=KEY_TYPE,
    ss_item_sk=KEY_TYPE,
    ss_customer_sk=KEY_TYPE,
    ss_cdemo_sk=KEY_TYPE,
    ss_hdemo_sk=KEY_TYPE,
    ss_addr_sk=KEY_TYPE,
    ss_store_sk=KEY_TYPE,
    ss_promo_sk=KEY_TYPE,
    ss_ticket_number=KEY_TYPE,
    ss_quantity=IntegerType(),
    ss_wholesale_cost=MONEY_TYPE,
    ss_list_price=MONEY_TYPE,
    ss_sales_price=MONEY_TYPE,
    ss_ext_discount_amt=MONEY_TYPE,
    ss_ext_sales_price=MONEY_TYPE,
    ss_ext_wholesale_cost=MONEY_TYPE,
    ss_ext_list_price=MONEY_TYPE,
    ss_ext_tax=MONEY_TYPE,
    ss_coupon_amt=MONEY_TYPE,
    ss_net_paid=MONEY_TYPE,
    ss_net_paid_inc_tax=MONEY_TYPE,
    ss_net_profit=MONEY_TYPE,
)

STORE_SCHEMA = columns(
    s_store_sk=KEY_TYPE,
    s_store_id=TEXT_TYPE,
    s_rec_start_date=DateType(),
    s_rec_end_date=DateType(),
    s_closed_date_sk=KEY_TYPE,
    s_store_name=TEXT_TYPE,
    s_number_employees=IntegerType(),
    s_floor_space=IntegerType(),
    s_hours=TEXT_TYPE,
    s_manager=TEXT_TYPE,
    s_market_id=KEY_TYPE,
    s_geography_class=TEXT_TYPE,
    s_market_desc=TEXT_TYPE,
    s_market_manager=TEXT_TYPE,
    s_division_id=KEY_TYPE,
    s_division_name=TEXT_TYPE,
    s_company_id=KEY_TYPE,
    s_company_name=TEXT_TYPE,
    s_street_number=TEXT_TYPE,
    s_street_name=TEXT_TYPE,
    s_street_type=TEXT_TYPE,
    s_suite_number=TEXT_TYPE,
    s_city=TEXT_TYPE,
    s_county=TEXT_TYPE,
    s_state=TEXT_TYPE,
    s_zip=TEXT_TYPE,
    s_country=TEXT_TYPE,
    s_gmt_offset=DecimalType(5, 2),
    s_tax_percentage=DecimalType(5, 2),
)

SALES_CHANGES_SCHEMA = StructType(
    [
        *columns(
            change_id=KEY_TYPE, arrived_at=TimestampNTZType(), is_deleted=BooleanType()
        ),
        *SALES_SCHEMA,
    ]
)

TABLE_SCHEMAS = {
    "store_sales": SALES_SCHEMA,
    "store_sales_changes": SALES_CHANGES_SCHEMA,
    "store_sales_text": columns(
        line_id=KEY_TYPE,
        file_name=TEXT_TYPE,
        delivered_at=TimestampNTZType(),
        line=TEXT_TYPE,
    ),
    "store": STORE_SCHEMA,
    "store_text": columns(line_id=KEY_TYPE, line=TEXT_TYPE),
    "franchise_sales": columns(
        fs_store_sk=KEY_TYPE,
        fs_item_sk=KEY_TYPE,
        fs_sold_date_sk=KEY_TYPE,
        fs_quantity=IntegerType(),
    ),
    "totals_archive": columns(
        line_id=KEY_TYPE, run_id=KEY_TYPE, kind=TEXT_TYPE, line=TEXT_TYPE
    ),
    "report_requests": columns(
        request_id=KEY_TYPE,
        report=TEXT_TYPE,
        row_limit=IntegerType(),
        start_date_sk=KEY_TYPE,
        end_date_sk=KEY_TYPE,
    ),
}
