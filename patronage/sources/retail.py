"""Retail source tables: paths, schemas and column mappings to the transaction schema."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.operators.hot_keys import HotKeys
from patronage.operators.joins import fits_broadcast, skew_join
from patronage.operators.mapping import ColumnMap
from patronage.sources.folders import Folder
from patronage.sources.readers import Source

# For tables above this size on disk, skip the scan that checks whether the selected columns can be broadcast.
_SIZE_CHECK_THRESHOLD_BYTES = 1024**3

# Retail table schemas. Timestamps are UTC. Order warehouse and event log schemas are inferred from their files.
SCHEMAS = {
    "purchases": """
        line_id bigint, receipt_id bigint, customer_id bigint, tranx_date timestamp, gross_amount decimal(12,2),
        quantity int, sku string, ship_country string, buyer_type string, org_code string, loaded_at timestamp,
        memo string""",
    "till_export": """
        entry_no bigint, card_no string, sold_at string, paid string, units string, article string, market string,
        tier string, store_chain string, remark string""",
    "purchase_amendments": """
        amendment_id bigint, line_id bigint, change_kind string, amended_at timestamp,
        customer_id bigint, tranx_date timestamp, gross_amount decimal(12,2), quantity int""",
    "loyalty_members": """
        customer_id bigint, card_no string, email string, opt_in boolean, joined_on date, merged_into bigint""",
    "assortment": "sku string, category string, title string, list_price decimal(12,2)",
    "label_rules": "rule_id bigint, scheme string, priority int, code_pattern string, label_text string",
    "run_requests": """
        request_id bigint, env string, source_name string, last_days string, start_date string, end_date string,
        dict_columns string""",
}

BASIC_PURCHASE_COLUMNS = ColumnMap(
    {"customer_id": "track_id", "tranx_date": "tranx_date", "gross_amount": "amount"}
)
PURCHASE_COLUMNS = BASIC_PURCHASE_COLUMNS.plus(quantity="orders")
PRODUCT_PURCHASE_COLUMNS = PURCHASE_COLUMNS.plus(sku="product")
MARKET_PURCHASE_COLUMNS = PURCHASE_COLUMNS.plus(
    ship_country="country", buyer_type="customer_type", org_code="organization"
)
ALL_PURCHASE_COLUMNS = MARKET_PURCHASE_COLUMNS.plus(sku="product")
TILL_COLUMNS = ColumnMap(
    {
        "card_no": "track_id",
        "sold_at": "tranx_date",
        "paid": "amount",
        "units": "orders",
    }
)
ALL_TILL_COLUMNS = TILL_COLUMNS.plus(
    article="product",
    market="country",
    tier="customer_type",
    store_chain="organization",
)
ORDER_COLUMNS = ColumnMap(
    {"o_custkey": "track_id", "o_orderdate": "tranx_date", "o_totalprice": "amount"}
)
ORDER_LINE_COLUMNS = ColumnMap(
    {
        "o_custkey": "track_id",
        "o_orderdate": "tranx_date",
        "l_extendedprice": "amount",
        "l_quantity": "orders",
        "p_brand": "product",
    }
)
EVENT_COLUMNS = ColumnMap(
    {"user_id": "track_id", "ts": "tranx_date", "value": "amount"}
)


def get_table_source(data_dir: str, name: str) -> Source:
    return Source(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replace(get_table_source(data_dir, name), schema=SCHEMAS.get(name)).read(
        spark
    )


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream. The path is a glob so that it matches either a file or a directory."""
    return Source(f"{data_dir}/{{{name}.parquet}}", schema=SCHEMAS[name]).stream(spark)


def read_transactions(
    spark: SparkSession, data_dir: str, columns: ColumnMap = BASIC_PURCHASE_COLUMNS
) -> DataFrame:
    """Read purchases as typed transactions for segmentation."""
    return columns.apply(read_table(spark, data_dir, "purchases"), integer_ids=True)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchases as transactions for reporting, with exact amounts and all dimensions."""
    return ALL_PURCHASE_COLUMNS.apply(
        read_table(spark, data_dir, "purchases"), exact_money=True, integer_ids=True
    )


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read warehouse order lines as typed transactions, using the brand as the product.

    Lines with no matching order are dropped. Lines with no matching part have no product.
    """
    lines = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey", "l_extendedprice", "l_quantity"
    )
    parts = read_table(spark, data_dir, "part").select(
        col("p_partkey").alias("l_partkey"), "p_brand"
    )
    orders = read_table(spark, data_dir, "orders").select(
        col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderdate"
    )
    broadcast_orders, broadcast_parts = (
        Folder(spark, get_table_source(data_dir, name).path).size()
        <= _SIZE_CHECK_THRESHOLD_BYTES
        and fits_broadcast(df)
        for name, df in (("orders", orders), ("part", parts))
    )
    order_keys = ["l_orderkey"]
    part_keys = ["l_partkey"]
    hot_orders, hot_parts = (
        (None, None)
        if broadcast_orders and broadcast_parts
        else HotKeys.find_each(lines, [order_keys, part_keys])
    )
    # Join orders first so that an order date filter can drop most lines before the second join.
    order_lines = skew_join(
        lines, orders, order_keys, "inner", small=broadcast_orders, hot=hot_orders
    )
    return ORDER_LINE_COLUMNS.apply(
        skew_join(order_lines, parts, part_keys, small=broadcast_parts, hot=hot_parts),
        integer_ids=True,
    )


def read_customer_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each warehouse customer's country and customer type, keyed by ``track_id``."""
    customers = read_table(spark, data_dir, "customer").select(
        "c_custkey", "c_nationkey", "c_mktsegment"
    )
    nations = read_table(spark, data_dir, "nation").select(
        col("n_nationkey").alias("c_nationkey"), "n_name"
    )
    return skew_join(customers, nations, ["c_nationkey"]).select(
        col("c_custkey").cast("string").alias("track_id"),
        col("n_name").alias("country"),
        col("c_mktsegment").alias("customer_type"),
    )


def read_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchase events from the event log as typed transactions."""
    events = read_table(spark, data_dir, "events")
    return EVENT_COLUMNS.apply(
        events.filter(col("event_type") == "purchase"), integer_ids=True
    )
