"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema (instead of inferring it) keeps the column
types stable from run to run, lets Spark skip schema discovery over many
files, and makes the pruned ``ReadSchema`` of every scan explicit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    # point-of-sale lines: every measure arrives as text and is typed later
    "pos_lines": _schema(
        ("sales_date", _S), ("region_key", _S), ("shop_code", _S), ("invoice_no", _S),
        ("vip_no", _S), ("item_code", _S), ("sold_qty", _S), ("net_amt", _S),
        ("net_amt_hkd", _S), ("item_list_price", _S), ("shop_brand", _S), ("prod_brand", _S),
        ("sale_lady_id", _S), ("cashier_id", _S), ("customer_nat", _S), ("cust_nat_cat", _S),
        ("customer_sex", _S), ("customer_age_group", _S), ("void_flag", _S),
        ("valid_tx_flag", _S), ("sales_staff_flag", _S), ("sales_type", _S), ("load_ts", _TS),
    ),
    "card_alias": _schema(
        ("vip_no", _S), ("vip_main_no", _S), ("vip_type", _S), ("vip_issue_date", _D),
        ("vip_sex", _S), ("vip_nation", _S), ("vip_agegrp", _S), ("region_key", _S),
        ("vip_staff_flag", _S),
    ),
    "card_profile": _schema(
        ("vip_main_no", _S), ("vip_no", _S), ("vip_brand_code", _S), ("region_key", _S),
        ("vip_last_modified_date", _TS), ("vip_type_start_date", _D), ("vip_card_issue_date", _D),
        ("vip_opt_in", _S), ("vip_no_sms", _S), ("vip_no_phone", _S), ("vip_no_edm", _S),
    ),
    "persona_assign": _schema(
        ("vip_main_no", _S), ("model_level", _S), ("persona", T.LongType()), ("scored_on", _D),
    ),
    "sku_versions": _schema(
        ("item_code", _S), ("item_desc", _S), ("item_desc_c", _S), ("item_cat", _S),
        ("maincat_key", _S), ("item_sub_cat", _S), ("item_product_line", _S), ("brand_code", _S),
        ("retail_price_main", T.DoubleType()), ("retail_price_alt", T.DoubleType()),
        ("last_modified_date", _TS),
    ),
    "subcat_versions": _schema(
        ("item_brand_key", _S), ("item_cat", _S), ("item_sub_cat", _S),
        ("item_subcat_desc", _S), ("load_date", _TS),
    ),
    "main_categories": _schema(("maincat_key", _S), ("maincat_code", _S), ("maincat_desc", _S)),
    "shop_versions": _schema(
        ("shop_code", _S), ("shop_desc", _S), ("city_district", _S), ("modified_date", _TS),
        ("shop_brand", _S), ("region_key", _S),
    ),
    "model_features": _schema(("feature", _S), ("feature_mean", T.DoubleType()), ("feature_std", T.DoubleType())),
    "model_centres": _schema(("model_level", _S), ("persona", T.LongType()), ("feature", _S), ("centre", T.DoubleType())),
    "tag_keywords": _schema(("tag_set", _S), ("tag", _S), ("keyword", _S), ("pos", T.IntegerType())),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
