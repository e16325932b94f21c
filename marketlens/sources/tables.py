"""Declared schemas of the marketplace sources and readers for them.

Every source is read under its declared schema, so a file that drifts (a renamed or
retyped column) fails loudly instead of silently changing types downstream. Parquet
sources are read column-pruned: Catalyst pushes the projection and filters of each
query down to the scan.
"""

from __future__ import annotations

import os
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "shop_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "shop_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
    ),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "ad_spend": _schema(
        ("spend_date", DateType()), ("channel", S), ("campaign_id", L),
        ("spend", DecimalType(18, 2)), ("impressions", L), ("loaded_at", TimestampNTZType()),
    ),
    "channel_params": _schema(
        ("channel", S), ("daily_budget", D), ("cpm", D), ("base_ctr", D),
        ("saturation_cap", D), ("decay", D), ("cpc", D),
    ),
    "ad_campaigns": _schema(("campaign_id", L), ("channel", S), ("daily_budget", D), ("cpc", D)),
    "cost_profiles": _schema(
        ("profile", S), ("seed", I), ("spend_mult", D), ("ad_eff", D), ("base_burn", D),
        ("org_base", D), ("ops_base", D), ("ops_item", D), ("weekend_tax", D),
        ("freight_markup", D),
    ),
    "sentiment_lexicon": _schema(("term", S), ("valence", D)),
}

# The nine raw marketplace sources, in load order.
RAW_SOURCES = (
    "shop_orders", "order_items", "shop_customers", "shop_sellers", "shop_products",
    "category_translation", "order_payments", "order_reviews", "ad_spend",
)


def source_path(root: str, name: str) -> str:
    """Location of a source: ``<root>/<name>.parquet`` if present, else ``<root>/<name>``."""
    p = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(p):
        return p
    return os.path.join(root, name)


def check_files(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise ValueError if any file lacks a declared column or holds it in another type.

    Reading under a schema would turn such a column into nulls. Only file footers are read.
    """

    def wrong(file: str) -> list[str]:
        found = {f.name: f.dataType for f in spark.read.parquet(file).schema}
        return [f.name for f in schema if found.get(f.name) != f.dataType]

    files = [unquote(f) for f in spark.read.schema(schema).parquet(path).inputFiles()]
    with ThreadPool(16) as pool:
        for file, columns in zip(files, pool.imap(wrong, files)):
            if columns:
                raise ValueError(f"{file}: declared columns are missing or of another type: {', '.join(columns)}")


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table under its declared schema.

    Raises ValueError if one of its files lacks a declared column or holds it in another type.
    """
    path = source_path(root, name)
    if name not in SCHEMAS:
        return spark.read.parquet(path)
    check_files(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Sources:
    """Lazy access to the source tables under one folder: ``Sources(spark, root).shop_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_source_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one source as a file stream under its declared schema.

    A source stored as a single file ``<root>/<name>.parquet`` is streamed from its
    folder with a file-name filter; a source stored as a folder streams every file
    added to it. The files that are there when the stream starts are checked as in ``read_source``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    single = os.path.join(root, f"{name}.parquet")
    if "://" not in root and os.path.isfile(single):
        check_files(spark, single, SCHEMAS[name])
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    folder = single if os.path.isdir(single) else os.path.join(root, name)
    check_files(spark, folder, SCHEMAS[name])
    return reader.parquet(folder)
