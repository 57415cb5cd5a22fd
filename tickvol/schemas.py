"""Declared schemas of the input tables and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

BUCKET_KEYS = ["stock_id", "time_id"]

# Order-book snapshots (train and test books share the layout).
BOOK = T.StructType(
    [
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("time_id", T.IntegerType()),
        T.StructField("seconds_in_bucket", T.IntegerType()),
        T.StructField("bid_price1", T.DoubleType()),
        T.StructField("ask_price1", T.DoubleType()),
        T.StructField("bid_price2", T.DoubleType()),
        T.StructField("ask_price2", T.DoubleType()),
        T.StructField("bid_size1", T.IntegerType()),
        T.StructField("ask_size1", T.IntegerType()),
        T.StructField("bid_size2", T.IntegerType()),
        T.StructField("ask_size2", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]
)

PRICE_COLUMNS = ["bid_price1", "ask_price1", "bid_price2", "ask_price2"]
SIZE_COLUMNS = ["bid_size1", "ask_size1", "bid_size2", "ask_size2"]

# Executed trades.
TRADES = T.StructType(
    [
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("time_id", T.IntegerType()),
        T.StructField("seconds_in_bucket", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("order_count", T.IntegerType()),
    ]
)

# Labels: realized volatility of the following window.
LABELS = T.StructType(
    [
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("time_id", T.IntegerType()),
        T.StructField("target", T.DoubleType()),
    ]
)

FEATURES = T.StructType(
    [
        T.StructField("time_id", T.IntegerType()),
        T.StructField("stock_id", T.IntegerType()),
        T.StructField("vol", T.DoubleType()),
        T.StructField("vol2", T.DoubleType()),
        T.StructField("row_id", T.StringType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("row_id", T.StringType()),
        T.StructField("target", T.DoubleType()),
    ]
)

FEATURE_COLUMNS = ["vol", "vol2"]
