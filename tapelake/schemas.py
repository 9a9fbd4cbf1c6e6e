"""Fixed schemas of the inputs and of the stored live items.

Nothing is inferred from data: trade files are headerless and positional, and
stream sources need their schema up front.
"""

from pyspark.sql import types as T

# Columns of a historical trade file, in file order.
TRADE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("quantity", T.DoubleType(), True),
        T.StructField("quote_quantity", T.DoubleType(), True),
        T.StructField("trade_time", T.LongType(), True),
        T.StructField("is_buyer_maker", T.BooleanType(), True),
        T.StructField("is_best_match", T.BooleanType(), True),
    ]
)

TRADE_COLUMNS = [f.name for f in TRADE_FILE_SCHEMA.fields]

# Trade messages as a stream delivers them.
FEED_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("shard_id", T.StringType(), True),
        T.StructField("partition_key", T.StringType(), True),
        T.StructField("arrival_time", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

# One stored live item; ``timestamp`` is the event time in epoch milliseconds
# and ``ttl`` the expiry in epoch seconds.
SPEED_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("quantity", T.DoubleType(), True),
        T.StructField("volume_usd", T.DoubleType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
        T.StructField("ttl", T.LongType(), True),
        T.StructField("trade_id", T.StringType(), True),
    ]
)

SPEED_ITEM_COLUMNS = [f.name for f in SPEED_ITEM_SCHEMA.fields]

# Per-symbol reference values the live panels compare against.
BASELINE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("vwap", T.DoubleType(), True),
        T.StructField("average_trade_value", T.DoubleType(), True),
        T.StructField("monthly_volume", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
    ]
)

BASELINE_FIELDS = ["vwap", "average_trade_value", "monthly_volume", "high", "low"]

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("position", T.IntegerType(), True),
    ]
)

WATCH_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("pair", T.StringType(), True),
        T.StructField("symbol_a", T.StringType(), True),
        T.StructField("symbol_b", T.StringType(), True),
    ]
)
