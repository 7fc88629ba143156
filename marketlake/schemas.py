"""Schemas of the tables and streams the jobs read and write. All times are UTC instants."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


TICKS = _s(
    ("tick_id", LongType()),
    ("timestamp", TimestampType()),
    ("symbol", StringType()),
    ("price", DoubleType()),
    ("volume", IntegerType()),
    ("received_at", TimestampType()),
)

BAR_MESSAGES = _s(
    ("msg_id", LongType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("key", StringType()),
    ("value", StringType()),
    ("published_at", TimestampType()),
)

VENDOR_BARS = _s(
    ("bar_id", LongType()),
    ("vendor", StringType()),
    ("symbol", StringType()),
    ("fetched_at", TimestampType()),
    ("timestamp", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", DoubleType()),
)

# The stored one-minute bar history and the analytics table share this layout.
MARKET_DATA = _s(
    ("time", TimestampType()),
    ("symbol", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("additional_data", StringType()),
)
MARKET_DATA_COLUMNS = [f.name for f in MARKET_DATA.fields]

INSTRUMENTS = _s(
    ("symbol", StringType()),
    ("name", StringType()),
    ("sec_type", StringType()),
    ("venue", StringType()),
    ("currency", StringType()),
    ("time_zone", StringType()),
    ("session_open", StringType()),
    ("session_close", StringType()),
    ("lot_size", IntegerType()),
    ("listed_on", DateType()),
    ("delisted_on", DateType()),
)

STRATEGIES = _s(
    ("strategy_id", LongType()),
    ("name", StringType()),
    ("query", StringType()),
    ("rule", StringType()),
    ("params", StringType()),
    ("enabled", BooleanType()),
    ("created_at", TimestampType()),
)

# A bar as vendors deliver it, with the symbol attached by the feed.
BAR = _s(
    ("timestamp", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("symbol", StringType()),
)

TUMBLING_STATS = _s(
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("symbol", StringType()),
    ("avg_price", DoubleType()),
    ("total_volume", LongType()),
)

SLIDING_STATS = _s(
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("symbol", StringType()),
    ("avg_price", DoubleType()),
    ("price_volatility", DoubleType()),
    ("avg_volume", DoubleType()),
)

OHLCV_BARS = _s(
    ("symbol", StringType()),
    ("time", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("n_ticks", LongType()),
)

STRATEGY_RESULTS = _s(
    ("strategy", StringType()),
    ("symbol", StringType()),
    ("profit", DoubleType()),
    ("trades", LongType()),
)

TABLE_SCHEMAS = {
    "ticks": TICKS,
    "bar_messages": BAR_MESSAGES,
    "vendor_bars": VENDOR_BARS,
    "bar_history": MARKET_DATA,
    "market_snapshot": MARKET_DATA,
    "instruments": INSTRUMENTS,
    "strategies": STRATEGIES,
}
