"""Names and schemas of the jobs' input tables. Timestamps are timezone-naive UTC."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRADES = "transac"
RESPONSES = "responses"
ASSETS = "assets_raw"
COMPANIES = "stock_info"
QUOTES = "stock_quotes_history"
STAGED_QUOTES = "stg_stock_quotes_history"
NEWS = "stock_news"
STAGED_NEWS = "stg_stock_news"
ACTIONS = "corporate_actions"

POSITIONS = "daily_positions"
RETURNS = "portfolio_returns"
OWNED = "stocks_owned"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRADE_SCHEMA = _build_schema(
    transac_id=LongType(),
    transac_date=DateType(),
    ticker=StringType(),
    quantity=DecimalType(18, 6),
    price=DecimalType(18, 6),
    booked_at=TimestampNTZType(),
)

RESPONSE_SCHEMA = _build_schema(
    response_id=LongType(),
    feed=StringType(),
    ticker=StringType(),
    run_at=TimestampNTZType(),
    body=StringType(),
)

ASSET_SCHEMA = _build_schema(
    index=LongType(), stock=StringType(), type=StringType(), name=StringType()
)

COMPANY_SCHEMA = _build_schema(
    index=LongType(),
    symbol=StringType(),
    longname=StringType(),
    sector=StringType(),
    industry=StringType(),
    website=StringType(),
    marketcap=LongType(),
    longbusinesssummary=StringType(),
    ticker=StringType(),
)

QUOTE_SCHEMA = _build_schema(
    date=TimestampNTZType(),
    open=DoubleType(),
    high=DoubleType(),
    low=DoubleType(),
    close=DoubleType(),
    volume=LongType(),
    ticker=StringType(),
    loaded_at=TimestampNTZType(),
)

NEWS_SCHEMA = _build_schema(
    index=LongType(),
    id=StringType(),
    title=StringType(),
    summary=StringType(),
    provider_displayname=StringType(),
    pubdate=StringType(),
    ticker=StringType(),
    clickthroughurl_url=StringType(),
)

ACTION_SCHEMA = _build_schema(
    action_id=LongType(),
    ticker=StringType(),
    ex_date=DateType(),
    split_ratio=DecimalType(18, 6),
    dividend=DecimalType(18, 6),
)

TABLE_SCHEMAS = {
    TRADES: TRADE_SCHEMA,
    RESPONSES: RESPONSE_SCHEMA,
    ASSETS: ASSET_SCHEMA,
    COMPANIES: COMPANY_SCHEMA,
    QUOTES: QUOTE_SCHEMA,
    STAGED_QUOTES: QUOTE_SCHEMA,
    NEWS: NEWS_SCHEMA,
    STAGED_NEWS: NEWS_SCHEMA,
    ACTIONS: ACTION_SCHEMA,
}

PRICE_COLUMNS = ("open", "high", "low", "close")
REQUIRED_TRADE_COLUMNS = ("transac_date", "ticker", "quantity", "price")
