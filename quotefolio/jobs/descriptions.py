"""Model and column descriptions, stored as metadata on every build."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotefolio.schemas import OWNED, POSITIONS, RETURNS

# Table tag for model descriptions, and Spark's metadata key for column comments.
DESCRIPTION_TAG = "description"
COMMENT = "comment"

MODEL_DESCRIPTIONS = {
    POSITIONS: "Cash invested, shares and average price of each ticker on each day it is held.",
    RETURNS: "Value and profit or loss of each held position at every bar quoted for its day.",
    OWNED: "Every company record, flagged if its ticker was ever traded.",
}

_PRICE_LABELS = {"open": "opening", "close": "closing", "high": "highest"}

COLUMN_DESCRIPTIONS = {
    "dt": "The calendar day, at whose end the position stands.",
    "ticker": "The asset's symbol, as it was traded or asked for.",
    "total_position": "Cash paid for purchases less cash received from sales, up to this day.",
    "total_quantity": "Whole shares held: the sum of each trade date's rounded net quantity.",
    "pm": "Average price: net cash invested per share held. Sales can make it negative.",
    **{
        f"position_{name}": f"Value at the bar's {label} price."
        for name, label in _PRICE_LABELS.items()
    },
    **{
        f"pl_{name}": f"Cash invested less the value at the {label} price, so a gain is negative."
        for name, label in _PRICE_LABELS.items()
    },
    "index": "The record's place in the load that stored it, from 0.",
    "symbol": "The symbol that the market-data service gives in its answer.",
    "longname": "The company's full name.",
    "sector": "The broad part of the economy that the company belongs to.",
    "industry": "The company's line of business within its sector.",
    "website": "The address of the company's website.",
    "marketcap": "The market value of all of the company's shares.",
    "longbusinesssummary": "What the company does, in prose.",
    "owned": "1 if the ledger has any trade in the ticker, even if sold since, else 0.",
}


def described(model: DataFrame) -> DataFrame:
    """Add a comment to each column, with a generic fallback for extra company data fields."""

    def get_column_metadata(name: str) -> dict[str, str]:
        return {
            COMMENT: COLUMN_DESCRIPTIONS.get(
                name, f"The field {name} of the market-data service."
            )
        }

    return model.select(
        [
            col(name).alias(name, metadata=get_column_metadata(name))
            for name in model.columns
        ]
    )
