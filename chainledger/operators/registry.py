"""The token dimension: which tokens are processed, and their scale and supply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_DECIMALS = 18


def token_registry(registry: DataFrame) -> DataFrame:
    """Registered tokens with a lowercased contract address and decimals defaulting to 18.

    The symbol is kept as given; later jobs match on it exactly.
    """
    return registry.select(
        "token",
        F.lower("address").alias("address"),
        "supply",
        F.coalesce("decimals", F.lit(DEFAULT_DECIMALS)).cast("int").alias("decimals"),
    )


def registered(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows of registered tokens only; rows of unregistered tokens are ignored."""
    return df.join(registry.select("token"), "token", "left_semi")


# The token dimension in plain SQL over the landed token_registry table.
TOKEN_REGISTRY_SQL = """
SELECT token, lower(address) AS address, supply, CAST(coalesce(decimals, 18) AS INTEGER) AS decimals
FROM token_registry
"""
