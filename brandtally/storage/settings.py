"""Settings for the accounts that a warehouse tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from brandtally.facts import ACCOUNT_KEY
from brandtally.runtime import union_by_name
from brandtally.storage.published import PublishedTable

SETTINGS_SCHEMA = "source string, account_id string, label string, owner string, brand_terms array<string>"


class AccountSettings:
    """One row per tracked account, with its label, owner and brand terms.

    Accounts added later also have a `history_loaded` flag. It stays false until the account is
    backfilled, so a job interrupted between the two steps can resume the backfill.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PublishedTable(
            spark, path, f"{SETTINGS_SCHEMA}, history_loaded boolean"
        )

    @property
    def exist(self) -> bool:
        return self._table.release().number > 0

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, settings: DataFrame) -> None:
        """Import settings, overwriting any stored ones."""
        self._table.overwrite(settings)

    def add(self, accounts: DataFrame) -> None:
        """Insert new accounts, leaving already tracked accounts unchanged."""
        new_df = accounts.withColumn("history_loaded", lit(False))
        self._table.rewrite(
            lambda df: union_by_name(
                df, new_df.join(df, list(ACCOUNT_KEY), "left_anti")
            )
        )

    def awaiting_history(self, source: str) -> DataFrame:
        """Return the added accounts of a source that still need a backfill."""
        return self.read().filter((col("source") == source) & ~col("history_loaded"))

    def mark_history_loaded(self, accounts: DataFrame) -> None:
        backfilled_df = accounts.select(*ACCOUNT_KEY, lit(True).alias("done"))

        def set_history_loaded(df: DataFrame) -> DataFrame:
            is_loaded = coalesce("done", "history_loaded")
            return df.join(backfilled_df, list(ACCOUNT_KEY), "left").withColumn(
                "history_loaded", is_loaded
            )

        self._table.rewrite(lambda df: set_history_loaded(df).drop("done"))
