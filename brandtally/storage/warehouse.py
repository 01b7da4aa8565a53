"""The storage layout of a marketing warehouse under a single root folder."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from brandtally.catalog import BUILT_IN, Catalog
from brandtally.storage.event_store import EventStore
from brandtally.storage.exports import Exports, to_folder_name
from brandtally.storage.extract_log import ExtractLog
from brandtally.storage.fact_table import FactTable
from brandtally.storage.model_quality import ModelQuality
from brandtally.storage.quarantine import Quarantine
from brandtally.storage.run_log import RunLog, utc_now
from brandtally.storage.settings import AccountSettings


class Warehouse:
    """The fact table, raw events, account settings, logs, quarantine and exports under `path`.

    The object keeps no state of its own: reopening the same path resumes where the last job
    stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalog: Catalog = BUILT_IN,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.path = path
        self.catalog = catalog
        self.facts = FactTable(spark, f"{path}/facts", catalog)
        self.events = EventStore(spark, f"{path}/events")
        self.settings = AccountSettings(spark, f"{path}/settings")
        self.runs = RunLog(spark, f"{path}/runs", clock)
        self.extracts = ExtractLog(spark, f"{path}/extracts")
        self.quarantine = Quarantine(spark, f"{path}/quarantine")
        self.exports = Exports(spark, f"{path}/exports")

    def quality_of(self, model_name: str) -> ModelQuality:
        """Return the table of a model's holdout metrics."""
        return ModelQuality(
            self.spark, f"{self.path}/model_quality/{to_folder_name(model_name)}"
        )
