"""Connect the streaming jobs to their source tables."""

import inspect
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loadline.jobs.fleet_plan import COURIER_TABLES, read_fleet_entries
from loadline.models.scoring import CapacityModels
from loadline.operators.allocation import with_base_capacity
from loadline.sources.tables import Tables
from loadline.streaming import health, history, parcels, receipts
from loadline.streaming.job import StreamJob


@dataclass(frozen=True)
class Feeds:
    """Factory for streaming jobs that read new files from ``tables`` and write under ``folder``.

    Each job needs its own folder. ``files_per_batch`` splits a backlog into several micro-batches.
    """

    tables: Tables
    folder: str
    files_per_batch: int | None = None

    @classmethod
    def names(cls) -> list[str]:
        return [
            name
            for name, _ in inspect.getmembers(cls, inspect.isfunction)
            if name[0] != "_"
        ]

    def _stream(self, table: str) -> DataFrame:
        return self.tables.stream(table, self.files_per_batch)

    def product_intake(self, uploads: str) -> StreamJob:
        return parcels.product_intake(
            self.tables.spark, uploads, self.folder, self.files_per_batch
        )

    def district_arrivals(self) -> StreamJob:
        return parcels.district_arrivals(
            self._stream("unassigned_products"), self.folder
        )

    def live_assignment(self) -> StreamJob:
        entries = with_base_capacity(read_fleet_entries(self.tables))
        return parcels.live_assignment(
            self._stream("unassigned_products"), entries, self.folder
        )

    def health_snapshots(self) -> StreamJob:
        stored_snapshots = self.tables.read("driver_health")
        return health.health_snapshots(
            self._stream("health_reports"), stored_snapshots, self.folder
        )

    def capacity_updates(self, models: CapacityModels) -> StreamJob:
        courier_tables = map(self.tables.read, COURIER_TABLES)
        return health.capacity_updates(
            self._stream("health_reports"), *courier_tables, models, self.folder
        )

    def work_sessions(self) -> StreamJob:
        return health.work_sessions(self._stream("health_reports"), self.folder)

    def risk_alerts(self) -> StreamJob:
        roster = self.tables.read("roster")
        return health.risk_alerts(self._stream("health_reports"), roster, self.folder)

    def trailing_features(self) -> StreamJob:
        return history.trailing_features(self._stream("driver_history"), self.folder)

    def create_confirmations(self) -> StreamJob:
        staged_rows = self._stream("workbook_rows")
        api_receipts = self._stream("api_receipts")
        return receipts.create_confirmations(staged_rows, api_receipts, self.folder)

    def receipt_failures(self) -> StreamJob:
        return receipts.receipt_failures(self._stream("api_receipts"), self.folder)
