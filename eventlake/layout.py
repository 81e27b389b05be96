"""Where each layer of the lake and its streaming checkpoint live, under one root."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Folders of the bronze, silver and gold tables and of the two checkpoints.

    A sink folder and its checkpoint belong together: reset neither alone.
    """

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/data/bronze/events"

    @property
    def silver(self) -> str:
        return f"{self.root}/data/silver/category_window_agg"

    @property
    def gold(self) -> str:
        return f"{self.root}/data/gold/category_summary"

    @property
    def visits(self) -> str:
        return f"{self.root}/data/silver/session_visits"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/data/quarantine/records"

    @property
    def silver_corrections(self) -> str:
        """Rows that replace those of silver; see ``eventlake.plans.repair``."""
        return f"{self.root}/data/silver/corrections"

    @property
    def corrected_silver(self) -> str:
        """Silver as a plain table, with its corrections applied."""
        return f"{self.root}/data/silver/corrected"

    @property
    def history(self) -> str:
        """Sinks of earlier checkpoints, one folder for each loss of them."""
        return f"{self.root}/history"

    @property
    def visits_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/visits"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/quarantine"

    @property
    def bronze_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/bronze"

    @property
    def silver_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/silver"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"
