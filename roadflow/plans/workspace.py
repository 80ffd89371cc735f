"""Isolated per-query workspaces for running jobs on copies of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.functions.columns import ColumnOrName
from roadflow.session import new_workspace_path
from roadflow.sources import layouts
from roadflow.sources.model_store import ModelStore
from roadflow.sources.store import Layout, Store
from roadflow.sources.tables import read_table
from roadflow.streaming.replay import (
    ReplayFeed,
    Job,
    Times,
    replay,
    replay_live,
    simulate_arrival_time,
)

# Default restart time for replayed streams. It falls mid-minute and mid-window, so that partial
# aggregates must be recovered after the restart.
REPLAY_STOPS = ("2025-03-12 00:20:35",)


class Workspace:
    """A new directory under the shared root, in which stores are addressed by name."""

    def __init__(self, spark: SparkSession, data_dir: str, prefix: str):
        self._spark, self._data_dir = spark, data_dir
        self._root = new_workspace_path(spark, prefix)
        self._feeds: list[ReplayFeed] = []

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self._spark, self._data_dir, name)

    def store(self, name: str, layout: Layout) -> Store:
        return Store(self._spark, self.path(name), layout)

    def copy_cell_store(self) -> str:
        """Seed the ``cells`` store from the input cells and return its path."""
        self.store("cells", layouts.CELLS).load(self.table("minute_cells"))
        return self.path("cells")

    def copy_model_store(self) -> str:
        """Seed the ``models`` store from the input models and registry, and return its path."""
        store = ModelStore(self._spark, self.path("models"))
        store.import_tables(self.table("saved_models"), self.table("model_registry"))
        return self.path("models")

    def copy_forecast_store(self) -> str:
        """Seed the ``forecasts`` store from the input forecasts and return its path."""
        stored_forecasts = self.table("stored_forecasts").selectExpr(
            "*", "NULL AS model_version"
        )
        self.store("forecasts", layouts.FORECASTS).load(stored_forecasts)
        return self.path("forecasts")

    def feed(self, table: str, arrival_time: ColumnOrName) -> ReplayFeed:
        """Register an input table for :meth:`replay` to deliver in ``arrival_time`` order."""
        self._feeds.append(
            ReplayFeed(self.table(table), arrival_time, self.path(f"inbox/{table}"))
        )
        return self._feeds[-1]

    def reading_feed(self) -> ReplayFeed:
        """Register a feed of readings in event-time order, with simulated late arrivals."""
        return self.feed("speed_readings", simulate_arrival_time("ts"))

    def replay(self, stops: Times, job: Job) -> None:
        """Run a streaming job over all feeds, restarting it at each timestamp in ``stops``."""
        replay(self._feeds, stops, job, self.path("checkpoint"))

    def replay_live(self, cuts: Times, job: Job, stops: Times = ()) -> None:
        """Like :meth:`replay`, but also split the input at ``cuts`` without restarting the job."""
        replay_live(self._feeds, cuts, job, self.path("checkpoint"), stops)
