"""Model storage and the registry that tracks each target's current model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from roadflow.operators.features import Lags
from roadflow.operators.models import (
    current_models,
    filter_compatible_models,
    filter_by_lag_config,
    with_lag_config,
)
from roadflow.session import materialize, run_concurrently
from roadflow.sources import layouts
from roadflow.sources.store import Store

_VERSION_KEY = ["target_id", "model_version", *Lags().columns]


class ModelStore:
    """A directory of two tables: ``saved`` holds all models, ``registry`` logs the published ones.

    Each model is a row rather than a directory, so any number of models can be saved with one
    write and loaded with one join. ``model_path`` is the primary key of ``saved``. Both tables
    record the lag config of a model's features, and a target has one current model per lag config.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.saved = Store(spark, f"{path}/saved", layouts.MODELS)
        self.registry = Store(spark, f"{path}/registry", layouts.REGISTRY)

    def import_tables(self, saved_models: DataFrame, registry: DataFrame) -> None:
        """Overwrite both tables with external models and registry entries."""
        run_concurrently(
            saved_models.sparkSession,
            lambda: self.saved.replace(with_lag_config(saved_models)),
            lambda: self.registry.replace(with_lag_config(registry)),
        )

    def save_models(self, models: DataFrame) -> DataFrame:
        """Upsert models by lag config, target and version, and return them with ``model_path``."""
        path_columns = *Lags().columns, "target_id", "model_version"
        path = format_string("models/%dx%ds+%d/%s_%s", *path_columns)
        return self.saved.upsert(with_lag_config(models).withColumn("model_path", path))

    def register_models(self, saved_models: DataFrame) -> None:
        """Add saved models to the registry, skipping those already registered."""
        self.registry.upsert(self._unregistered(saved_models))

    def publish(self, models: DataFrame) -> None:
        """Save and then register models, so the registry never references a missing model.

        Versions that are already published are left unchanged.
        """
        self.registry.upsert(self.save_models(self._unregistered(models)))

    def entries(self, lags: Lags = Lags()) -> DataFrame:
        """Return the registry entries for one lag config."""
        return filter_by_lag_config(self.registry.read(), lags).drop(*lags.columns)

    def load_models(
        self, targets: DataFrame | None = None, lags: Lags = Lags()
    ) -> DataFrame:
        """Load each target's current model for ``lags``, optionally filtered to ``targets``."""
        models = current_models(self.entries(lags), self.saved.read())
        return (
            models
            if targets is None
            else models.join(targets, "target_id", "left_semi")
        )

    def _unregistered(self, models: DataFrame) -> DataFrame:
        registered = with_lag_config(self.registry.read())
        return with_lag_config(models).join(registered, _VERSION_KEY, "left_anti")


class ServingModels:
    """Cache of current models compatible with ``neighbours``, reloaded when the store changes."""

    def __init__(self, path: str, neighbours: DataFrame, lags: Lags = Lags()):
        self._path = path
        self._neighbours = neighbours
        self._lags = lags
        self._versions = self._models = None

    def current(self) -> DataFrame:
        store = ModelStore(self._neighbours.sparkSession, self._path)
        versions = store.saved.version, store.registry.version
        if versions != self._versions:
            current_models = store.load_models(lags=self._lags)
            compatible = filter_compatible_models(
                current_models, self._neighbours, self._lags
            )
            self._versions, self._models = versions, materialize(compatible)
        return self._models
