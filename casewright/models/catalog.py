"""A catalog for storing and loading trained models by name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from casewright.models.classifier import Classifier
from casewright.operators.ledger import CATALOG
from casewright.session import map_concurrently
from casewright.sources.tables import create_local_df
from casewright.sources.workspace import Workspace

_SCHEMA = "model_name string, algorithm string, n_trained long"


class ModelCatalog:
    """Manages a workspace's models and their catalog table. Names are matched exactly."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._spark = workspace.spark

    def __contains__(self, name: str) -> bool:
        """Return whether the named model can be loaded. False for metadata-only entries."""
        entry = self._entry(name)
        return entry is not None and entry.n_trained is not None

    def entries(self) -> DataFrame:
        """Return ``model_name, algorithm, n_trained`` for every model."""
        if self._workspace.exists(CATALOG):
            return self._workspace.read(CATALOG)
        return create_local_df(self._spark, [], _SCHEMA)

    def start_from(self, entries: DataFrame) -> None:
        """Overwrite the catalog with ``model_name, algorithm`` entries of externally trained models."""
        metadata = entries.select("model_name", "algorithm")
        self._workspace.replace(CATALOG, metadata.to(StructType.fromDDL(_SCHEMA)))

    def store(self, models: Mapping[str, Classifier]) -> None:
        """Save each model, overwriting any with the same name, and upsert its catalog entry."""

        def save(name: str) -> None:
            with self._workspace.publishing(_storage_name(name)) as path:
                models[name].save(self._spark, path)

        map_concurrently(self._spark, save, models)
        new_entries = [
            (name, m.settings.algorithm, m.n_trained) for name, m in models.items()
        ]
        is_replaced = col("model_name").isin(list(models))
        self._workspace.replace_where(
            CATALOG, is_replaced, create_local_df(self._spark, new_entries, _SCHEMA)
        )

    def drop(self, name: str) -> None:
        """Delete a model and its catalog entry. No-op if the model does not exist."""
        if self._entry(name) is not None:
            self._workspace.replace(
                CATALOG, self.entries().where(col("model_name") != name)
            )
        self._workspace.drop(_storage_name(name))

    def load(self, name: str) -> Classifier:
        """Load the named model. Raises ``LookupError`` if it was dropped or never stored."""
        if name not in self:
            raise LookupError(
                f"no model is stored as {name!r} in {self._workspace.root}"
            )
        return Classifier.load(
            self._spark, self._workspace.location(_storage_name(name))
        )

    def algorithm(self, name: str) -> str | None:
        entry = self._entry(name)
        return None if entry is None else entry.algorithm

    def _entry(self, name: str) -> Row | None:
        return next(
            iter(self.entries().where(col("model_name") == name).collect()), None
        )


def _storage_name(name: str) -> str:
    return f"classifier_{name}"
