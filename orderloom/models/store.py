"""Model persistence: Parquet for artifacts that grow with the data, JSON for small parameters."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources import files


class ModelStore:
    """A write-once directory of model artifacts. Use a new directory for each model version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def write_table(self, name: str, df: DataFrame) -> None:
        """Write a model table, with one row per customer, product or value, as Parquet."""
        df.write.parquet(f"{self._path}/{name}")

    def read_table(self, name: str) -> DataFrame:
        """Read a table written by :meth:`write_table`."""
        return self._spark.read.parquet(f"{self._path}/{name}")

    def write_parameters(self, **parameters: Any) -> None:
        """Write parameters as JSON. Call this last so a partially written model can't be loaded."""
        files.create_text_file(
            self._spark, f"{self._path}/parameters.json", json.dumps(parameters)
        )

    def read_parameters(self) -> dict[str, Any]:
        """Read the parameters written by :meth:`write_parameters`."""
        return json.loads(files.read_text(self._spark, f"{self._path}/parameters.json"))
