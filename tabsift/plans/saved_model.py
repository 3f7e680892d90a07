"""A clustering model persisted with its feature encoding, for scoring new rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.cells import column
from tabsift.operators.cleaning import filter_complete_rows, check_no_column_conflicts
from tabsift.operators.clustering.centers import COORDINATES_SCHEMA, Centers
from tabsift.operators.clustering.kmeans import load_centers
from tabsift.operators.encoding import Encoding
from tabsift.sources.tables import read_parquet, write_parquet


@dataclass(frozen=True)
class ClusterModel:
    """The scaling ranges, category dictionaries and cluster centers needed to assign rows to clusters."""

    encoding: Encoding
    centers: Centers

    def label(self, df: DataFrame) -> DataFrame:
        """Drop rows with missing numeric features, then add the nearest ``cluster`` and its ``sq_distance``."""
        check_no_column_conflicts(df, ["cluster", "sq_distance"])
        complete_df = filter_complete_rows(
            df, [spec.name for spec in self.encoding.numeric]
        )
        labelled_df = self.centers.assign(self.encoding.apply(complete_df))
        return labelled_df.select(*map(column, df.columns), "cluster", "sq_distance")

    def save(self, model_dir: str) -> None:
        """Save the model as Parquet tables, overwriting any existing model."""
        self.encoding.save(model_dir)
        write_parquet(self.centers.coordinates(), f"{model_dir}/centers")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ClusterModel:
        """Load a model written by `save`."""
        encoding = Encoding.load(spark, model_dir)
        coordinates_df = read_parquet(spark, COORDINATES_SCHEMA, f"{model_dir}/centers")
        (max_cluster_id,) = coordinates_df.agg(F.max("cluster")).first()
        return cls(
            encoding,
            load_centers(coordinates_df, encoding.space, (max_cluster_id or 0) + 1),
        )
