"""Ad-hoc SQL over the enriched invoices."""

from typing import Any

from pyspark.sql import DataFrame

VIEW_NAME = "ap_data"


def register_view(enriched: DataFrame) -> DataFrame:
    """Create or replace the ``ap_data`` temp view and return it as a DataFrame."""
    enriched.createOrReplaceTempView(VIEW_NAME)
    return enriched.sparkSession.table(VIEW_NAME)


def run_sql(enriched: DataFrame, query: str, **parameters: Any) -> DataFrame:
    """Run a Spark SQL query against ``ap_data``, binding ``parameters`` to ``:name`` markers."""
    return register_view(enriched).sparkSession.sql(query, args=parameters)
