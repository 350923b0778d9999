"""Expense type suggestions based on how similar invoices were coded."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.expressions import derive, literal, aliased_columns
from duebook.functions.text import match_key
from duebook.operators.grouping import join_lookup
from duebook.sources.filesystem import Location
from duebook.sources.scratch import materialize, scratch_scope, store

# Business names often follow "<proper name> <trade> <legal form>", so the second word is a proxy
# for the trade of a vendor that has no history yet.
_SECOND_WORD = literal(r"^\s*+\S++\s++(\S++)")

# Ordered by increasing cardinality so that any join requiring a shuffle comes last.
FEATURES = {
    "cost_center": "cost_center",
    "trade": match_key(
        f"regexp_extract(replace(vendor_name, '-', ' '), {_SECOND_WORD})"
    ),
    "vendor": "vendor_num",
}

_FALLBACK_FEATURE = "any_invoice"
_LOOKUP_SCHEMA = (
    "value string, suggestion struct<confidence: double, expense_type: string>"
)


class ExpenseTypeModel:
    """Learns the most frequent expense type per feature value and suggests the most confident one.

    Confidence is the share of matching invoices with that type, with one added to the denominator
    to discount small samples. The GL account is excluded because it is part of the coding itself.
    """

    def __init__(self, folder: str):
        self._folder = folder

    @scratch_scope()
    def fit(self, invoices: DataFrame) -> Self:
        """Fit on invoices that have an expense type and save the model."""
        features = FEATURES | {_FALLBACK_FEATURE: "'(all)'"}
        stack_args = ", ".join(
            f"{literal(feature)}, {expr}" for feature, expr in features.items()
        )
        suggestion_expr = (
            "struct(max(invoices) / (sum(invoices) + 1) AS confidence,"
            " min_by(expense_type, struct(-invoices, expense_type)) AS expense_type)"
        )
        suggestions = materialize(
            invoices.where("expense_type IS NOT NULL")
            .selectExpr(
                "expense_type", f"stack({len(features)}, {stack_args}) AS (clue, value)"
            )
            .where("value IS NOT NULL")
            .groupBy("clue", "value", "expense_type")
            .agg(*aliased_columns(invoices="count(*)"))
            .groupBy("clue", "value")
            .agg(*aliased_columns(suggestion=suggestion_expr))
        )
        # Populate the marker last so that an interrupted fit does not leave a loadable model.
        marker = self._marker(invoices.sparkSession)
        marker.write_text("")
        # One table per feature lets small lookups be broadcast regardless of the vendor count.
        for feature in features:
            store(
                suggestions.where(f"clue = {literal(feature)}").drop("clue"),
                self._table(feature),
            )
        marker.write_text(" ".join(features))
        return self

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add ``suggested_expense_type`` and ``confidence``; null only if the training set was empty.

        Raises:
            FileNotFoundError: If no model has been saved in the folder.
        """
        if not self._marker(invoices.sparkSession).read_text():
            raise FileNotFoundError(f"No model at {self._folder}. Train it first.")
        reader = invoices.sparkSession.read.schema(_LOOKUP_SCHEMA)
        fallback = (
            reader.parquet(self._table(_FALLBACK_FEATURE)).select("suggestion").scalar()
        )
        scored = invoices.withColumn("_best", fallback)
        for feature, expr in FEATURES.items():
            lookup = reader.parquet(self._table(feature)).toDF("_value", "_offer")
            joined = join_lookup(
                derive(scored, _value=expr), lookup, ["_value"], "left"
            )
            scored = derive(joined, _best="greatest(_best, _offer)").drop(
                "_value", "_offer"
            )
        return derive(
            scored,
            suggested_expense_type="_best.expense_type",
            confidence="_best.confidence",
        ).drop("_best")

    def _marker(self, spark: SparkSession) -> Location:
        return Location(spark, self._folder) / "_clues.txt"

    def _table(self, feature: str) -> str:
        return f"{self._folder}/clue={feature}"
