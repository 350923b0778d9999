"""Additive models that store their parameters in tables to support per-vendor effects.

MLlib's encoders and coefficient vectors keep every category in one process's memory. These models
fit with aggregations and score with joins, so they scale to any number of vendors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.expressions import derive, literal, aliased_columns
from duebook.operators.grouping import join_lookup
from duebook.sources.filesystem import Location
from duebook.sources.scratch import materialize, scratch_scope, store


@dataclass(frozen=True)
class LinkFunction:
    """SQL templates for a link function (mean to additive score) and its inverse."""

    to_score: str
    to_mean: str


IDENTITY = LinkFunction("({0})", "({0})")
LOG_ODDS = LinkFunction(
    "ln(({0} + 1e-9) / (1 - {0} + 1e-9))", "(1 / (1 + exp(-({0}))))"
)


@dataclass(frozen=True)
class EffectsModel:
    """Predicts a mean from an intercept plus one effect per level, such as payment terms or vendor.

    Levels are fitted sequentially. A group's effect is its residual against the earlier levels'
    prediction, shrunk by adding ``prior_rows`` pseudo-observations at the predicted mean. Groups
    with little history therefore get small effects, and unseen groups get none.

    Attributes:
        folder: Model directory, holding the intercept and one Parquet table per level.
        levels: Maps each level's name to its grouping expression. Nulls form their own group.
    """

    folder: str
    levels: Mapping[str, str]
    link: LinkFunction
    prior_rows: float

    @scratch_scope()
    def fit(self, rows: DataFrame, target: str) -> None:
        """Fit and save the model in a single pass over the rows with a non-null target."""
        group_stats = materialize(
            derive(rows, _target=f"double({target})", **self._keys)
            .where("_target IS NOT NULL")
            .groupBy(*self._keys)
            .agg(*aliased_columns(_rows="count(*)", _total="sum(_target)"))
        )
        expected = f"(sum(_rows * {self.link.to_mean.format('_score')}) / sum(_rows))"
        prior_rows = self.prior_rows
        observed = (
            f"((sum(_total) + {prior_rows} * {expected}) / (sum(_rows) + {prior_rows}))"
        )
        effect_expr = f"{self.link.to_score.format(observed)} - {self.link.to_score.format(expected)}"

        intercept = (
            derive(group_stats, _score="0D").selectExpr(effect_expr).first()[0] or 0.0
        )
        # Write the intercept last so that an interrupted fit does not leave a loadable model.
        intercept_file = self._intercept_file(rows.sparkSession)
        intercept_file.write_text("")
        scored = derive(group_stats, _score=literal(intercept))
        for level, key in zip(self.levels, self._keys, strict=True):
            effects = scored.groupBy(*aliased_columns(key=key)).agg(
                *aliased_columns(effect=effect_expr)
            )
            scored = _add_effects(scored, key, store(effects, self._table(level)))
        intercept_file.write_text(repr(intercept))

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the saved model's prediction as column ``name``. Predictions are never null.

        Raises:
            FileNotFoundError: If no model has been saved in the folder.
        """
        if not (intercept := self._intercept_file(rows.sparkSession).read_text()):
            raise FileNotFoundError(f"No model at {self.folder}. Train it first.")
        reader = rows.sparkSession.read.schema("key string, effect double")
        scored = derive(rows, _score=literal(float(intercept)), **self._keys)
        for level, key in zip(self.levels, self._keys, strict=True):
            scored = _add_effects(scored, key, reader.parquet(self._table(level)))
        predictions = derive(scored, **{name: self.link.to_mean.format("_score")})
        return predictions.drop("_score", *self._keys)

    @property
    def _keys(self) -> dict[str, str]:
        """Each level's join key column, mapped to an expression giving a readable, non-null string."""
        return {
            f"_{level}": f"coalesce(string({expr}), '(none)')"
            for level, expr in self.levels.items()
        }

    def _intercept_file(self, spark: SparkSession) -> Location:
        return Location(spark, self.folder) / "_intercept.txt"

    def _table(self, level: str) -> str:
        return f"{self.folder}/level={level}"


def _add_effects(rows: DataFrame, key: str, effects: DataFrame) -> DataFrame:
    joined = join_lookup(rows, effects.toDF(key, "_effect"), [key], "left")
    return derive(joined, _score="_score + coalesce(_effect, 0)").drop("_effect")
