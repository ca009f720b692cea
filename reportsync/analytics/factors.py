"""A multiplicative model for count data, fitted with aggregations and joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.operators.joins import skew_join
from reportsync.scratch import materialize

# Sum as decimals so that the fitted model does not depend on how the rows are partitioned.
_EXACT_DECIMAL_TYPE = "decimal(28,8)"


@dataclass(frozen=True)
class FactorEffect:
    """A categorical effect with one multiplier per distinct combination of ``columns``.

    ``prior`` is a smoothing pseudocount added to both the observed and expected totals. It keeps
    multipliers near 1 for categories with little data and prevents them from reaching 0.
    """

    columns: Sequence[str]
    prior: float


@dataclass(frozen=True)
class FactorModel:
    """Predicts a count as the global mean times one multiplier per effect.

    Multipliers are stored as DataFrames rather than a weight vector, so effects can use high-cardinality
    columns such as the cinema ID. Unseen and null categories get a multiplier of 1.
    """

    mean: float
    multipliers: Sequence[DataFrame] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, target_col: str, effects: Sequence[FactorEffect]
    ) -> FactorModel:
        """Fit each effect to the residual of the preceding effects. ``target_col`` must be non-negative."""
        observed = F.sum(F.col(target_col).cast(_EXACT_DECIMAL_TYPE)).cast("double")
        model = cls(df.agg(F.try_divide(observed, F.count("*"))).first()[0] or 0.0)
        expected = F.sum(F.col("_expected").cast(_EXACT_DECIMAL_TYPE)).cast("double")
        for effect in effects:
            multiplier = ((observed + effect.prior) / (expected + effect.prior)).alias(
                "_multiplier"
            )
            multiplier_df = (
                model.predict(df, "_expected").groupBy(*effect.columns).agg(multiplier)
            )
            model = cls(model.mean, [*model.multipliers, materialize(multiplier_df)])
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted count as ``output_col``."""
        row_struct = F.struct(*df.columns)
        scaled_prediction = F.col(output_col) * F.coalesce("_multiplier", F.lit(1.0))
        df = df.withColumn(output_col, F.lit(self.mean))
        for multiplier_df in self.multipliers:
            joined_df = skew_join(
                df,
                multiplier_df,
                multiplier_df.columns[:-1],
                "left",
                spread_by=row_struct,
            )
            df = joined_df.withColumn(output_col, scaled_prediction).drop("_multiplier")
        return df
