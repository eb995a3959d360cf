"""Imputation of missing recovery counts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.dates import date_literal
from casemart.functions.text import title_case
from casemart.functions.values import clamp
from casemart.operators.joins import null_safe_join
from casemart.schemas import BATCH_DATE, REGION_NAME_COLUMNS
from casemart.session import materialize

# Grouping keys for recovery rates, from the finest to the coarsest geographic level.
_LEVELS = (("combined_key",), REGION_NAME_COLUMNS, ("country_region",))

# Cap the exponential decay so that weights never underflow to zero.
_MAX_HALF_LIVES = 500


@dataclass(frozen=True)
class RecoveryModel:
    """Recency-weighted recovery rates (recovered / confirmed) per location, region and country."""

    evidence: DataFrame

    @classmethod
    def fit(
        cls, reports: DataFrame, before: date | None, half_life_days: float = 1
    ) -> RecoveryModel:
        """Fit on plausible reports before the given date, with weights that decay by age."""
        age = F.datediff(date_literal(before), BATCH_DATE)
        weight = F.pow(0.5, F.least(age / half_life_days, F.lit(_MAX_HALF_LIVES)))
        rate = F.col("recovered") / F.col("confirmed")
        location_stats = (
            reports.filter(
                (age > 0) & F.col("recovered").between(1, F.col("confirmed"))
            )
            .groupBy("combined_key", *REGION_NAME_COLUMNS)
            .agg(F.sum(weight * rate).alias("weighted"), F.sum(weight).alias("weight"))
        )
        return cls(materialize(_standardize_region_names(location_stats)))

    def estimate(self, reports: DataFrame) -> DataFrame:
        """Add ``estimate``: confirmed cases times the most specific recovery rate available."""
        rate = F.sum("weighted") / F.sum("weight")
        df = _standardize_region_names(reports)
        rate_cols = []
        for keys in _LEVELS:
            rate_cols.append(f"share_{len(rate_cols)}")
            rates_df = (
                self.evidence.dropna(subset=keys[0])
                .groupBy(*keys)
                .agg(rate.alias(rate_cols[-1]))
            )
            df = null_safe_join(df, rates_df, keys, "left")
        resolved_rate = F.coalesce(
            *rate_cols, self.evidence.agg(rate).scalar(), F.lit(0.0)
        )
        return df.withColumn(
            "estimate", F.col("confirmed") * clamp(resolved_rate, 0.0, 1.0)
        ).drop(*rate_cols)


def _standardize_region_names(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: title_case(F.col(name)) for name in REGION_NAME_COLUMNS}
    )
