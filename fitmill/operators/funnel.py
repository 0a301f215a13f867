"""Compare cleaning recipes by the number of rows dropped at each stage."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.operators.outliers import QUARTILES, Fence
from fitmill.operators.quantiles import exact_quantiles
from fitmill.runtime import cached, create_local_dataframe


def cleaning_funnel(df: DataFrame, recipes: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return the input and output row counts and the outlier fences for each stage of each recipe.

    A stage is a column of ``df``. A boolean stage keeps the rows where it is true, and a numeric stage keeps
    those within fences computed from the exact quartiles of its input rows. All recipes share the same scans.
    """
    flag_columns = {name for name, data_type in df.dtypes if data_type == "boolean"}
    funnels = {name: _Funnel(stages, flag_columns) for name, stages in recipes.items()}
    with cached(df):
        while pending := {
            name: funnel for name, funnel in funnels.items() if funnel.next_stage
        }:
            stage_inputs = df.select(
                *(
                    funnel.entering_value().alias(name)
                    for name, funnel in pending.items()
                )
            )
            for name, quartiles in exact_quantiles(
                stage_inputs, list(pending), QUARTILES
            ).items():
                pending[name].set_fence(*quartiles.values)
        counts = df.agg(
            *(F.array(*map(F.count_if, funnel.survives)) for funnel in funnels.values())
        ).first()
    return create_local_dataframe(
        df.sparkSession,
        (
            (name, i + 1, stage, n_rows[i], n_rows[i + 1], *funnel.limits[i])
            for (name, funnel), n_rows in zip(funnels.items(), counts)
            for i, stage in enumerate(funnel.stages)
        ),
        "recipe string, stage_no int, stage string, rows_in bigint, rows_out bigint, "
        "lower_fence double, upper_fence double",
    )


class _Funnel:
    """The cumulative filters of one recipe, resolved up to the first stage whose fence is not yet computed.

    ``survives[n]`` is the predicate for rows that pass the first ``n`` stages.
    """

    def __init__(self, stages: Sequence[str], flag_columns: Collection[str]) -> None:
        self.stages = stages
        self.flags = flag_columns
        self.survives = [F.lit(True)]
        self.limits: list[tuple[float | None, float | None]] = []
        self._pass_flags()

    @property
    def next_stage(self) -> str | None:
        return next(iter(self.stages[len(self.limits) :]), None)

    def entering_value(self) -> Column:
        """Return the next stage's column, with null for rows filtered out by earlier stages."""
        return F.when(self.survives[-1], F.col(self.next_stage))

    def set_fence(self, q1: float | None, q3: float | None) -> None:
        fence = Fence(self.next_stage, q1, q3)
        self._pass_stage(fence.admits(), fence.lower, fence.upper)
        self._pass_flags()

    def _pass_flags(self) -> None:
        while self.next_stage in self.flags:
            self._pass_stage(F.col(self.next_stage), None, None)

    def _pass_stage(
        self, predicate: Column, lower: float | None, upper: float | None
    ) -> None:
        self.survives.append(self.survives[-1] & predicate)
        self.limits.append((lower, upper))
