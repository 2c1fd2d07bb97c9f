"""Plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, evaluated on ``df``'s own columns.

    Decoding is staged through projections that each use the previous stage's
    columns many times.  A plain ``Filter`` on a decoded column would be pushed
    below those projections with every column reference replaced by its full
    definition, which multiplies the size of the predicate at each stage.
    Emitting the row through a one-element ``explode`` keeps the predicate on
    top of the computed columns; it is still a narrow, codegen-friendly step.
    """
    marker = "__keep"
    return df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias(marker)).drop(marker)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used after JSON decoding and before joins and aggregations: the plan that
    follows starts from a plain scan instead of the decode projections (which
    keeps optimizer rules that trace join keys through projections cheap), and
    a lost executor costs a re-read of the checkpoint rather than a re-decode.
    """
    from threatlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
