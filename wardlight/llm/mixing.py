"""Mixing sources to target weights, with built-in functions only.

A source's budget is first met with complete epochs. The remainder is a weighted sample without replacement
(Efraimidis and Spirakis, 2006): each document draws an exponential key that its quality scales down, and the
source gives its documents in key order until their sizes add up to the remainder.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    try_divide,
    when,
    zeroifnull,
)

from wardlight.functions.draws import uniform
from wardlight.llm.columns import (
    DOC_KEY_COLUMNS,
    as_column,
    doc_key_columns,
    with_result_columns,
    to_working_df,
)
from wardlight.llm.words import word_count
from wardlight.operators.joins import lookup_join
from wardlight.operators.ordering import with_row_number, running_sum
from wardlight.schema import SEED
from wardlight.session import materialize_as_parquet

LEAST_QUALITY, MOST_QUALITY = 1e-12, 1e12


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """A table of weights that deals ``cycle`` to the sources in code point order, null last."""
    sources = materialize_as_parquet(
        docs.select(col(source_column).alias("source")).distinct()
    )
    placed = with_row_number(
        sources.withColumn("all", lit(0)), ["all"], [asc_nulls_last("source")], "place"
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return placed.select(
        "source",
        get(weights, ((col("place") - 1) % len(cycle)).cast("int")).alias("weight"),
    )


@dataclass(frozen=True)
class Mixture:
    """A mix of ``share`` times the corpus's size, divided by a table of ``source`` and ``weight``.

    No source is asked for more than ``max_epochs`` times its size; the excess goes to the others by weight.
    ``size`` is a document's number of tokens, its words by default, and ``quality`` its weight in the draw,
    equal by default. Draws are hashes of ``seed``, id and text, so reruns and retried tasks agree.

    Null is a source like any other, and a source without a positive weight gives nothing. Null or empty texts
    and null sizes have size 0; a long text is taken whole or not at all, so a source misses its target by half a
    document at most. A quality that is null, NaN or not positive draws last. Rows that agree in id, text and
    quality tie, and are taken or left together. An empty table gives an empty result.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: float = 3.0
    size: Column | str | None = None
    quality: Column | str | None = None
    seed: int = SEED
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``size``, ``source_size``, ``target`` and ``copies``, the times that a row is taken."""
        results = ("size", "source_size", "target", "copies")
        return with_result_columns(
            docs, self._planned(docs), {name: name for name in results}
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Each document as often as it is taken, with its copies numbered from 1 in ``epoch``."""
        taken = self._planned(docs).select(
            "*", explode(expr("if(copies > 0, sequence(1, copies), NULL)"))
        )
        return with_result_columns(docs, taken, {"epoch": "col"})

    def _planned(self, docs: DataFrame) -> DataFrame:
        work = self._keyed(docs)
        draws = materialize_as_parquet(work.select("source", "size", "key"))
        budgets = materialize_as_parquet(self._budgets(draws))
        sources = materialize_as_parquet(
            lookup_join(
                budgets,
                materialize_as_parquet(_find_cutoff_keys(draws, budgets)),
                ["source"],
            )
        )
        copies = col("epochs") + when(col("key") <= col("last_key"), 1).otherwise(0)
        return lookup_join(work, sources, ["source"]).withColumn("copies", copies)

    def _keyed(self, docs: DataFrame) -> DataFrame:
        """Give each row the logarithm of its exponential key."""
        size = (
            word_count(self.text_column) if self.size is None else as_column(self.size)
        )
        quality = (
            lit(1.0)
            if self.quality is None
            else nanvl(as_column(self.quality).cast("double"), lit(0.0))
        )
        work = to_working_df(
            docs,
            **doc_key_columns(self.id_column, self.text_column),
            source=col(self.source_column),
            size=greatest(size.cast("long"), lit(0)),
            quality=least(greatest(quality, lit(LEAST_QUALITY)), lit(MOST_QUALITY)),
        )
        draw = greatest(
            expr(uniform("mixture", *DOC_KEY_COLUMNS, seed=self.seed)),
            lit(sys.float_info.min),
        )
        return work.withColumn("key", log(-log(draw) / col("quality")))

    def _budgets(self, draws: DataFrame) -> DataFrame:
        weights = self.weights.groupBy("source").agg(
            F.max(col("weight").cast("double")).alias("weight")
        )
        sizes = draws.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
        sources = materialize_as_parquet(
            lookup_join(sizes, materialize_as_parquet(weights), ["source"]).withColumn(
                "weight", weight
            )
        )
        ceiling = col("source_size") * float(self.max_epochs)
        target = least(
            col("weight") * self._tokens_per_weight(sources, ceiling), ceiling
        )
        return (
            sources.withColumn("target", target)
            .withColumn(
                "epochs", zeroifnull(try_divide("target", "source_size")).cast("int")
            )
            .withColumn("remainder", col("target") - col("epochs") * col("source_size"))
        )

    def _tokens_per_weight(self, sources: DataFrame, ceiling: Column) -> float:
        """Reshare what the full sources cannot give, until no further source fills up."""
        rate, full_before = 0.0, -1
        while True:
            is_full = col("weight") * rate >= ceiling
            left = F.sum("source_size") * float(self.share) - zeroifnull(
                F.sum(when(is_full, ceiling))
            )
            open_weight = F.sum(when(~is_full, col("weight")))
            full, new_rate = sources.agg(
                count_if(is_full), try_divide(left, open_weight)
            ).first()
            if full <= full_before or new_rate is None:
                return rate
            rate, full_before = new_rate, full


def _find_cutoff_keys(draws: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the key of the last document whose middle lies within the remainder.

    Whatever the qualities, the logarithms of the keys have a density of 1/e at most. Segments of width
    1/sqrt(n) thus cut a source of n documents into pieces of about sqrt(n), which are sorted on their own.
    """
    drawing = lookup_join(draws, budgets.filter("remainder > 0"), ["source"], "inner")
    segmented = drawing.selectExpr(
        "source", "size", "key", "remainder", "floor(key * sqrt(documents)) AS segment"
    )
    summed = running_sum(
        segmented, ["source"], "segment", ["key"], "reached", col("size")
    )
    return (
        summed.filter("reached - size / 2 <= remainder")
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
