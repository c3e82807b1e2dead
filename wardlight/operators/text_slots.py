"""Assign a one-hot slot to each distinct cleaned text. The vocabulary stays in a DataFrame, so it can be any size."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlight.functions.sql import map_lookup
from wardlight.operators.categories import apply_vocabulary, fit_vocabulary
from wardlight.schema import CLEAN_TEXTS
from wardlight.session import materialize_as_parquet

SLOT_COLUMNS = {
    text_col: text_col.replace("_clean", "_slot") for text_col in CLEAN_TEXTS
}


@dataclass(frozen=True)
class TextSlots:
    """A ``vocabulary`` of ``width`` entries, indexed by ``category_no``: complaints first, then diagnoses."""

    vocabulary: DataFrame
    width: int

    @classmethod
    def fit(cls, visits: DataFrame) -> TextSlots:
        vocabulary = materialize_as_parquet(fit_vocabulary(visits, list(CLEAN_TEXTS)))
        vocab_sizes = dict(vocabulary.groupBy("column_name").count().collect())
        *offsets, width = accumulate(
            (vocab_sizes.get(text_col, 0) for text_col in CLEAN_TEXTS), initial=0
        )
        offset_sql = map_lookup(
            "column_name", dict(zip(CLEAN_TEXTS, offsets, strict=True)), "BIGINT"
        )
        return cls(
            vocabulary.selectExpr(
                "column_name", "category", f"{offset_sql} + category_no AS category_no"
            ),
            width,
        )

    @classmethod
    def from_slot_table(
        cls, slots_df: DataFrame, first_slot: int, width: int
    ) -> TextSlots:
        vocabulary = slots_df.selectExpr(
            "source_column AS column_name",
            "category",
            f"slot - {first_slot}L AS category_no",
        )
        return cls(vocabulary.filter(col("category_no").between(0, width - 1)), width)

    def slot_table(self, first_slot: int) -> DataFrame:
        slot_sql = f"category_no + {first_slot} AS slot"
        return self.vocabulary.selectExpr(
            slot_sql,
            "'categorical' AS block",
            "column_name AS source_column",
            "category",
        )

    def locate(self, df: DataFrame, first_slot: int) -> DataFrame:
        """Add the ``SLOT_COLUMNS``: each text's one-hot index in the full feature vector, or null if it is unseen."""
        index_columns = {
            column: f"{text_col}_no" for text_col, column in SLOT_COLUMNS.items()
        }
        indexed_df = apply_vocabulary(df, self.vocabulary, list(CLEAN_TEXTS))
        slot_exprs = {
            column: col(index_col) + first_slot
            for column, index_col in index_columns.items()
        }
        return indexed_df.withColumns(slot_exprs).drop(*index_columns.values())
