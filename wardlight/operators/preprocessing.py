"""Fitted preprocessing that converts a visit, form or drill case into a feature vector."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from itertools import groupby, starmap
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, unwrap_udt, when
from pyspark.sql.types import NumericType, StringType

from wardlight.errors import MissingInputError, NoUsableRowsError
from wardlight.functions.sql import project_once, literal, literals
from wardlight.functions.vectors import BatchAssembler, with_sparse_features
from wardlight.operators.categories import fit_one_hot
from wardlight.operators.cleaning import with_training_flags
from wardlight.operators.embedding import HashingEncoder, TextEncoder
from wardlight.operators.scaling import fit_visit_scaling, standardize_sql
from wardlight.operators.text_slots import SLOT_COLUMNS, TextSlots
from wardlight.schema import CLEAN_TEXTS, FLAGS, NON_FEATURE_COLUMNS
from wardlight.session import run_in_parallel
from wardlight.sources import storage
from wardlight.sources.tables import collect_bounded, create_local_dataframe

MAX_SLOTS = 100_000
SLOT_SCHEMA = """prep_id bigint, slot bigint, block string, source_column string, category string,
                 fill_value double, center double, spread double"""


class FeatureSlot(NamedTuple):
    """The source column and fitted parameters of one element of the feature vector."""

    block: str
    source_column: str
    category: str | None = None
    fill_value: float | None = None
    center: float | None = None
    spread: float | None = None


def infer_feature_blocks(visits_df: DataFrame) -> dict[str, str]:
    """Map each feature column of cleaned visits to a block, inferred from the schema so sites can add columns."""
    blocks = {}
    for column in visits_df.drop(*NON_FEATURE_COLUMNS).schema:
        if column.name in CLEAN_TEXTS:
            blocks[column.name] = "embedding"
        elif isinstance(column.dataType, NumericType):
            blocks[column.name] = "numeric"
        elif isinstance(column.dataType, StringType):
            blocks[column.name] = "categorical"
    return blocks


def profile_columns(visits_df: DataFrame) -> DataFrame:
    """Return the data type, feature block (if any) and null or empty count of each column of cleaned visits."""
    blocks = infer_feature_blocks(visits_df)

    def column_profile_sql(column: str, data_type: str) -> str:
        value_sql = f"nullif({column}, '')" if data_type == "string" else column
        return f"""struct({literal(column)} AS column_name, {literal(data_type)} AS data_type,
            STRING({literal(blocks.get(column))}) AS block, count(*) AS records, count_if({value_sql} IS NULL) AS empty)"""

    profiles_sql = ", ".join(starmap(column_profile_sql, visits_df.dtypes))
    return visits_df.selectExpr(f"array({profiles_sql}) AS columns").selectExpr(
        "inline(columns)"
    )


@dataclass(frozen=True)
class Preprocessing:
    """A fitted transformation from rows to feature vectors.

    The vector holds the structured ``slots``, then any one-hot slots for ``whole_texts``, then the
    ``encoder``'s embedding of each text column. Rows are transformed independently, so single-row,
    batch and streaming inputs produce the same vectors.
    """

    slots: tuple[FeatureSlot, ...]
    label_fills: Mapping[str, str | None] = field(default_factory=dict)
    encoder: TextEncoder | None = None
    whole_texts: TextSlots | None = None

    @classmethod
    def fit(
        cls,
        visits_df: DataFrame,
        encoder: TextEncoder = HashingEncoder(),
        one_hot_texts: bool = False,
    ) -> Preprocessing:
        """Fit on the columns of cleaned visits selected by ``infer_feature_blocks``. Scans the input three times.

        With ``one_hot_texts``, each distinct text also gets its own slot, with no limit on cardinality.
        """
        column_blocks = infer_feature_blocks(visits_df)
        numeric_cols = [
            column
            for column, block in column_blocks.items()
            if block == "numeric" and column not in FLAGS
        ]
        categorical_cols = [
            column for column, block in column_blocks.items() if block == "categorical"
        ]
        scalings, one_hot_blocks = run_in_parallel(
            visits_df.sparkSession,
            [
                lambda: fit_visit_scaling(visits_df, numeric_cols),
                lambda: fit_one_hot(visits_df, categorical_cols),
            ],
        )
        if not scalings:
            raise NoUsableRowsError(
                "there is no labelled visit to fit the preprocessing on"
            )
        numeric_slots = [
            FeatureSlot("numeric", name, None, s.fill_value, s.center, s.spread)
            for name, s in scalings.items()
        ]
        one_hot_slots = [
            FeatureSlot("categorical", block.column, category)
            for block in one_hot_blocks
            for category in block.categories
        ]
        label_fills = {block.column: block.fill for block in one_hot_blocks}
        return cls(
            (*numeric_slots, *one_hot_slots),
            label_fills,
            encoder,
            TextSlots.fit(visits_df) if one_hot_texts else None,
        )

    @classmethod
    def from_slot_table(cls, slots_df: DataFrame) -> Preprocessing:
        """Load the latest version from a saved slot table, which does not store the encoder or ``label_fills``."""
        latest_prep_id = slots_df.agg(F.max("prep_id")).first()[0]
        if latest_prep_id is None:
            raise MissingInputError("there is no saved preprocessing")
        return cls(_read_slots(slots_df.filter(col("prep_id") == latest_prep_id)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessing:
        settings = storage.read_json(spark, f"{path}/settings.json")
        slots_df = spark.read.parquet(f"{path}/slots")
        structured_width = settings["structured_width"]
        encoder = (
            TextEncoder.from_settings(settings["encoder"])
            if settings["encoder"]
            else None
        )
        text_width = settings.get("whole_text_width")
        whole_texts = (
            TextSlots.from_slot_table(slots_df, structured_width, text_width)
            if text_width
            else None
        )
        return cls(
            _read_slots(slots_df.filter(col("slot") < structured_width)),
            settings["label_fills"],
            encoder,
            whole_texts,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.slot_table(spark).write.parquet(f"{path}/slots")
        settings = {
            "structured_width": len(self.slots),
            "whole_text_width": self._whole_text_width,
            "label_fills": dict(self.label_fills),
            "encoder": self.encoder.settings() if self.encoder else None,
        }
        storage.write_json(spark, f"{path}/settings.json", settings)

    @property
    def text_slots(self) -> list[FeatureSlot]:
        embedding_width = self.encoder.width if self.encoder else 0
        return [
            FeatureSlot("embedding", text_col)
            for text_col in CLEAN_TEXTS
            for _ in range(embedding_width)
        ]

    @property
    def width(self) -> int:
        return len(self.slots) + self._whole_text_width + len(self.text_slots)

    @property
    def _whole_text_width(self) -> int:
        return self.whole_texts.width if self.whole_texts else 0

    def slot_table(self, spark: SparkSession, prep_id: int = 1) -> DataFrame:
        """Return one row per slot of the feature vector, with its source column and fitted values."""
        indexed_slots = (
            *enumerate(self.slots),
            *enumerate(self.text_slots, len(self.slots) + self._whole_text_width),
        )
        slots_df = create_local_dataframe(
            spark,
            [(prep_id, index, *slot) for index, slot in indexed_slots],
            SLOT_SCHEMA,
        )
        if not self.whole_texts:
            return slots_df
        text_slots_df = self.whole_texts.slot_table(len(self.slots)).withColumn(
            "prep_id", lit(prep_id)
        )
        return slots_df.unionByName(text_slots_df, allowMissingColumns=True)

    def without(self, columns: Collection[str]) -> Preprocessing:
        """Return a copy without the structured slots derived from ``columns``."""
        return replace(
            self,
            slots=tuple(
                slot for slot in self.slots if slot.source_column not in columns
            ),
        )

    def flag(self, visits_df: DataFrame) -> DataFrame:
        """Add the training flags to cleaned visits, using the fitted medians for missing values."""
        fill_values = {
            slot.source_column: slot.fill_value
            for slot in reversed(self.slots)
            if slot.block == "numeric"
        }
        return with_training_flags(
            visits_df,
            {
                name: value
                for name, value in fill_values.items()
                if not math.isnan(value or 0)
            },
        )

    def structured(self, df: DataFrame) -> Column:
        """Return the structured features of flagged rows as an array column. Slots that cannot be computed are 0."""
        column_types = {column.name: column.dataType for column in df.schema}

        def numeric_slot_sql(slot: FeatureSlot) -> str:
            if slot.block == "numeric" and isinstance(
                column_types.get(slot.source_column), NumericType
            ):
                return standardize_sql(
                    slot.source_column, slot.fill_value, slot.center, slot.spread
                )
            return "0D"

        def get_one_hot_source(slot: FeatureSlot) -> str | None:
            is_one_hot = slot.block == "categorical" and isinstance(
                column_types.get(slot.source_column), StringType
            )
            return slot.source_column if is_one_hot else None

        def slot_group_sql(source_col: str | None, slots: Iterable[FeatureSlot]) -> str:
            if source_col is None:
                return f"array({', '.join(map(numeric_slot_sql, slots))})"
            imputed_sql = (
                f"coalesce({source_col}, {literal(self.label_fills.get(source_col))})"
            )
            categories_sql = literals(slot.category for slot in slots)
            return f"transform(array({categories_sql}), known -> IF({imputed_sql} = known, 1D, 0D))"

        return expr(
            f"concat({', '.join(starmap(slot_group_sql, groupby(self.slots, get_one_hot_source)))})"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``structured`` array and the full ``features`` ML vector to flagged rows."""
        if not self.whole_texts:
            return self._assembled(df)
        return with_sparse_features(self.entries(df), self.width).drop(
            *SLOT_COLUMNS.values()
        )

    @property
    def assembler(self) -> BatchAssembler | None:
        """A batch assembler for the output of ``transform``, or None unless texts are encoded by hashing alone."""
        if isinstance(self.encoder, HashingEncoder) and not self.whole_texts:
            return BatchAssembler(
                ("structured", *CLEAN_TEXTS), self.encoder.appended_to
            )
        return None

    def entries(self, df: DataFrame) -> DataFrame:
        """Like ``transform``, but in sparse form: sorted non-zero indices in ``slots`` and values in ``slot_values``.

        Unlike an ML vector, this format has no size limit. With ``whole_texts``, their slot columns are also added.
        """
        structured_width = len(self.slots)
        text_slot_cols = SLOT_COLUMNS.values() if self.whole_texts else ()
        df = self._assembled(
            self.whole_texts.locate(df, structured_width) if self.whole_texts else df
        )
        index_sql = "coalesce(features.indices[at], at)"
        slot_sql = f"{index_sql} + IF({index_sql} < {structured_width}, 0L, {self._whole_text_width}L)"
        entry_arrays = [
            f"transform(features.values, (value, at) -> struct({slot_sql} AS slot, value AS value))"
        ]
        entry_arrays += [
            f"array(struct({column} AS slot, 1D AS value))" for column in text_slot_cols
        ]
        entries_sql = f"sort_array(filter(concat({', '.join(entry_arrays)}), entry -> entry.slot >= 0 AND entry.value != 0))"
        return (
            df.withColumn("features", unwrap_udt("features"))
            .selectExpr("* EXCEPT (features)", project_once(_entries=entries_sql))
            .selectExpr(
                "* EXCEPT (_entries)",
                "_entries.slot AS slots",
                "_entries.value AS slot_values",
            )
        )

    def _assembled(self, df: DataFrame) -> DataFrame:
        """Add ``structured`` and a ``features`` vector that excludes the ``whole_texts`` slots."""
        df = df.withColumn("structured", self.structured(df))
        df = df.withColumn("_structured", array_to_vector("structured"))
        widths = {"_structured": len(self.slots)}
        for text_col in CLEAN_TEXTS if self.encoder else ():
            df = self.encoder.encode(df, text_col, f"_{text_col}")
            widths[f"_{text_col}"] = self.encoder.width
        # Declare vector sizes in metadata so VectorAssembler need not read the data, which lets it run on streams.
        for input_col, width in widths.items():
            df = df.withMetadata(input_col, {"ml_attr": {"num_attrs": width}})
        assembled_df = VectorAssembler(
            inputCols=list(widths), outputCol="features"
        ).transform(df)
        return assembled_df.drop(*widths).withMetadata(
            "features", {"ml_attr": {"num_attrs": sum(widths.values())}}
        )


def _read_slots(slots_df: DataFrame) -> tuple[FeatureSlot, ...]:
    rows = collect_bounded(
        slots_df.select("slot", *FeatureSlot._fields),
        MAX_SLOTS,
        "the saved preprocessing",
    )
    slots_by_index = {index: FeatureSlot(*fields) for index, *fields in rows}
    return tuple(slots_by_index[index] for index in sorted(slots_by_index))


def audit_slot_routing(slots_df: DataFrame) -> DataFrame:
    """Return each source column's slot range per version, with a ``verdict`` on how that version routes text."""
    sources_df = (
        slots_df.groupBy("prep_id", "block", "source_column")
        .agg(
            expr("min(slot) AS first_slot"),
            expr("max(slot) AS last_slot"),
            expr("count(*) AS slots"),
        )
        .selectExpr("*", f"source_column IN ({literals(CLEAN_TEXTS)}) AS is_text")
    )
    version_window = Window.partitionBy("prep_id")
    verdict = (
        when(
            expr("bool_or(is_text AND block = 'numeric')").over(version_window),
            "text_in_numeric",
        )
        .when(bool_or("is_text").over(version_window), "ok")
        .otherwise("text_unused")
    )
    return sources_df.withColumn("verdict", verdict)
