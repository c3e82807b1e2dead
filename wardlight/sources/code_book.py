"""Code book that maps each field's numeric codes to labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlight.sources.tables import collect_bounded, read_table

MAX_CODES = 10_000


@dataclass(frozen=True)
class CodeBook:
    """Code-to-label lookup per field, small enough to compile into expressions so that recoding needs no join."""

    fields: dict[str, dict[int, str]]

    @classmethod
    def from_table(cls, code_labels_df: DataFrame) -> CodeBook:
        fields: dict[str, dict[int, str]] = {}
        rows = collect_bounded(
            code_labels_df.select("field", "code", "label"), MAX_CODES, "the code book"
        )
        for field, code, label in sorted(rows):
            fields.setdefault(field, {})[code] = label
        return cls(fields)

    def labels(self, field: str) -> dict[int, str]:
        return self.fields.get(field, {})

    def codes(self, field: str) -> dict[str, int]:
        """Return the label-to-code mapping, using the lowest code when several share a label."""
        return {
            label: code
            for code, label in sorted(self.labels(field).items(), reverse=True)
        }


def read_code_book(spark: SparkSession, data_dir: str) -> CodeBook:
    return CodeBook.from_table(read_table(spark, data_dir, "code_labels"))
