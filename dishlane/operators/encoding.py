"""Label encoding for low-cardinality columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.operators.frames import melt

MAX_LABELS = 1_000


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes each label as its zero-based index in the column's sorted labels."""

    labels: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> LabelEncoder:
        """Collect the distinct labels of all columns in a single scan."""
        melted_df = melt(df, {name: F.col(name) for name in columns}, "column", "label")
        label_rows = melted_df.dropna().distinct().limit(MAX_LABELS + 1).collect()
        if len(label_rows) > MAX_LABELS:
            raise ValueError(f"{', '.join(columns)} hold more than {MAX_LABELS} labels")
        return cls(
            {
                name: sorted(row.label for row in label_rows if row.column == name)
                for name in columns
            }
        )

    def code(self, column: str) -> Column:
        """Encode ``column`` as integers. Nulls are preserved; a label not seen during fitting fails the job."""
        label = F.col(column)
        position = F.array_position(
            F.lit(self.labels[column]).cast("array<string>"), label
        )
        unseen_error = F.raise_error(
            F.concat(F.lit(f"Unseen label in {column}: "), label)
        )
        return F.when(position == 0, unseen_error).otherwise(position - 1).cast("int")
