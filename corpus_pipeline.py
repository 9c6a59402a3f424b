"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, and all but the last preserve the input columns.
:func:`run` checkpoints each stage's output to Parquet and reads it back for the next stage, so losing an
executor only requires recomputing part of the current stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.llm.cli import build_folder_parser, publish_result
from dishlane.llm.decontamination import drop_contaminated
from dishlane.llm.documents import preserve_columns
from dishlane.llm.language import UNDETERMINED, LanguageModel
from dishlane.llm.line_templates import get_original_documents, drop_template_lines
from dishlane.llm.near_duplicates import drop_near_duplicates
from dishlane.llm.packing import tokenize_and_chunk, pack_chunks
from dishlane.llm.queries import read_table, resolve_tokenizer_path
from dishlane.runtime import materialize_as_parquet

# For reference, two pairwise comparisons at 50% probability each give a score of 0.25.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language is among the labels in ``docs``, and set ``lang`` to the prediction.

    A document is kept if the prediction matches its ``lang`` or is confident enough to replace a wrong or missing
    label. Null texts, texts without letters and unlabelled texts in other languages are dropped. Texts are never
    truncated. Null ids, duplicate ids and duplicate rows get no special handling, and other columns are preserved.
    Empty input gives empty output. If no document has both a letter and a ``lang``, there is no training data and
    the input is returned unchanged.
    """
    model = LanguageModel.fit(docs)

    def filter_by_language(df: DataFrame) -> DataFrame:
        is_accepted = (F.col("score") >= MIN_LANGUAGE_SCORE) | (
            F.col("lang_pred") == F.col("lang")
        )
        identified_df = model.transform(df).filter(
            (F.col("lang_pred") != UNDETERMINED) & is_accepted
        )
        return identified_df.withColumn("lang", F.col("lang_pred"))

    return (
        preserve_columns(docs, ["lang_pred", "score"], filter_by_language)
        if model.families
        else docs
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each recurring line template from all but its first document, and drop documents left blank as a result.

    Texts that were already null or empty are kept, and lines may be any length. Duplicate rows and exact duplicate
    texts count as one document and are cleaned identically. Null ids sort last when choosing the first document.
    ``n_chars`` is recomputed if present, and other columns are preserved. Empty input gives empty output.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        cleaned_df = drop_template_lines(df, keep_first=True)
        return cleaned_df.filter(
            (F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S")
        )

    length_exprs = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return preserve_columns(docs, ["dropped_lines"], deduplicate_lines).withColumns(
        length_exprs
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Line deduplication has already removed the lines that a near duplicate shares with its original. A shortened
    document is therefore compared using both its current text and its text in the source ``documents`` table.

    Null, empty and blank texts form one cluster, and long texts are compared in full. Duplicate rows are reduced to
    one, and null ids sort last. Retained rows are unchanged, including extra columns. Empty input gives empty output.
    """
    return drop_near_duplicates(
        docs,
        earlier=get_original_documents(docs, read_table(spark, sf_dir, "documents")),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that hold a passage of the folder's ``benchmark``. A merely common phrase drops none.

    Null and empty texts stay, and long ones are searched whole. Null and repeated ids and rows are judged by their
    text. Rows come back unchanged, whatever their other columns. No documents give no rows; no items drop none.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its 16-bit token ids and its position in a 2048-token sequence.

    A null or empty text yields one chunk containing the EOS token, and a long text is split into several chunks. Rows
    with null or duplicate ids are packed too. Other columns are dropped. Empty input gives empty output.
    """
    return pack_chunks(tokenize_and_chunk(docs, resolve_tokenizer_path(), id_bytes=2))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks. Empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    args = build_folder_parser(
        "Clean a folder's documents and pack them into training sequences."
    ).parse_args(argv)
    print(publish_result("pipeline", run, args.data_dir, args.output))


if __name__ == "__main__":
    main()
