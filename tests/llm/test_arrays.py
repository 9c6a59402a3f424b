import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from dishlane.llm import arrays
from dishlane.llm.documents import sample_training_rows
from dishlane.llm.words import EncodedWords, code_points

RAGGED = st.lists(st.lists(st.integers(0, 1000), max_size=5), max_size=8)


@given(RAGGED)
def test_ragged_rows_round_trip_through_binary(rows):
    values = np.array(sum(rows, []), np.uint32)
    lengths = np.array([len(row) for row in rows], np.int64)
    assert arrays.row_sums(values, lengths).tolist() == [sum(row) for row in rows]
    tail_values, tail_lengths = arrays.from_binary(
        arrays.as_binary(values, lengths)[1:], np.uint32
    )
    assert (tail_values.tolist(), tail_lengths.tolist()) == (
        sum(rows[1:], []),
        lengths[1:].tolist(),
    )


@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 7))
def test_groups_are_never_split_between_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert sum(rebatched, []) == keys and sum(
        len(set(batch)) for batch in rebatched
    ) == len(set(keys))


@given(st.lists(st.text("ab é𝒳\n\t\u00a0\u3000", max_size=12), max_size=6))
def test_words_and_code_points_match_python_builtins(texts):
    words = EncodedWords.of(pa.array(texts, pa.string()))
    assert words.vocabulary.take(words.codes).to_pylist() == " ".join(texts).split()
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert code_points(pa.array(texts, pa.string()))[0].tolist() == list(
        map(ord, "".join(texts))
    )


def test_training_sample_is_capped_per_stratum_and_fully_retains_small_strata(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "id < 30 AS is_rare")
    sample = sample_training_rows(df, 200, df["is_rare"])
    stratum_sizes = dict(sample.groupBy("is_rare").count().collect())
    assert stratum_sizes[True] == 30 and 150 < stratum_sizes[False] <= 200
    assert sorted(
        sample_training_rows(df.repartition(3), 200, df["is_rare"]).collect()
    ) == sorted(sample.collect())
