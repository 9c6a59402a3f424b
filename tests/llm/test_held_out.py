"""Check that held-out labels do not leak into training in the classifier queries."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dishlane.llm import queries
from dishlane.runtime import run_concurrently
from tests.support import assert_rows, read_table_rows


def expected_fold(doc_id, n_folds):
    return zlib.crc32(b"%d" % doc_id) % n_folds


@pytest.fixture(scope="module")
def falsified_dir(tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("falsified")
    tables = {name: read_table_rows(tiny_dir, name) for name in ("documents", "labels")}
    for row in tables["documents"]:
        if expected_fold(row["doc_id"], 4) == 2:
            row["lang"] = "xx"
    for row in tables["labels"]:
        if expected_fold(row["doc_id"], 5) == 0:
            row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "n_folds", "held_out"),
    [
        (queries.quality_scores, 5, 0),
        (queries.toxicity_scores, 5, 0),
        (queries.document_languages, 4, 2),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tiny_dir, falsified_dir, query, n_folds, held_out
):
    baseline, falsified = run_concurrently(
        spark,
        lambda: query(spark, tiny_dir).toArrow(),
        lambda: query(spark, falsified_dir).toArrow(),
    )
    assert baseline["held_out"].to_pylist() == [
        expected_fold(doc_id, n_folds) == held_out
        for doc_id in baseline["doc_id"].to_pylist()
    ]
    assert_rows(falsified, baseline)
