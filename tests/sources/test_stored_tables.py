from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dishlane.operators.frames import create_literal_table
from dishlane.sources import storage, versions
from dishlane.sources.upserts import UpsertTable
from tests.support import assert_rows


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    folder = str(tmp_path)
    assert versions.get_current_version(spark, folder) is None
    with versions.publish(spark, folder, note="first") as first_path:
        storage.write_text(spark, f"{first_path}/data", "one")
    with pytest.raises(RuntimeError), versions.publish(spark, folder) as failed_path:
        storage.write_text(spark, f"{failed_path}/data", "half")
        raise RuntimeError
    assert versions.get_current_version(spark, folder) == versions.Version(
        1, first_path, {"note": "first"}
    )
    with versions.publish(spark, folder) as retry_path:
        assert not storage.exists(spark, retry_path)
    assert versions.current_path(spark, folder) == retry_path


def test_current_version_lookup_avoids_listing_all_versions(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    child_names = storage.child_names
    listed_names = []
    for version_number in range(1, 10_102):
        Path(versions.version_path(folder, version_number)).mkdir(parents=True)
    storage.write_json(
        spark,
        f"{versions.version_path(folder, 10_099)}/{versions.PUBLISH_MARKER_FILE}",
        {},
    )
    monkeypatch.setattr(
        storage,
        "child_names",
        lambda *args: listed_names.extend(names := child_names(*args)) or names,
    )
    assert (
        versions.get_current_version(spark, folder).number == 10_099
        and len(listed_names) < 400
    )
    with versions.publish(spark, folder) as path:
        assert path == f"{folder}/from010000/from010100/v010102"
    assert versions.current_path(spark, folder) == path


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_json(spark, f"{tmp_path}/state.json", {"é": [1.5, None]})
    with pytest.raises(FileExistsError):
        storage.write_json(spark, f"{tmp_path}/state.json", {})
    assert storage.read_json(spark, f"{tmp_path}/state.json") == {"é": [1.5, None]}


def make_key_value_df(spark, values_by_key):
    return create_literal_table(spark, values_by_key.items(), "key string, value int")


@pytest.mark.parametrize(
    ("n_stored", "compacted_into"), [(0, "snapshot"), (20_000, "changes")]
)
def test_upsert_inserts_updates_and_deletes_across_compactions(
    spark, tmp_path, n_stored, compacted_into
):
    table = UpsertTable(
        spark, str(tmp_path), ["key"], deleted_if_null="value", max_change_sets=2
    )
    table.create(make_key_value_df(spark, {}).schema)
    assert_rows(table.read(), [])
    expected = {str(i): i for i in range(n_stored)}
    if expected:
        table.replace(make_key_value_df(spark, expected))
    for changes in (
        {"1": 9, "a": 1},
        {"a": 2, "2": None},
        {},
        {"1": None},
        {"1": 5, "b": 5},
        {"3": 0},
    ):
        table.upsert(make_key_value_df(spark, changes))
        expected |= changes
        assert_rows(
            table.read(),
            [(key, value) for key, value in expected.items() if value is not None],
        )
    assert (
        versions.get_current_version(spark, str(tmp_path)).facts["kind"]
        == compacted_into
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, {"a": 1}))
    with pytest.raises(PySparkException):
        table.upsert(
            make_key_value_df(spark, {"a": 2}).withColumn(
                "value", F.raise_error("lost").cast("int")
            )
        )
    assert_rows(table.read(), [("a", 1)])


def test_upsert_keeps_latest_record_regardless_of_write_order(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), ["key"], newest_by=["value"], max_change_sets=2
    )
    table.replace(
        make_key_value_df(spark, {"a": None, "b": None}).union(
            make_key_value_df(spark, {"a": None})
        )
    )
    for changes in ({"a": 5, "c": 1}, {"a": 3}, {"a": 4, "c": 2}):
        table.upsert(
            make_key_value_df(spark, changes).union(make_key_value_df(spark, {"c": 0}))
        )
    assert_rows(table.read(), [("a", 5), ("b", None), ("c", 2)])


def test_sparse_key_lookup_prunes_unrelated_files(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), ["id"], max_change_sets=1, indexed=True, rows_per_file=50
    )
    table.replace(spark.range(5000).selectExpr("nullif(id, 0) AS id", "'old' AS state"))
    table.upsert(spark.range(100, 300).selectExpr("id", "'new' AS state"))
    keys = [*range(49, 5000, 200), 4950]
    result = table.lookup(
        create_literal_table(
            spark, [(key,) for key in (*keys, -7, 9999, None)], "id bigint"
        )
    )
    assert_rows(result, [(key, "new" if key == 249 else "old") for key in keys])
    assert len(result.inputFiles()) == len(keys) + 1
    assert_rows(table.lookup(spark.range(0)), [])
