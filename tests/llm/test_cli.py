import pytest
from pyspark.errors import AnalysisException

from dishlane.llm import cli, queries
from dishlane.sources import versions
from tests.support import assert_rows


def test_published_version_remains_current_after_failed_run(
    spark, tiny_dir, tmp_path, capsys
):
    output_dir = str(tmp_path / "articles")
    cli.main(["page_main_text", "--data-dir", tiny_dir, "--output", output_dir])
    published_path = capsys.readouterr().out.strip()
    assert_rows(
        spark.read.parquet(published_path), queries.page_main_text(spark, tiny_dir)
    )

    with pytest.raises(AnalysisException):
        cli.main(
            [
                "page_main_text",
                "--data-dir",
                str(tmp_path / "missing"),
                "--output",
                output_dir,
            ]
        )
    assert versions.current_path(spark, output_dir) == published_path
