"""Tests for submission scoring. All submissions, including malformed lines, are synthetic test data."""

import pytest

from dishlane.plans import load, score
from dishlane.sources import versions
from dishlane.sources.errors import InputError
from dishlane.sources.submission import HEADER
from tests.support import assert_rows

TABLES = {
    "requests": "customer_id,location_number\n007,0\n007,0\n007,1\nB,0\nC,0\n,0\n",
    "earlier": "customer_id\n007\n7\n",
    "later": "customer_id,location_number,vendor_id\n007,0,1\n007,0,1\n007,0,2\nB,0,3\nC,0,\nZ,0,1\n",
}


@pytest.fixture
def run(spark, tmp_path):
    def score_lines(*lines):
        for name, text in {**TABLES, "mine": "\n".join(lines)}.items():
            (tmp_path / name).write_text(text)
        table_paths = [str(tmp_path / name) for name in TABLES]
        return score.run_scoring(
            spark, {"mine": str(tmp_path / "mine")}, *table_paths, str(tmp_path / "out")
        )

    return score_lines


def test_scoring_reports_metrics_invalid_lines_and_unanswered_requests(
    spark, run, tmp_path
):
    valid_lines = [
        "007 X 0 X 1 0",
        "007 X 0 X 1 1\r",
        "007 X 0 X 9 0",
        "007 X 0 X 8 0",
        "",
        "B X 0 X nan 0",
        "C X 0 X 5 0",
    ]
    invalid_lines = [
        "7 X 0 X 2 0",
        "nan X 0 X 1 0",
        "B X 0 X 3",
        "B X 99999999999 X 3 0",
        HEADER,
    ]
    run(HEADER)
    folder = run(HEADER, *valid_lines, *invalid_lines)
    assert versions.current_path(spark, str(tmp_path / "out")) == folder
    assert_rows(
        score.read_scores(spark, folder).drop("submission"),
        [
            ("returning", 2, 1, 1, 3, 2, 1, 1.0, 1 / 3, 1 / 2, 2 / 5),
            ("new", 2, 1, 1, 0, 1, 0, 0.0, None, 0.0, 0.0),
            ("all", 4, 2, 2, 3, 3, 1, 0.5, 1 / 3, 1 / 3, 1 / 3),
        ],
    )
    expected_reasons = list(enumerate(["no_such_request"] * 2 + ["malformed"] * 3, 9))
    assert_rows(
        load.read_loaded(spark, folder, load.QUARANTINE).select(
            "line_number", "reason"
        ),
        expected_reasons,
    )
    expected_unanswered = [("mine", "007", 1, "returning"), ("mine", "B", 0, "new")]
    assert_rows(load.read_loaded(spark, folder, score.UNANSWERED), expected_unanswered)


@pytest.mark.parametrize("lines", [[], ["007 X 0 X 1 0", HEADER]])
def test_scoring_fails_on_missing_submission_header(run, tmp_path, lines):
    with pytest.raises(InputError, match="header"):
        run(*lines)
    assert not (tmp_path / "out").exists()
