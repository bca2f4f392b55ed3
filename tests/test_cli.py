from datetime import date

import pytest

from clickloom import cli
from tests.support import read_data_lines, collect_sorted_rows, write_file


def test_word_count_reads_input_dir_and_writes_output_dir(spark, tmp_path):
    write_file(tmp_path / "in" / "a.txt", "to be\tor  not\r\n\nto be,\n")
    write_file(tmp_path / "in" / "b.txt", "To be")
    cli.main(["word-count", str(tmp_path / "in"), str(tmp_path / "out")])
    assert sorted(read_data_lines(tmp_path / "out")) == [
        "To\t1",
        "be\t2",
        "be,\t1",
        "not\t1",
        "or\t1",
        "to\t2",
    ]


def test_saves_result_when_job_writes_no_output(spark, tmp_path):
    write_file(tmp_path / "in" / "a.txt", "see see see sea sea\n")
    cli.main(
        [
            "frequent-word-chars",
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            "--threshold",
            "3",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "frequent_word_chars"))
    ) == [("e", 2), ("s", 1)]


@pytest.mark.parametrize(
    "command, option, value",
    [
        (
            "predict-purchases-by-rule in out --rule-day 2015-01-02",
            "rule_day",
            date(2015, 1, 2),
        ),
        ("predict-purchases-by-forest in out --resume", "resume", True),
        ("user-promo-counts in --no-require-all", "require_all", False),
        ("sweep-sampling-ratio in --ratios 2 4", "ratios", [2, 4]),
        ("svd-factors in --components 3", "components", 3),
        ("recommend-movies in --rated 7=4.5 9=1", "rated", {7: 4.5, 9: 1.0}),
    ],
)
def test_parses_options_by_parameter_type(command, option, value):
    assert vars(cli.build_parser().parse_args(command.split()))[option] == value


@pytest.mark.parametrize(
    "command",
    ["", "word-count", "word-count in out more", "word-count in --fast", "unknown in"],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split())


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for command in ([], *([name] for name in cli.find_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage" in capsys.readouterr().out
