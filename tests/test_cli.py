import pytest

from segmentry.cli import JOBS, build_parser, main
from segmentry.sources.schemas import SHOPPERS
from segmentry.sources.store import Target
from tests.support import write_rows


def test_every_job_has_help(capsys):
    for argv in [[], *([job.__name__] for job in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([*argv, "--help"])
    assert "Build the working table" in capsys.readouterr().out


def test_option_types_are_inferred_from_defaults():
    argv = "prepare_properties --source s --target t --remove a b --row-proportion 0.75".split()
    args = build_parser().parse_args(argv)
    assert args.remove == ["a", "b"]
    assert (args.row_proportion, args.column_proportion) == (0.75, 0.5)


def test_job_that_writes_output_requires_target():
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(["acquire_properties", "--source", "s"])


def test_boolean_flags_are_passed_to_job(spark, messy, target):
    main(["shopper_modeling_data", "--source", messy, "--target", target, "--no-scale"])
    assert "age_scaled" not in Target(spark, target).read("splits").columns


def test_iqr_multiplier_is_configurable(spark, messy, target):
    main(
        [
            "shopper_outlier_columns",
            "--source",
            messy,
            "--target",
            target,
            "--multiplier",
            "99",
        ]
    )
    scored_df = Target(spark, target).read("scored_shoppers")
    assert scored_df.filter("annual_income_outliers > 0").isEmpty()


def test_schema_error_exits_with_error_message(spark, messy, target):
    with pytest.raises(SystemExit, match="Unknown columns.*nosuch"):
        main(
            [
                "prepare_properties",
                "--source",
                messy,
                "--target",
                target,
                "--remove",
                "nosuch",
            ]
        )


def test_report_is_printed_and_written_to_target(spark, messy, target, capsys):
    main(["describe_flowers", "--source", messy, "--target", target])
    assert "petal_width" in capsys.readouterr().out
    assert Target(spark, target).read("describe_flowers").count() == 4


def test_streaming_job_reads_input_directory(spark, tmp_path, target):
    write_rows(tmp_path / "inbox" / "0.parquet", SHOPPERS, [(1, "Female", 24, 40, 75)])
    main(
        [
            "stream_segment_assignment",
            "--inbox",
            str(tmp_path / "inbox"),
            "--target",
            target,
        ]
    )
    assert Target(spark, target).read("segment_summary").first().n_rows == 1
