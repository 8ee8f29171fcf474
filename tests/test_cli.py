"""The CLI forwards its options to the jobs."""

from pathlib import Path

import pytest

from tests.compare import rows, values
from tests.tables import customer, document, make_change_event, make_tenant
from washline import cli
from washline.catalog import jobs

MORNING = "2025-03-15T06:30-03:00"


def run_cli(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_every_job_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in jobs().items())


def test_every_job_is_in_the_readme():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in jobs() if f"`{name}`" not in readme] == []


def test_commands_sharing_output_dir_use_recorded_history(spark, shop, out):
    shop.add(
        tenants=[make_tenant()],
        shop_customers=[customer(1, "1990-03-15"), customer(2, "1990-03-15")],
        message_feed=[
            make_change_event(
                1,
                "create",
                None,
                document(when="2025-03-15 08:00"),
                campaign="birthday",
            )
        ],
    )
    dir_args = ["--data", shop.folder, "--out-dir", out]
    run_cli(spark, "record_history", *dir_args, "--files-per-batch", 5)
    assert values(
        run_cli(spark, "birthday_campaign", *dir_args, "--as-of", MORNING),
        "customer_id",
    ) == ["2"]
    excluded_df = run_cli(spark, "exclusion_reasons", *dir_args, "--as-of", MORNING)
    assert rows(excluded_df, "customer_id", "reason") == [("1", "messaged")]


def test_save_writes_result_but_does_not_overwrite_existing_dir(spark, shop, out):
    shop.add(shop_customers=[customer(1)])
    args = ["e164_phones", "--data", str(shop.folder), "--save", out, "--format", "csv"]
    cli.main(args)
    assert values(spark.read.csv(out, header=True), "e164") == ["+5511900000001"]
    with pytest.raises(Exception, match="already exists"):
        cli.main(args)


def test_as_of_requires_utc_offset():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["run_all_tenants", "--data", "tables", "--as-of", "2025-03-15T06:30"]
        )
