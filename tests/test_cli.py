import re
from pathlib import Path

import pytest

from annalake.catalog import JOBS
from annalake.cli import main
from annalake.sources.feeds import BILLING
from annalake.sources.tables import Warehouse
from annalake.vault.loads import REJECTED_PERIODS, STRICT_PERIODS
from tests.support.compare import assert_rows_equal
from tests.support.feeds import at, write_feeds


def test_jobs_command_lists_names_and_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_documented_jobs_match_catalog():
    documented_jobs = re.findall(
        r"^\| \[`(\w+)`\]",
        (Path(__file__).parents[1] / "JOBS.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(JOBS)


def test_run_writes_tables_visible_to_status_and_sql(spark, sample, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "result")
    main(
        [
            "run",
            "hub_user",
            "--source",
            sample,
            "--warehouse",
            warehouse_dir,
            "--last-year",
            "2014",
            "--output",
            output_dir,
        ]
    )
    main(["status", "--warehouse", warehouse_dir])
    assert capsys.readouterr().out == "hub_user 2013 2014\n"
    main(
        [
            "sql",
            "--warehouse",
            warehouse_dir,
            "SELECT concat('users=', count(*)) FROM hub_user",
        ]
    )
    assert f"users={spark.read.parquet(output_dir).count()}" in capsys.readouterr().out


def test_loads_single_tables_and_lists_superseded_directories(
    spark, sample, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path)]
    with pytest.raises(SystemExit, match="needs --source"):
        main(["load-table", "ods_mdm_user", *warehouse_args, "--year", "2013"])
    main(
        [
            "load-table",
            "ods_mdm_user",
            *warehouse_args,
            "--year",
            "2013",
            "--source",
            sample,
        ]
    )
    for table in ("hub_segment", "dm_dim_segment", "dm_dim_segment"):
        main(["load-table", table, *warehouse_args, "--year", "2013"])
    main(["unused", *warehouse_args])
    assert capsys.readouterr().out == ""
    main(["unused", *warehouse_args, "--retention-days", "0"])
    assert re.fullmatch(r".*/dm_dim_segment/write=1-\w+\n", capsys.readouterr().out)


def test_rejected_load_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not hold all of 2013-2017"):
        main(["load-vault", "--warehouse", str(tmp_path)])


def test_strict_run_fails_on_malformed_period_and_can_resume(spark, tmp_path):
    periods = [("2013-02", 2013), (None, 2013), ("n/a", 2014)]
    bills = [
        {"user_id": 1, "billing_period": period, "created_at": at(f"{year}-03-01")}
        for period, year in periods
    ]
    warehouse_dir = str(tmp_path / "warehouse")
    command = [
        "run",
        "sat_billing_per",
        "--source",
        write_feeds(tmp_path, {BILLING: bills}),
        "--warehouse",
        warehouse_dir,
    ]
    strict_args = ["--conf", f"{STRICT_PERIODS}=true"]
    resume_args = ["--first-year", "2014"]
    try:
        main([*command, *strict_args, "--last-year", "2013"])
        with pytest.raises(
            SystemExit, match="cannot read the billing period 'n/a' of 2014"
        ):
            main([*command, *strict_args, *resume_args])
    finally:
        spark.conf.unset(STRICT_PERIODS)
    main([*command, *resume_args])
    rejected_df = Warehouse(spark, warehouse_dir).read(REJECTED_PERIODS).dropna()
    assert_rows_equal(
        rejected_df.select("billing_period", "run_year", "row_count"),
        [("n/a", 2014, 1)],
    )


def test_audit_reports_on_stored_vault_tables(spark, sample, tmp_path, capsys):
    with pytest.raises(SystemExit, match="holds no vault table"):
        main(["audit", "--warehouse", str(tmp_path)])
    JOBS["sat_user_mdm"](spark, sample, folder=str(tmp_path))
    main(["audit", "--warehouse", str(tmp_path)])
    assert "|sat_user_mdm|" in capsys.readouterr().out


def test_conf_option_sets_spark_session_config(spark, tmp_path):
    main(["status", "--warehouse", str(tmp_path), "--conf", "spark.annalake.note=a=b"])
    assert spark.conf.get("spark.annalake.note") == "a=b"
    with pytest.raises(SystemExit):
        main(["status", "--warehouse", str(tmp_path), "--conf", "no value"])
