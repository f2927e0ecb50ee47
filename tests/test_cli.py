"""End-to-end CLI tests, from adopting a directory of tables as a warehouse to running reports."""

import json
from pathlib import Path

import pytest

from cardlake.cli import main
from cardlake.queries.dataset import Dataset
from cardlake.queries.registry import discover_queries
from cardlake.sources.database import configured_or_embedded
from cardlake.tables import COLLECTION_REQUESTS


@pytest.fixture
def warehouse(tiny_dir, tmp_path):
    assert (
        main(["adopt", "--warehouse", str(tmp_path / "warehouse"), "--data", tiny_dir])
        == 0
    )
    return str(tmp_path / "warehouse")


@pytest.fixture
def run(warehouse, capsys):
    def run_job(*args):
        assert main([*map(str, args), "--warehouse", warehouse]) == 0
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_job


def test_warehouse_jobs_run_end_to_end(spark, run, tiny_dir, tmp_path):
    snapshot = tmp_path / "snapshot"
    delivery = Dataset(spark, tiny_dir).feed_as_dump()
    assert (
        run("register-accounts", "--signups", f"{tiny_dir}/account_requests.parquet")[
            "created"
        ]
        > 0
    )
    assert (
        run(
            "update-collections",
            "--requests",
            f"{tiny_dir}/collection_requests.parquet",
        )["accepted"]
        > 0
    )
    assert run(
        "load", "--strategy", "DOWNLOAD", "--delivery", delivery, "--snapshot", snapshot
    )["stamped"]
    assert run(
        "load", "--strategy", "API", "--responses", f"{tiny_dir}/api_responses.parquet"
    )["stamped"]
    assert run("upsert-cards", "--snapshot", snapshot)["added"]["cards"] == 0
    assert run("replay-rejected")["accepted"] > 0
    assert run("repair-type-lines", "--snapshot", snapshot)["repaired"] > 0
    assert run("compact-links")["removed"] > 0
    checks = run("audit", "--findings", tmp_path / "findings")
    assert [
        check["n_bad"] for check in checks if check["subject"].startswith("db_links")
    ] == [0, 0]
    assert run("export", "listing", "--target", tmp_path / "exports")["rows"] > 0
    assert run("remove-withdrawn", "--snapshot", snapshot)["removed"] > 0
    assert any(run("merge-keys")["merged"].values())
    assert run("tidy")["merged"] == []


def test_publish_requires_configured_database(spark, run, warehouse, settings):
    assert main(["publish", "--warehouse", warehouse]) == 1
    with configured_or_embedded(spark) as database:
        settings({"spark.cardlake.jdbc.url": database.url})
        assert run("publish")["db_cards"] == Dataset(spark, warehouse).cards.count()
        inserted = run("sync-database")["inserted"]
        assert "db_cards" not in inserted and inserted["db_links"] > 0


def test_invalid_job_prints_error_and_exits_with_1(tmp_path, capsys):
    assert main(["load", "--strategy", "LOCAL", "--warehouse", str(tmp_path)]) == 1
    assert "needs a snapshot" in capsys.readouterr().err


def test_docs_list_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    for name, query in discover_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in docs_text
