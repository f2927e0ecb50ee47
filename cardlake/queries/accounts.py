"""Sign-up and account queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import accounts
from cardlake.queries.dataset import Dataset
from cardlake.streaming import inbox, signups
from cardlake.tables import ACCOUNT_REQUESTS, ACCOUNTS


def validate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every sign-up."""
    dataset = Dataset(spark, data_dir)
    return accounts.judge_signups(dataset.signups, dataset.accounts).select(
        "request_id", "username", "status"
    )


def register_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts created from the sign-up log, each with the id of its accepted request."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    accounts.register_accounts(warehouse, dataset.signups)
    accepted = warehouse.read(accounts.SIGNUP_STATUS).filter("status = 'accepted'")
    new_accounts = warehouse.read_own(ACCOUNTS).join(accepted, "username")
    return new_accounts.select("username", "request_id", "password_hash", "id", "uid")


def lookup_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested username, including its account if there is exactly one match."""
    dataset = Dataset(spark, data_dir)
    return accounts.lookup_accounts(dataset.signups, dataset.accounts)


def stream_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every sign-up after replaying the log as an ordered stream with restarts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    batches = inbox.split_in_order(dataset.signups, "request_id")
    inbox.replay(ACCOUNT_REQUESTS, batches, partial(signups.stream_signups, warehouse))
    return (
        warehouse.refresh()
        .read(accounts.SIGNUP_STATUS)
        .select("request_id", "username", "status")
    )
