"""Create accounts from a stream of sign-ups."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardlake.operators.joins import matching
from cardlake.plans.accounts import (
    DEFAULT_RULES,
    SIGNUP_STATUS,
    SignupRules,
    judge_signups,
    record_signups,
)
from cardlake.sources.scratch import MaterializedResult
from cardlake.sources.store import Store, Write
from cardlake.streaming.requests import REQUEST_RANGE, unanswered
from cardlake.streaming.runner import start_stream
from cardlake.tables import ACCOUNTS


def stream_signups(
    warehouse: Store,
    signups: DataFrame,
    *,
    rules: SignupRules = DEFAULT_RULES,
    every: str | None = None
) -> StreamingQuery:
    """Process each sign-up exactly once, checking username uniqueness directly against the accounts table."""

    def process_batch(current_store: Store, batch: MaterializedResult) -> list[Write]:
        unprocessed_df = unanswered(batch, current_store.read(SIGNUP_STATUS))
        existing_accounts_df = matching(
            current_store.read(ACCOUNTS), batch.rows, "username"
        )
        return record_signups(
            current_store, judge_signups(unprocessed_df, existing_accounts_df, rules)
        )

    return start_stream(
        "signups", signups, warehouse, process_batch, every, **REQUEST_RANGE
    )
