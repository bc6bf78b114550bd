"""Stream-stream join of revenue lines and claims."""

from pyspark.sql import DataFrame

from tallyworks.plans.ledger.lines import STANDARD_SCOPE, LedgerScope
from tallyworks.streaming.keyed_join import create_join_job
from tallyworks.streaming.runner import StreamJob


def live_claim_matches(
    journal: DataFrame,
    claims: DataFrame,
    folder: str,
    scope: LedgerScope = STANDARD_SCOPE,
) -> StreamJob:
    """Join revenue lines to claims on ``invoice_id``, appending each match once both rows have arrived.

    Each micro-batch looks up only its own invoices, and skewed invoices with a large share of the lines or claims are
    spread across multiple tasks. See :mod:`keyed_join` for details.
    """
    lines = scope.revenue(journal).select(
        "invoice_id", "je_num_short", "line_number", "gl_code", "gl_amount"
    )
    return create_join_job(
        lines,
        claims.select("invoice_id", "procedure_code", "plan_name"),
        "invoice_id",
        folder,
    )
