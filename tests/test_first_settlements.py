"""Audits over kept first settlement lines equal those over all settlement lines."""

import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from settlekit.functions.dates import DEFAULT_FROM, DEFAULT_TO
from settlekit.operators import audit
from settlekit.plans.settlement_jobs import FirstSettlements
from settlekit.sources.tables import Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_later_loads_parse_only_new_lines_and_audits_stay_the_same(spark, odd):
    inputs = audit.AuditInputs.from_tables(Tables(spark, odd))
    kept = FirstSettlements(spark, tempfile.mkdtemp(prefix="settlements-", dir="/tmp"), buckets=4)
    first = F.pmod("payment_id", F.lit(3)) != 0
    assert kept.load(inputs.payments.where(first)) == inputs.payments.where(first).count()
    # The rest holds smaller payment ids of keys that are known already.
    assert kept.load(inputs.payments) == inputs.payments.where(~first).count()
    assert kept.load(inputs.payments) == 0

    from_kept = replace(inputs, first_lines=kept.read(), payments=None)
    assert _rows(audit.both_audits(from_kept, DEFAULT_FROM, DEFAULT_TO)) == _rows(
        audit.both_audits(inputs, DEFAULT_FROM, DEFAULT_TO))
