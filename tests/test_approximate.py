"""Approximate reports stay within their stated error bounds."""

import math
import os

import pytest

from ledgerloom.plans import ledger

SCALES = ["sf0.001", "sf0.01", "sf0.1", "odd"]
from support import duck


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_counts_within_bound(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.period_sort: r for r in ledger.ledger_distinct_approx(spark, folder).collect()}
    _, exact = duck(folder, "SELECT period_sort, count(DISTINCT invoice_no), count(DISTINCT supplier_code), "
                            "count(*) FROM ledger GROUP BY ALL")
    assert len(got) == len(exact)
    for period, inv, sup, lines in exact:
        r = got[period]
        assert r.lines == lines
        for est, true in ((r.invoices, inv), (r.suppliers, sup)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_bound(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.account_code: r for r in ledger.ledger_amount_quantiles(spark, folder).collect()}
    _, rows = duck(folder, "SELECT account_code, list(CAST(debit_accounted_amount AS DOUBLE) ORDER BY "
                           "debit_accounted_amount) FROM ledger WHERE debit_accounted_amount IS NOT NULL "
                           "GROUP BY ALL")
    assert len(got) == len(rows)
    for account, values in rows:
        n = len(values)
        r = got[account]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
