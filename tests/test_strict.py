"""Strict modes stop the run: any rejected request, or a chosen feed check with faults."""

from __future__ import annotations

import pytest

from railreach import jobs
from railreach.operators.requests import RejectedRequestsError, raise_if_rejected


def test_strict_requests_fail_on_any_reject(spark, data_root):
    rejects = jobs.request_rejects(spark, str(data_root / "odd"))
    assert rejects.count() > 0
    with pytest.raises(RejectedRequestsError):
        raise_if_rejected(rejects)
    raise_if_rejected(rejects.limit(0))
