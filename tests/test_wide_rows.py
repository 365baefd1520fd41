"""Test materialization of wide DataFrames. All rows are synthetic."""

from __future__ import annotations

from functools import partial

import pytest

from riskloom import runtime
from tests.support import configured

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_huge_method_limit_is_set_only_during_wide_materialization(spark, monkeypatch):
    original_materialize = runtime.materialize
    limits = []

    def materialize_and_record_limit(df):
        materialized_df = original_materialize(df)
        limits.append(int(spark.conf.get(HUGE_METHOD_LIMIT_KEY)))
        return materialized_df

    monkeypatch.setattr(runtime, "materialize", materialize_and_record_limit)
    jobs = (
        partial(runtime.materialize_wide, spark.range(size)) for size in (1, 50, 90_000)
    )
    assert [df.count() for df in runtime.run_concurrently(spark, *jobs)] == [
        1,
        50,
        90_000,
    ]
    assert limits == [5_000] * 3 and spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
    with configured(spark, {HUGE_METHOD_LIMIT_KEY: 9_000}):
        runtime.materialize_wide(spark.range(1))
        assert limits[-1] == int(spark.conf.get(HUGE_METHOD_LIMIT_KEY)) == 9_000


def test_huge_method_limit_is_unset_after_failure(spark):
    with pytest.raises(Exception, match="broken"):
        runtime.materialize_wide(spark.range(1).selectExpr("raise_error('broken')"))
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
