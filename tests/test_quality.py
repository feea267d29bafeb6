from decimal import Decimal

import pytest

from tallywright.quality import rules, suites
from tallywright.quality.totals import summarize_rejects
from tallywright.table_set import TableSet, table
from tests.builders import make_df, make_raw_tables, values


class SamplePipeline(TableSet):
    @table
    def child(self):
        rows = [
            ("a", 0.5),
            ("a", 1.0),
            ("a", 1.5),
            ("b", None),
            ("c", -0.1),
            (None, 0.0),
            (None, 0.0),
        ]
        return make_df(self.spark, "code STRING, share DOUBLE", rows)

    @table
    def parent(self):
        return make_df(self.spark, "code STRING", [("b",), ("b",), ("z",), (None,)])

    @table
    def nothing(self):
        return make_df(self.spark, "code STRING", [])


def test_failure_counts_match_violation_rows_for_each_rule_type(spark):
    expected = {
        rules.not_null("child.code"): 2,
        rules.unique("child.code"): 1,
        rules.unique_grain("child", "code"): 2,
        rules.accepted_values("child.code", ["b"]): 2,
        rules.in_range("child.share"): 2,
        rules.foreign_key("child.code", "parent.code"): 4,
        rules.unique("nothing.code"): 0,
    }
    tables = SamplePipeline(make_raw_tables(spark))
    assert rules.run_checks(tables, list(expected)).collect() == [
        (
            check.rule,
            check.target,
            7 if check.subject == "child" else 0,
            failures,
            failures == 0,
        )
        for check, failures in expected.items()
    ]
    assert {
        check: rules.find_violations(tables, check).count() for check in expected
    } == expected


@pytest.mark.parametrize(
    ("rejected", "passed"),
    [(["1.5", "0.500"], True), (["1.5", "0.501"], False), ([], True)],
)
def test_two_percent_reject_threshold_is_inclusive(spark, rejected, passed):
    rows = [
        ("valid", 98, Decimal(98)),
        *((f"reason {pct}", 1, Decimal(pct)) for pct in rejected),
    ]
    profile_df = make_df(
        spark, "dq_status STRING, row_count BIGINT, pct_of_rows DECIMAL(6,3)", rows
    )
    assert values(summarize_rejects(profile_df), "passed") == [passed]


def test_check_names_are_unique():
    assert len(suites.CHECKS) == 27 + 28 + 35 + 25
