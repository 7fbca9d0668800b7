import pytest

from headroom.operators import checks
from headroom.sources.storage import create_local_table


@pytest.fixture
def orders(spark):
    rows = [(1, "a", 5), (2, "a", 50), (3, None, None), (4, None, 0), (5, "b\n", 10)]
    return create_local_table(spark, rows, "line bigint, code string, amount int")


def collect_rejection_reasons(checked_df):
    return [row.rejection_reason for row in checked_df.orderBy("line").collect()]


def test_rejection_reasons_accumulate_in_check_order(orders):
    checked_df = (
        orders.transform(checks.check_range, "amount", 1, 10)
        .transform(checks.check_nulls, ["amount", "code"])
        .transform(checks.check_format, "code", "^[a-z]$")
        .transform(checks.check_allowed_values, "code", ["a"])
    )
    assert collect_rejection_reasons(checked_df) == [
        "",
        "RANGE:amount<1or>10; ",
        "NULL:amount; NULL:code; ",
        "RANGE:amount<1or>10; NULL:code; ",
        "FORMAT:code!~^[a-z]$; INVALID_VALUE:code; ",
    ]
    assert (
        checks.get_valid_rows(checked_df).count(),
        checks.get_rejected_rows(checked_df).count(),
    ) == (1, 4)


@pytest.mark.parametrize(
    ("keep", "kept"), [("first", [1, 3, 5]), ("last", [2, 4, 5]), ("none", [5])]
)
def test_deduplication_policies(orders, keep, kept):
    checked_df = checks.check_duplicates(orders, ["code"], keep, order="line")
    assert (
        sorted(row.line for row in checks.get_valid_rows(checked_df).collect()) == kept
    )


def test_foreign_key_check_ignores_duplicate_and_null_parent_keys(
    spark, orders, no_broadcasts
):
    parent_keys = checks.ParentKeys.of(
        create_local_table(spark, [["a"], ["a"], [None]], "id string"), "codes", "id"
    )
    checked_df = checks.check_foreign_key(orders, "code", parent_keys)
    assert checked_df.columns == [*orders.columns, checks.REASON_COL]
    assert (
        collect_rejection_reasons(checked_df)
        == ["", ""] + ["REF_INTEGRITY:code→codes.id; "] * 3
    )


def test_checks_on_missing_columns_warn_and_pass(orders, caplog):
    checked_df = (
        orders.transform(checks.check_nulls, ["colour"])
        .transform(checks.check_zero_volume, "colour")
        .transform(checks.check_duplicates, ["code", "colour"])
    )
    assert collect_rejection_reasons(checked_df) == [""] * 5
    assert caplog.text.count("no column colour") == 3


def test_duplicate_retries_are_collapsed_and_expanded_losslessly(spark):
    checked_df = checks.check_retries(
        create_local_table(
            spark, [["a"]] * 1000 + [[None]] * 2 + [["b"]], "code string"
        )
    )
    assert checked_df.count() == 5
    assert checks.get_valid_rows(checked_df).count() == 3
    assert dict(
        checks.get_rejected_rows(checked_df).groupBy("code").count().collect()
    ) == {"a": 999, None: 1}
