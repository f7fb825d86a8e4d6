"""With fewer than ten valid training rows, training queries return an empty result with the expected schema."""

import pytest

from tests.support.made_up import write_tables
from tests.support.results import QueryResults
from winnowfit.queries import preparation


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    with QueryResults(
        spark, write_tables(tmp_path_factory.mktemp("none"), train_rows=0)
    ) as results:
        yield results


def test_reports_include_all_columns_for_empty_table(no_rows):
    for query in (preparation.scaler_fit, preparation.approx_feature_profile):
        result_df = no_rows(query, "feature")
        assert (
            len(result_df) == 820
            and not result_df.fillna(0).any(axis=None)
            and result_df.n.notna().all()
        )
    assert (
        no_rows(preparation.missing_value_report, "split", "column_name")
        .is_constant["train"]
        .all()
    )
    assert (
        no_rows(preparation.feature_correlation_matrix).r.isna().sum() == 820 * 819 // 2
    )
    assert no_rows(preparation.scaler_apply_holdout).scaled.explode().isna().all()
