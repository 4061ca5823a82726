"""Tests that multi-stage operators return the same result if an executor is lost after each checkpoint."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from moodwire.llm.jaccard import similarity_classes
from moodwire.llm.substrings import remove_repeats
from tests.compare import assert_same_rows, to_rows
from tests.llm.support import make_documents_df, apply_random_edits, make_random_text
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize("operator", [similarity_classes, remove_repeats])
def test_result_is_unchanged_after_executor_loss(spark, monkeypatch, operator):
    docs_df = make_documents_df(
        spark,
        [
            (n, apply_random_edits(make_random_text(n % 5, 120), n, n % 4))
            for n in range(40)
        ],
    )
    expected = to_rows(operator(docs_df))
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_with_executor_loss(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    assert_same_rows(operator(docs_df), expected)
