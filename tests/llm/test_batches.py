"""Tests for summing vectors across partitions."""

import numpy as np
import pytest

from tests.llm.texts import make_documents_df
from tradeyard.llm.batches import sum_text_vectors


@pytest.mark.parametrize("tasks", [1, 5])
def test_large_counts_are_summed_without_precision_loss(spark, tasks):
    counts_per_text = np.array([1, 0, 2**24 + 1, 2**53 + 1], np.int64)
    texts_df = make_documents_df(spark, ["text"] * 7).select("text").repartition(tasks)
    total = sum_text_vectors(
        texts_df, lambda batches: counts_per_text * sum(map(len, batches)), 4, np.int64
    )
    assert total.tolist() == (7 * counts_per_text).tolist()
