"""Tests that sketch-based and randomised results stay within their documented bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tillwise.operators import audiences
from tillwise.plans import customers, inputs


@pytest.fixture(params=["sf0.1", "awkward", "undated"])
def folder(request, data_folder):
    return data_folder(request.param)


def test_trial_arm_assignment_depends_on_seed_not_row_order(spark, sample_dir):
    features_df = inputs.features(spark, sample_dir)
    arms_df = audiences.promo_test_split(features_df)
    assert_same_rows(
        audiences.promo_test_split(features_df.repartition(5, "monetary")),
        collect_rows(arms_df),
    )
    assert (
        not audiences.promo_test_split(features_df, seed=8).exceptAll(arms_df).isEmpty()
    )
