"""Series and tensor jobs against their SQL statements, plus window edge cases."""

from __future__ import annotations

import pytest
from ledgerlens.plans import tensors

from .conftest import assert_same, duck

WITH_SQL = [
    (tensors, "validate_feature_vectors", tensors.VALIDATE_FEATURE_VECTORS_SQL),
    (tensors, "baseline_reconstruction_loss", tensors.BASELINE_RECONSTRUCTION_LOSS_SQL),
    (tensors, "rescale_image_pixels", tensors.RESCALE_IMAGE_PIXELS_SQL),
    (tensors, "one_hot_image_labels", tensors.ONE_HOT_IMAGE_LABELS_SQL),
    (tensors, "image_class_balance", tensors.IMAGE_CLASS_BALANCE_SQL),
]


@pytest.mark.parametrize("mod,name,sql", WITH_SQL, ids=[n for _, n, _ in WITH_SQL])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, mod, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(mod, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)
