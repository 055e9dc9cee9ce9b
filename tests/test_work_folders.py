"""Work folders of queries go once their results have been used."""

import os

import pytest

from chainledger.plans import layers
from chainledger.session import new_work_dir, shared_dir, work_folders


def test_no_work_folder_is_left_after_use(spark, sf_small):
    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    with work_folders(spark):
        assert layers.saved_transfers(spark, sf_small).count() > 0
        assert set(os.listdir(shared_dir(spark).removeprefix("file:"))) > before
    assert set(os.listdir(shared_dir(spark).removeprefix("file:"))) == before


def test_inner_blocks_and_errors(spark):
    def written(label: str) -> str:
        path = new_work_dir(spark, label)
        spark.range(1).write.parquet(path)
        return path.removeprefix("file:")

    kept = written("outside")
    with work_folders(spark):
        outer = written("outer")
        with pytest.raises(ValueError), work_folders(spark):
            inner = written("inner")
            raise ValueError
        assert os.path.isdir(outer) and not os.path.exists(inner)
    assert os.path.isdir(kept) and not os.path.exists(outer)
