"""Written tables lie side by side, however many a session makes."""

from __future__ import annotations

from matchframe.session import checkpoint_dir, cut_lineage


def test_checkpoint_folder_stays_the_same(spark):
    first = checkpoint_dir(spark)
    assert cut_lineage(cut_lineage(spark.range(3))).count() == 3
    assert checkpoint_dir(spark) == first
