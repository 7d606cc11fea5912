import pandas as pd
import pytest


def test_an_unreadable_commit_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    import pytest

    from quillstock.streaming.sinks import BatchSink

    assert not BatchSink(spark, str(tmp_path / "new")).committed(0)
    (tmp_path / "bad" / "_commits").mkdir(parents=True)
    (tmp_path / "bad" / "_commits" / "part-0.parquet").write_text("made-up damage")
    with pytest.raises(Exception):
        BatchSink(spark, str(tmp_path / "bad")).committed(0)
