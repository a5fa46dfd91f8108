"""Compaction of staged tables: readers see the same rows at every moment, wherever it stops."""

import pytest
from pyspark.sql import functions as F
from quayside.sinks import staged


def rows_of(spark, table):
    return sorted(tuple(row) for row in staged.read_staged(spark, table).collect())


def ten_batches(spark, table):
    for number in range(10):
        staged.write_batch(spark.range(number, number + 3).select(F.col("id").alias("file_id"), F.lit(f"b{number}").alias("name")), table, str(number))
    return rows_of(spark, table)


def test_same_rows_in_few_files(spark, tmp_path):
    table = str(tmp_path / "t")
    want = ten_batches(spark, table)
    schema = staged.read_staged(spark, table).schema
    assert staged.staged_files(spark, table) >= 10
    staged.compact_staged(spark, table)
    assert rows_of(spark, table) == want and staged.staged_files(spark, table) == 1
    assert staged.read_staged(spark, table).schema == schema
    assert staged.remove_replaced(spark, table) == [] and rows_of(spark, table) == want
    # A replay of a replaced batch adds nothing, a new batch does, and the next compaction takes both folders.
    staged.write_batch(spark.range(3, 6).select(F.col("id").alias("file_id"), F.lit("b3").alias("name")), table, "3")
    assert rows_of(spark, table) == want
    staged.write_batch(spark.createDataFrame([(99, "new")], "file_id bigint, name string"), table, "new")
    staged.compact_staged(spark, table)
    assert rows_of(spark, table) == sorted([*want, (99, "new")]) and staged.staged_files(spark, table) == 1


@pytest.mark.parametrize("stop", ["_sizes", "_remove", "createDataFrame"])
def test_a_stop_at_any_step_loses_and_doubles_nothing(spark, tmp_path, monkeypatch, stop):
    table = str(tmp_path / "t")
    want = ten_batches(spark, table)
    calls = []

    def stopped(*args, **kwargs):
        calls.append(args)
        if stop != "_sizes" or len(calls) > 1:
            raise KeyboardInterrupt
        return sizes(*args, **kwargs)
    sizes = staged._sizes
    with monkeypatch.context() as patch:
        patch.setattr(type(spark) if stop == "createDataFrame" else staged, stop, stopped)
        with pytest.raises(KeyboardInterrupt):
            staged.compact_staged(spark, table)
            staged.remove_replaced(spark, table)
    assert rows_of(spark, table) == want
    staged.compact_staged(spark, table)
    staged.remove_replaced(spark, table)
    assert rows_of(spark, table) == want and staged.staged_files(spark, table) == 1


def test_tasks_list_many_folders(spark, tmp_path):
    table, context = str(tmp_path / "t"), spark.sparkContext
    staged.write_deliveries(spark.range(100).select(F.col("id").alias("file_id")), table)
    context.setJobGroup("compaction", "compaction")
    assert staged.staged_files(spark, table) == 100
    staged.compact_staged(spark, table)
    assert staged.remove_replaced(spark, table) == [] and staged.staged_files(spark, table) == 1
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("compaction") for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 4 * context.defaultParallelism
    assert rows_of(spark, table) == [(number,) for number in range(100)]


def test_large_folders_stay(spark, tmp_path):
    table = str(tmp_path / "t")
    want = ten_batches(spark, table)
    staged.compact_staged(spark, table, file_bytes=2000)
    first = set(staged.read_staged(spark, table).inputFiles())
    staged.compact_staged(spark, table, file_bytes=1000)
    assert set(staged.read_staged(spark, table).inputFiles()) == first and rows_of(spark, table) == want
