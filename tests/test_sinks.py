"""Check that output is committed atomically, regardless of where a job is interrupted."""

from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedInterrupt,
    assert_same_rows,
    frame,
    read_folder_lines,
    stop_at_move,
    write_files,
)
from trackmill.schemas import FLAT_TRACK
from trackmill.sinks.commit import (
    COMMIT_MARKER,
    append_once,
    sum_append_metrics,
    commit_once,
    list_committed_names,
    replace_output,
)
from trackmill.sinks.flat_csv import read_flat_csv, write_flat_csv
from trackmill.sinks.merged_table import MergedTable
from trackmill.storage import Storage
from trackmill.workspace import (
    run_concurrently,
    keeps_only_result,
    materialize,
    new_scratch_path,
    temporary_copy,
)


def make_writer(*lines):
    def write(path):
        write_files(Path(path), {f"part-{line}": line for line in lines})
        if "stop" in lines:
            raise SimulatedInterrupt
        return {"n_lines": len(lines)}

    return write


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    output_dir = tmp_path / "table"
    with pytest.raises(SimulatedInterrupt):
        commit_once(spark, str(output_dir), make_writer("a", "stop"))
    assert not output_dir.exists()
    assert commit_once(spark, str(output_dir), make_writer("a", "b")) == commit_once(
        spark, str(output_dir), make_writer("c")
    )
    assert read_folder_lines(tmp_path) == ["a", "b"]


def test_partially_moved_directory_is_not_treated_as_committed(spark, tmp_path):
    parent = tmp_path / "odd [name]*"
    with stop_at_move():
        commit_once(spark, f"{parent}/table", make_writer("a", "b"))
    assert (
        read_folder_lines(parent),
        list_committed_names(Storage(spark, str(parent)), str(parent)),
    ) == (["b"], [])
    commit_once(spark, f"{parent}/table", make_writer("c", "d"))
    assert (
        read_folder_lines(parent),
        list_committed_names(Storage(spark, str(parent)), str(parent)),
    ) == (["c", "d"], ["table"])


@pytest.mark.parametrize("move_no", [1, 2, 3, 4])
def test_interrupted_overwrite_never_marks_partial_output_committed(
    spark, tmp_path, move_no
):
    replace_output(spark, str(tmp_path), "table", make_writer("a", "b"))
    with stop_at_move(move_no):
        replace_output(spark, str(tmp_path), "table", make_writer("c", "d"))
    assert not (tmp_path / "table" / COMMIT_MARKER).exists() or read_folder_lines(
        tmp_path
    ) in (["a", "b"], ["c", "d"])
    replace_output(spark, str(tmp_path), "table", make_writer("e", "f"))
    assert read_folder_lines(tmp_path) == ["e", "f"]


@pytest.mark.parametrize("move_no", [1, 2, 3, 4])
def test_interrupted_append_resumes_without_duplicates(spark, tmp_path, move_no):
    append_once(spark, str(tmp_path), "first", make_writer("a"))
    with stop_at_move(move_no):
        append_once(spark, str(tmp_path), "second", make_writer("b", "c"))
    append_once(spark, str(tmp_path), "second", make_writer("b", "c"))
    assert read_folder_lines(tmp_path) == ["a", "b", "c"]
    assert sum_append_metrics(spark, str(tmp_path)) == {"n_lines": 3}


def test_overwrite_keeps_old_output_until_new_output_is_complete(spark, tmp_path):
    replace_output(spark, str(tmp_path), "table", make_writer("old"))
    with pytest.raises(SimulatedInterrupt):
        replace_output(spark, str(tmp_path), "table", make_writer("stop"))
    assert read_folder_lines(tmp_path) == ["old"]
    replace_output(spark, str(tmp_path), "table", make_writer("new"))
    assert (read_folder_lines(tmp_path), read_folder_lines(tmp_path / "_replaced")) == (
        ["new"],
        ["old"],
    )


def test_merge_is_idempotent_across_generations(spark, tmp_path):
    schema = "key int, n bigint"
    table = MergedTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
    )
    assert table.read().isEmpty()
    for load_id in range(5):
        load_df = frame(spark, [(load_id % 2, 1), (2, 10), (2, 10)], schema)
        if load_id == 2:
            for move_no in (1, 3):
                with stop_at_move(move_no):
                    table.merge(str(load_id), load_df)
        assert (
            table.merge(str(load_id), load_df)
            == table.merge(str(load_id), load_df)
            == {"n_rows": 2}
        )
    assert dict(table.read().collect()) == {0: 3, 1: 2, 2: 100}
    assert len(table.read_loads().inputFiles()) == 2


def test_base_compaction_is_deferred_while_loads_are_small(spark, tmp_path):
    schema = "key bigint, n bigint"
    table = MergedTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
    )
    oldest_parts = []
    for load_id, n_keys in enumerate([20_000, 1, 1, 1, 1, 20_000, 1]):
        table.merge(
            str(load_id),
            spark.range(n_keys).selectExpr("xxhash64(id) AS key", "1L AS n"),
        )
        oldest_parts.append(table.parts()[0])
        if load_id == 4:
            assert dict(table.read().groupBy("n").count().collect()) == {
                5: 1,
                1: 19_999,
            }
    assert oldest_parts[2:] == ["00000001/base"] * 4 + ["00000005/base"]
    assert dict(table.read().groupBy("n").count().collect()) == {7: 1, 2: 19_999}


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('"\\,\n\r a#\0\ufeff', repeat=length)
    ]
    flat_df = frame(
        spark,
        [(text, "uri", 1, None, text, None, text, None, text) for text in texts],
        FLAT_TRACK,
    )
    write_flat_csv(flat_df, str(tmp_path / "csv"))
    assert_same_rows(read_flat_csv(spark, str(tmp_path / "csv")), flat_df)


def make_mock_session(master, checkpoint_dir):
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    session.sparkContext.configure_mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    return session


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    scratch_path = new_scratch_path(
        make_mock_session("yarn", "hdfs:///shared/"), "table"
    )
    assert scratch_path.startswith("hdfs:///shared/trackmill/table-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session("yarn", None), "table")


def test_temporary_copy_cleans_up_only_its_own_files(spark):
    unrelated_df = materialize(spark.range(2))
    with temporary_copy(spark, spark.range(3)) as temp_df:
        temp_file = temp_df.inputFiles()[0]
        assert temp_df.count() == 3
    assert not Storage(spark, temp_file).exists(temp_file)
    assert unrelated_df.count() == 2


def test_job_keeps_result_and_cleans_up_only_its_intermediate_tables(spark):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    @keeps_only_result
    def run_job(df):
        (intermediate_df,) = run_concurrently(
            spark, lambda: materialize(df.filter("id > 0"))
        )
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert (run_job(input_df).count(), input_df.count()) == (2, 3)
    assert intermediate_files and not any(
        Storage(spark, file).exists(file) for file in intermediate_files
    )
