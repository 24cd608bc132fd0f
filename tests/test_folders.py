"""Tables stay whole whenever a job that replaces them fails or stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickerlens.sources import folders, sinks
from tickerlens.sources.folders import live_parts, publish, read_parts, unused_folders
from tickerlens.sources.sinks import drop_table, load_table, materialize, table_folder


def failing(df):
    """Rows of which the last can't be computed."""
    return df.withColumn("id", F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")))


def ids(df):
    return sorted(row["id"] for row in df.collect())


def test_a_failed_load_leaves_the_old_table(spark, workdir):
    path, name = f"{workdir}/table", "tickerlens_kept_table"
    materialize(spark.range(3), path)
    load_table(spark.range(3), name)
    for load in (lambda df: materialize(df, path), lambda df: load_table(df, name)):
        with pytest.raises(Exception, match="stop"):
            load(failing(spark.range(9)))
    assert ids(spark.read.parquet(path)) == ids(spark.table(name)) == [0, 1, 2]
    assert ids(load_table(spark.range(5), name)) == [0, 1, 2, 3, 4]
    assert load_table(spark.range(2).withColumn("more", F.lit("x")), name).columns == ["id", "more"]
    drop_table(spark, name)


@pytest.mark.parametrize("moves", [0, 1])
def test_an_in_place_replacement_can_stop_at_any_rename(spark, workdir, monkeypatch, moves):
    path = f"{workdir}/table"
    materialize(spark.range(3), path)
    left = [moves]

    def stopping(*args):
        if not left[0]:
            raise KeyboardInterrupt
        left[0] -= 1
        folders.move_folder(*args)

    monkeypatch.setattr(sinks, "move_folder", stopping)
    with pytest.raises(KeyboardInterrupt):
        materialize(spark.read.parquet(path).union(spark.range(3, 4)), path)
    monkeypatch.undo()
    assert ids(spark.read.parquet(table_folder(spark, path))) == [0, 1, 2] + [3] * moves
    again = spark.read.parquet(table_folder(spark, path)).union(spark.range(3, 4)).distinct()
    assert ids(materialize(again, path)) == [0, 1, 2, 3]
    assert table_folder(spark, path) == path and table_folder(spark, f"{workdir}/missing") == f"{workdir}/missing"


def test_versions_replace_parts_together(spark, workdir):
    table, schema = f"{workdir}/parts", spark.range(1).schema
    assert read_parts(spark, table, schema).count() == 0
    for name in "abc":
        spark.range(ord(name), ord(name) + 1).write.parquet(f"{table}/{name}")
    publish(spark, table, {"one": "a", "two": "b"})
    publish(spark, table, {"one": "c"})
    assert ids(read_parts(spark, table, schema)) == [98, 99] and ids(read_parts(spark, table, schema, ["two", "no"])) == [98]
    assert unused_folders(spark, table) == ["a"]
    publish(spark, table, {}, dropped={"one": "a", "two": "b"})  # part one lies elsewhere by now
    assert live_parts(spark, table) == {"one": "c"}


def test_writers_of_the_same_version(spark, workdir, monkeypatch):
    table, answers = f"{workdir}/parts", [0, 1]
    publish(spark, table, {"one": "a"})
    known = folders.last_version
    monkeypatch.setattr(folders, "last_version", lambda *args: answers.pop(0) if answers else known(*args))
    publish(spark, table, {"two": "b"})  # sees the table as it was before the first version, then tries again
    assert live_parts(spark, table) == {"one": "a", "two": "b"} and not answers
    with pytest.raises(RuntimeError):
        publish(spark, table, {"one": "c"}, made_from=1)
    assert live_parts(spark, table)["one"] == "a"
