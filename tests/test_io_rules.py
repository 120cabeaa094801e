from datetime import datetime, timezone

import pytest

from kgframe.functions.terms import TRIPLE_COLUMNS
from kgframe.operators import stats
from kgframe.plans import text_jobs
from kgframe.session import join_path
from kgframe.sinks.files import run_folder, write_avro, write_parquet, write_run
from kgframe.operators.notifications import json_line_summary
from kgframe.sources.files import read_avro, read_json, read_parquet
from kgframe.sources.text import read_numbered_lines
from kgframe.sources.xml import read_xml


def test_join_path_uses_single_slashes():
    assert join_path("/base/", "/KPIs/", "1W") == "/base/KPIs/1W"
    assert join_path("/base", "out") == "/base/out"
    assert join_path("file:///tmp/x/", "out") == "file:///tmp/x/out"
    ts = datetime(2026, 4, 1, 6, 30, tzinfo=timezone.utc)
    assert run_folder("/base/", "KPIs", "1W", ts) == "/base/KPIs/1W/20260401/063000"
    assert run_folder("/base", None, "1D", ts) == "/base/1D/20260401/063000"


def test_save_modes(spark, tmp_folder):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    path = tmp_folder + "/t"
    write_parquet(df, path, "error")
    with pytest.raises(Exception):
        write_parquet(df, path, "error")
    write_parquet(df.limit(1), path, "ignore")
    assert read_parquet(spark, path).count() == 2
    write_parquet(df, path, "append")
    assert read_parquet(spark, path).count() == 4
    write_parquet(df.limit(1), path, "overwrite")
    assert read_parquet(spark, path).count() == 1
    with pytest.raises(ValueError):
        write_parquet(df, path, "upsert")


def test_unmatched_row_tag_gives_no_rows(spark, tmp_folder):
    with open(tmp_folder + "/c.xml", "w") as fh:
        fh.write("<catalog><book id='1'><title>t</title></book></catalog>")
    assert read_xml(spark, tmp_folder + "/c.xml", "book").count() == 1
    assert read_xml(spark, tmp_folder + "/c.xml", "Description").count() == 0


def test_empty_graph_statistics(spark):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in TRIPLE_COLUMNS))
    assert tuple(stats.graph_stats(empty).collect()[0]) == (0, 0, 0, 0, 0)


def test_token_job_overwrites_and_fails_loudly(spark, tmp_folder):
    with open(tmp_folder + "/a.txt", "w") as fh:
        fh.write("one two\n\n  \nthree\r\nfour  five \n")
    out = tmp_folder + "/run/"
    first = sorted(r.word for r in text_jobs.token_job(spark, tmp_folder + "/a.txt", out).collect())
    second = sorted(r.word for r in text_jobs.token_job(spark, tmp_folder + "/a.txt", out).collect())
    assert first == second == sorted(["one", "two", "", "three", "four", "", "five"])
    with pytest.raises(Exception):
        text_jobs.token_job(spark, tmp_folder + "/missing.txt", out)


def test_line_numbers_across_file_blocks(spark, tmp_folder):
    lines = [f"line {i} " + "x" * (i % 37) for i in range(20000)]
    with open(tmp_folder + "/big.txt", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(tmp_folder + "/small.txt", "w") as fh:
        fh.write("a\nb\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_numbered_lines(spark, tmp_folder)
        assert df.rdd.getNumPartitions() > 10
        got = {(r.file_name, r.line_no): r.value for r in df.collect()}
        assert "Exchange hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()
        spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
        with pytest.raises(Exception, match="cut into other blocks"):
            df.select("*").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("big.txt", i + 1): v for i, v in enumerate(lines)}
    want.update({("small.txt", 1): "a", ("small.txt", 2): "b"})
    assert got == want


def test_runs_write_sibling_folders(spark, tmp_folder):
    first = spark.createDataFrame([(1,), (2,)], "k int")
    second = spark.createDataFrame([(3,)], "k int")
    a = write_run(first, tmp_folder + "/", "KPIs", "1W", datetime(2026, 4, 1, 6, 30, tzinfo=timezone.utc))
    b = write_run(second, tmp_folder, "KPIs", "1W", datetime(2026, 4, 1, 7, 0, tzinfo=timezone.utc))
    assert a == tmp_folder + "/KPIs/1W/20260401/063000" and b == tmp_folder + "/KPIs/1W/20260401/070000"
    assert sorted(r.k for r in read_parquet(spark, a).collect()) == [1, 2]
    assert [r.k for r in read_parquet(spark, b).collect()] == [3]


def test_avro_overwrite_and_append(spark, tmp_folder):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    path = tmp_folder + "/avro"
    write_avro(df, path, "overwrite")
    write_avro(df, path, "overwrite")
    write_avro(df, path, "append")
    assert sorted(map(tuple, read_avro(spark, path).collect()), key=repr) == sorted([(1, "a"), (2, None)] * 2, key=repr)


def test_json_lines_as_variants(spark, tmp_folder):
    # JSON lines made up for the test: valid, extra fields, wrong types, truncated and not an object.
    lines = [
        '{"imei":"1","metric":"m","data":[{},{}]}',
        '{"metric":"m","fw":2, "imei":"2","data":[]}',
        '{"imei":3,"metric":null,"data":{}}',
        '{"imei":"4","metric":"m","data":[1',
        '[1, 2]',
    ]
    with open(tmp_folder + "/m.jsonl", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted(map(tuple, json_line_summary(read_json(spark, tmp_folder, variant_column="v"), "v").collect()), key=repr)
    assert got == sorted([("1", "m", 2), ("2", "m", 0), (None, None, None), (None, None, None), (None, None, None)], key=repr)
