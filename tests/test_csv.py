"""CSV files: each delivered file is read by its own header, and written text reads back unchanged."""

import pandas as pd
from pyspark.sql import functions as F
from cellmix.sources.feed import read_landed_csv, typed_rows


def test_files_with_different_headers(spark, tmp_path):
    # Deliveries made up for the test.
    (tmp_path / "a.csv").write_text("project,subject,b_cell,monocyte\nprj1,s1,1,25\nprj1,s2,2,26\n")
    (tmp_path / "b.csv").write_bytes(b'monocyte,extra,subject,project\r\n35,x,"s,3",prj2\r\n')
    (tmp_path / "c.csv").write_text("subject\n")
    rows = typed_rows(read_landed_csv(spark, str(tmp_path))).orderBy("subject").collect()
    assert [(r.src_file[-5:], r.src_line, r.project, r.subject, r.b_cell, r.monocyte) for r in rows] == [
        ("b.csv", 2, "prj2", "s,3", None, 35), ("a.csv", 2, "prj1", "s1", 1, 25), ("a.csv", 3, "prj1", "s2", 2, 26)]


def test_quoted_line_breaks_read_as_by_pandas(spark, tmp_path):
    # A delivery made up for the test, beside one without such fields.
    text = 'subject,lab_note,sample\ns1,"two\nlines, one ""quoted""",a\ns2,plain,b\ns3,"\n\n",c\n"s,4",,d\n'
    (tmp_path / "a.csv").write_text(text)
    (tmp_path / "b.csv").write_text("sample,subject\ne,s5\n")
    rows = read_landed_csv(spark, str(tmp_path)).orderBy("sample").collect()
    want = [tuple(r) for r in pd.read_csv(tmp_path / "a.csv").fillna("").itertuples(index=False)]
    assert [(r.subject, r.lab_note or "", r.sample) for r in rows] == [*want, ("s5", "", "e")]
    assert [r.src_line for r in rows] == [2, 4, 5, 8, 2]


def test_numbers_with_a_line_break_are_invalid(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/count_feed.parquet").limit(1)
    for text, value in (("12", 12), (" 12.0 ", 12), ("12\n", None), ("12\r", None)):
        assert typed_rows(feed.withColumn("b_cell", F.lit(text))).first().b_cell == value


def test_lines_of_files_read_in_several_blocks(spark, tmp_path):
    # Deliveries made up for the test; blank lines are no rows.
    (tmp_path / "a.csv").write_text("sample,subject\n" + "".join(f"a{i},s\n" for i in range(2, 5000)))
    (tmp_path / "b.csv").write_text("subject,sample\n\n \n" + "".join(f's,"b{i}"\n' for i in range(2, 3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_landed_csv(spark, str(tmp_path)).select("src_file", "src_line", "subject", "sample").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.src_file[-5], r.src_line, r.subject, r.sample) for r in rows) == [
        (f, i, "s", f"{f}{i}") for f, n in (("a", 5000), ("b", 3000)) for i in range(2, n)]


def test_single_line_rows_are_numbered_without_sorting(spark, tmp_path):
    (tmp_path / "a.csv").write_text("sample,subject\na,s\n")
    plan = read_landed_csv(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SortMergeJoin" not in plan
