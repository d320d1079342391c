"""Hand-computed results on small made-up inputs: conflicts, ties, nulls, zero totals and empty tables."""

import datetime as dt
import tempfile

import pytest
from cellmix.plans import baseline, comparison, loading
from cellmix.sources.store import SCHEMAS, read_table, table_path

# A made-up landed file: subject s1 changes project, age, sex and response between
# rows; s3's first response is blank; s5 has an NA token; b2 has a zero total.
EDGE_CSV = """\
prj1,s1,melanoma,50,M,miraclib,yes,a1,PBMC,0,10,20,30,15,25
prj2,s1,melanoma,51,F,miraclib,no,a2,PBMC,7,40,40,60,30,30
prj1,s1,melanoma,50,M,miraclib,yes,a3,PBMC,0,30,20,30,15,5
prj2,s2,melanoma,60,F,miraclib,no,b1,PBMC,0,10,30,30,15,15
prj2,s2,melanoma,60,F,miraclib,no,b2,PBMC,7,0,0,0,0,0
prj1,s3,melanoma,70,M,miraclib,,c1,PBMC,0,20,20,20,20,20
prj1,s3,melanoma,70,M,miraclib,yes,c2,PBMC,7,20,20,20,20,20
prj3,s4,melanoma,40,M,other_drug,yes,d1,OTHER,0,7,23,30,20,20
prj3,s5,control,30,F,none,NA,e1,PBMC,0,20,20,20,20,20
prj3,s6,melanoma,45,M,miraclib,partial,f1,pbmc,0,20,20,20,20,20"""


def feed_rows(csv_text, file="landing/site001/cc_00001.csv"):
    start = dt.datetime(2026, 3, 1)
    rows = []
    for i, line in enumerate(csv_text.splitlines()):
        fields = [f if f != "" else None for f in line.split(",")]
        rows.append((file, i + 2, start + dt.timedelta(seconds=i), *fields, None))
    return rows


def store_with_feed(spark, rows):
    root = tempfile.mkdtemp(prefix="edge-store-")
    spark.createDataFrame(rows, SCHEMAS["count_feed"]).write.parquet(table_path(root, "count_feed"))
    return root


@pytest.fixture(scope="module")
def edge_store(spark):
    feed = store_with_feed(spark, feed_rows(EDGE_CSV))
    out = tempfile.mkdtemp(prefix="edge-loaded-")
    status = {r["table_name"]: (r["rows"], r["violations"], r["status"]) for r in loading.normalize_load(spark, feed, out).collect()}
    assert status == {"projects": (6, 0, "written"), "patients": (6, 0, "written"), "treatments": (10, 0, "written")}
    return out


def test_first_row_wins_and_fill_comes_after(spark, edge_store):
    pat = {r["subject_id"]: r for r in read_table(spark, edge_store, "patients").collect()}
    prj = {r["subject_id"]: r["project"] for r in read_table(spark, edge_store, "projects").collect()}
    assert (prj["s1"], pat["s1"]["age"], pat["s1"]["sex"], pat["s1"]["response"]) == ("prj1", 50, "M", "yes")
    assert pat["s3"]["response"] == "unknown" and pat["s5"]["response"] == "unknown"
    assert pat["s5"]["treatment"] == "none"
    assert sorted(r["patient_id"] for r in pat.values()) == [1, 2, 3, 4, 5, 6]


def test_comparison_and_tie(spark, edge_store):
    got = [tuple(r) for r in comparison.response_comparison(spark, edge_store).collect()]
    assert got == [
        ("b_cell", 20.0, 10.0, 10.0, None, 10.0),
        ("cd8_t_cell", 20.0, 0.0, 30.0, None, -10.0),
        ("cd4_t_cell", 30.0, 0.0, 30.0, None, 0.0),
        ("nk_cell", 15.0, 0.0, 15.0, None, 0.0),
        ("monocyte", 15.0, 10.0, 15.0, None, 0.0),
    ]
    assert [tuple(r) for r in comparison.largest_mean_gap(spark, edge_store).collect()] == [("b_cell", 10.0, 10.0)]


def test_baseline_reports(spark, edge_store):
    assert baseline.baseline_total(spark, edge_store).first()[0] == 4
    assert [tuple(r) for r in baseline.baseline_by_project(spark, edge_store).collect()] == [("prj1", 3), ("prj2", 1)]
    assert [tuple(r) for r in baseline.baseline_by_response(spark, edge_store).collect()] == [("no", 1), ("unknown", 1), ("yes", 1)]
    assert [tuple(r) for r in baseline.baseline_by_sex(spark, edge_store).collect()] == [("F", 1), ("M", 2)]
    assert tuple(baseline.cohort_mean_count(spark, edge_store).first()) == (15.67, 3)
    assert tuple(baseline.cohort_diagnostics(spark, edge_store).first()) == (5, 0, 1, 1)
    labels = dict(tuple(r) for r in baseline.baseline_by_response_labeled(spark, edge_store).collect())
    assert labels == {"Non-responder": 1, "unknown": 1, "Responder": 1}


def test_empty_store(spark):
    root = tempfile.mkdtemp(prefix="empty-store-")
    for name in ("projects", "patients", "treatments"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(root, name))
    rows = comparison.response_comparison(spark, root).collect()
    assert [r["population"] for r in rows] == ["b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"]
    assert all(v is None for r in rows for v in tuple(r)[1:])
    assert comparison.largest_mean_gap(spark, root).count() == 0
    assert baseline.baseline_total(spark, root).first()[0] == 0
    assert tuple(baseline.cohort_mean_count(spark, root).first()) == (None, 0)
    assert tuple(baseline.cohort_diagnostics(spark, root).first()) == (0, None, None, None)


def test_rejected_load_leaves_tables_untouched(spark, edge_store):
    before = sorted(tuple(r) for r in read_table(spark, edge_store, "treatments").collect())
    bad = EDGE_CSV.replace("a1,PBMC,0,10,", "a1,PBMC,0,,")
    feed = store_with_feed(spark, feed_rows(bad))
    status = {r["table_name"]: (r["violations"], r["status"]) for r in loading.normalize_load(spark, feed, edge_store).collect()}
    assert status["treatments"] == (1, "rejected") and status["projects"][1] == "rejected"
    assert sorted(tuple(r) for r in read_table(spark, edge_store, "treatments").collect()) == before


def test_number_parsing(spark):
    rows = feed_rows("prj1,s1,melanoma, 50 ,M,miraclib,yes,a1,PBMC,0,12.0,12.5,1,204,abc\n"
                     "prj1,s2,melanoma,-7,M,miraclib,yes,a2,PBMC,0.00,--,NaN,99999999999999999999,none,0")
    feed = store_with_feed(spark, rows)
    got = {r["subject"]: r for r in loading.feed_typed_read(spark, feed).collect()}
    assert (got["s1"]["age"], got["s1"]["b_cell"], got["s1"]["cd8_t_cell"]) == (50, 12, None)
    assert got["s1"]["invalid"] == ["cd8_t_cell", "monocyte"]
    assert (got["s2"]["age"], got["s2"]["time_from_treatment_start"], got["s2"]["cd8_t_cell"]) == (-7, 0, None)
    assert got["s2"]["invalid"] == ["b_cell", "cd4_t_cell", "nk_cell"]


def test_landed_csv_read_by_header_name(spark):
    import os

    from cellmix.sources.feed import read_landed_csv, typed_rows

    folder = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{folder}/site001")
    # Made-up delivery: columns reordered, an extra column, an NA token and a quoted field.
    with open(f"{folder}/site001/cc_00001.csv", "w") as fh:
        fh.write("subject,project,lab_note,extra,condition,age,sex,treatment,response,sample,sample_type,"
                 "time_from_treatment_start,b_cell,cd8_t_cell,cd4_t_cell,nk_cell,monocyte\n")
        fh.write('s1,prj1,"note, with comma",x,melanoma,50,M,miraclib,NA,a1,PBMC,0,10,20,30,15,25\n')
        fh.write("s2,prj2,,y,melanoma,12.0,F,none,yes,a2,PBMC,7,1,2,3,4,5\n")
    rows = {r["subject"]: r for r in typed_rows(read_landed_csv(spark, folder + "/site001")).collect()}
    assert rows["s1"]["project"] == "prj1" and rows["s1"]["response"] is None and rows["s1"]["b_cell"] == 10
    assert rows["s2"]["age"] == 12 and rows["s2"]["treatment"] == "none"
    assert (rows["s1"]["src_line"], rows["s2"]["src_line"]) == (2, 3)
    assert rows["s1"]["src_file"].endswith("site001/cc_00001.csv")
