"""Reading and writing the study store: one Parquet dataset per table in a folder.

A store folder holds ``projects``, ``patients``, ``treatments`` and ``populations``
as ``<name>.parquet`` datasets, and may hold the landed feed as ``count_feed``.
Every read applies a declared schema, so a job never pays for schema inference
and its output types do not drift with the files.

Loads write versions: all tables of a load go to ``_versions/<version>/`` and the
load commits by writing ``_commits/<version>`` last. A read resolves a table to
the latest committed version that holds it, else to the flat ``<name>.parquet``,
so readers switch from one load's tables to the next all at once.

Merges append instead: a run adds its rows as ``_merges/<table>/run=<run>`` and
commits by writing ``_merges/_ledger/run=<run>`` last. A version names the runs that its
tables contain, and a read adds the rows of all other committed runs, so loads, updates
and merges may overlap in time without losing rows. A run may replace earlier ones: it names
them in ``_merges/_replaced_runs/<run>``, which counts once the run is committed. A run that puts
quarantined rows right lists them in ``_merges/repaired/run=<run>``; they are quarantined no more.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.sources import fs

SCHEMAS: dict[str, str] = {
    "projects": "subject_id string, project string",
    "patients": (
        "patient_id bigint, subject_id string, condition string, age bigint, "
        "sex string, treatment string, response string"
    ),
    "treatments": (
        "treatment_id bigint, subject_id string, sample string, sample_type string, "
        "time_from_treatment_start bigint, b_cell bigint, cd8_t_cell bigint, "
        "cd4_t_cell bigint, nk_cell bigint, monocyte bigint"
    ),
    "populations": "population string, ordinal int, display_name string",
    "count_feed": (
        "src_file string, src_line bigint, received_at timestamp, project string, "
        "subject string, condition string, age string, sex string, treatment string, "
        "response string, sample string, sample_type string, "
        "time_from_treatment_start string, b_cell string, cd8_t_cell string, "
        "cd4_t_cell string, nk_cell string, monocyte string, lab_note string"
    ),
}

STORE_TABLES: tuple[str, ...] = ("projects", "patients", "treatments")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the store folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


VERSIONS = "_versions"
COMMITS = "_commits"
CONTAINED = "_contained_runs"


def current_version(spark: SparkSession, root: str) -> str | None:
    """The latest committed load version of a store, if any (names sort by commit time)."""
    names = fs.committed_children(spark, f"{root.rstrip('/')}/{COMMITS}")
    return names[-1] if names else None


def version_path(root: str, version: str, name: str) -> str:
    return f"{root.rstrip('/')}/{VERSIONS}/{version}/{name}.parquet"


def new_version() -> str:
    """A unique name that sorts by the time it was made."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex}"


def resolve_table(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Location of table ``name`` in the latest committed load that wrote it, and that version (or the flat table and no text)."""
    for version in reversed(fs.committed_children(spark, f"{root.rstrip('/')}/{COMMITS}")):
        path = version_path(root, version, name)
        if fs.exists(spark, path):
            return path, version
    return table_path(root, name), ""


LEDGER = "_ledger"
REPLACED_RUNS = "_replaced_runs"


def merge_folder(root: str) -> str:
    """Where merges into the store itself append their rows."""
    return f"{root.rstrip('/')}/_merges"


def committed_runs(spark: SparkSession, merge: str) -> list[str]:
    """The committed runs of a merge folder that no other one replaces, oldest first."""
    runs = [name.split("=", 1)[1] for name in fs.committed_children(spark, f"{merge}/{LEDGER}")]
    lists = [path for path in fs.list_files(spark, f"{merge}/{REPLACED_RUNS}") if path.rsplit("/", 1)[1] in runs] if runs else []
    replaced = {run for path in lists for run in (fs.read_text(spark, path) or "").split()}
    return [run for run in runs if run not in replaced]


def contained_runs(spark: SparkSession, root: str, version: str) -> set[str]:
    """The merges whose rows are in the tables of a version."""
    return set((fs.read_text(spark, f"{root.rstrip('/')}/{VERSIONS}/{version}/{CONTAINED}") or "").split()) if version else set()


def merged_rows(spark: SparkSession, merge: str, name: str, without: set[str] = frozenset()) -> DataFrame | None:
    """The rows that committed runs appended to table ``name``, but for some runs, if there are others."""
    runs = [run for run in committed_runs(spark, merge) if run not in without]
    if not runs or not fs.exists(spark, f"{merge}/{name}"):
        return None
    return spark.read.parquet(*[f"{merge}/{name}/run={run}" for run in runs])


REPAIRED = "repaired"


def repaired_rows(spark: SparkSession, merge: str, without: set[str] = frozenset()) -> DataFrame | None:
    """The quarantined rows that committed runs have put right, if there are any."""
    runs = set(fs.committed_children(spark, f"{merge}/{REPAIRED}"))
    paths = [f"{merge}/{REPAIRED}/run={run}" for run in committed_runs(spark, merge) if f"run={run}" in runs and run not in without]
    return spark.read.parquet(*paths) if paths else None


def quarantined_rows(spark: SparkSession, merge: str, without: set[str] = frozenset()) -> DataFrame | None:
    """The rows that merges set aside and that no run has put right since, if there were merges."""
    rows, repaired = merged_rows(spark, merge, "quarantine", without), repaired_rows(spark, merge, without)
    if rows is None or repaired is None:
        return rows
    return rows.join(repaired.select("src_file", "src_line").distinct(), ["src_file", "src_line"], "left_anti").select(rows.columns)


def runs_of_files(spark: SparkSession, merge: str, files: DataFrame) -> list[str]:
    """The committed runs all of whose files are in the only column of ``files``."""
    ledger = merged_rows(spark, merge, LEDGER)
    if ledger is None:
        return []
    rows = ledger.select("src_file", F.regexp_extract("_metadata.file_path", "run=([^/]+)", 1).alias("run"))
    known = files.toDF("_known").distinct()
    found = rows.join(known, F.col("src_file") == F.col("_known"), "left").groupBy("run").agg(F.count("*").alias("n"), F.count("_known").alias("known"))
    return [r.run for r in found.where("n = known").collect()]


def read_table(spark: SparkSession, root: str, name: str, without: set[str] = frozenset()) -> DataFrame:
    """Read one store table with its declared schema, as of the latest committed load and all merges that it lacks.

    ``without`` names merges to leave out.
    """
    path, version = resolve_table(spark, root, name)
    stored = spark.read.schema(SCHEMAS[name]).parquet(path)
    merged = merged_rows(spark, merge_folder(root), name, contained_runs(spark, root, version) | without)
    return stored if merged is None else stored.unionByName(merged.select(*stored.columns))


def read_store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three study tables of a store, keyed by name."""
    return {name: read_table(spark, root, name) for name in STORE_TABLES}
