"""Table lifecycle: empty the tables, seed them with generated data, resume a seed.

A seed run appends users, properties, property_images, favorites and
inquiries in that order (parents first), each as one Spark write.  Every
table step is recorded in a small log (``_seed_log``) before and after its
write, so a run that stopped partway can be finished by :func:`resume_seed`
without writing a table twice or skipping one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnis import schema as S
from kinnis.functions.text import DEFAULT_AS_OF
from kinnis.operators.keys import next_id
from kinnis.plans import generate as G
from kinnis.sources.tables import Tables, create_tables, empty_frame, ensure_table, write_table

LOG_SCHEMA = ("run_id string, step int, table_name string, phase string, rows_before bigint, "
              "rows_added bigint, logged_at timestamp_ntz")


def truncate_tables(spark: SparkSession, root: str,
                    names: list[str] = S.TRUNCATE_ORDER) -> DataFrame:
    """Empty the tables children first, keeping their schemas.

    Returns (step, table_name, rows_before, rows_after).  A failure stops the
    job at that table and is raised; later tables keep their rows.  Ids
    restart at 1 afterwards because the stored maximum is gone.
    """
    steps = []
    for step, name in enumerate(names, start=1):
        ensure_table(spark, root, name)
        before = Tables(spark, root)[name].count()
        write_table(empty_frame(spark, name), root, name, mode="overwrite")
        after = Tables(spark, root)[name].count()
        steps.append((step, name, before, after))
    return spark.createDataFrame(
        steps, "step int, table_name string, rows_before bigint, rows_after bigint")


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_seed_log"


def _log(spark: SparkSession, root: str, run_id: str, step: int, name: str, phase: str,
         before: int, added: int | None) -> None:
    row = [(run_id, step, name, phase, before, added, dt.datetime.now().replace(microsecond=0))]
    spark.createDataFrame(row, LOG_SCHEMA).write.mode("append").parquet(_log_path(root))


def read_seed_log(spark: SparkSession, root: str) -> DataFrame:
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(_log_path(root))
    return spark.read.parquet(_log_path(root))


def _seed_table(spark: SparkSession, t: Tables, name: str, n: int, seed: int, as_of,
                indexes: dict[str, G.KeyIndex]) -> int:
    """Generate and append one table; returns the rows added.

    Parent key indexes are built once per run, after their table is final.
    """
    def index(parent: str, key: str) -> G.KeyIndex:
        if parent not in indexes:
            indexes[parent] = G.KeyIndex(t[parent], key)
        return indexes[parent]

    if name == "users":
        rows = G.gen_users(spark, t.users, n, seed, as_of, salt=t.users.count())
    elif name == "properties":
        rows = G.gen_properties(spark, index("users", "user_id"), n, seed, as_of,
                                start=next_id(t.properties, "property_id"),
                                salt=t.properties.count())
    elif name == "property_images":
        rows = G.gen_property_images(spark, index("properties", "property_id"), n, seed,
                                     start=next_id(t.property_images, "img_id"),
                                     salt=t.property_images.count(), stored=t.property_images)
    elif name == "favorites":
        rows = G.gen_favorites(spark, index("users", "user_id"),
                               index("properties", "property_id"), n, seed, as_of,
                               start=next_id(t.favorites, "favorite_id"),
                               salt=t.favorites.count(), stored=t.favorites)
    else:
        rows = G.gen_inquiries(spark, index("users", "user_id"),
                               index("properties", "property_id"), n, seed, as_of,
                               start=next_id(t.inquiries, "inquiry_id"),
                               salt=t.inquiries.count())
    # One write computes the rows; the stored row count (from Parquet
    # metadata) then tells how many were added.
    before = t[name].count()
    write_table(rows, t.root, name, mode="append")
    return t[name].count() - before


def seed_database(spark: SparkSession, root: str, sizes: dict[str, int] | None = None,
                  seed: int = G.DEFAULT_SEED, as_of=DEFAULT_AS_OF, run_id: str | None = None,
                  tables: list[str] | None = None) -> DataFrame:
    """Generate and append the five tables, parents first, to whatever they hold.

    ``sizes`` gives candidate rows per table (default 2,000,000 each);
    ``tables`` restricts the run to some tables (the rest can be finished by
    :func:`resume_seed` under the same ``run_id``).  Returns one row per table
    step: run_id, step, table_name, rows_before, rows_added, rows_after.
    """
    sizes = {name: G.DEFAULT_ROWS for name in S.LOAD_ORDER} | (sizes or {})
    run_id = run_id or uuid.uuid4().hex[:12]
    create_tables(spark, root)
    done = _finished_steps(spark, root, run_id)
    indexes: dict[str, G.KeyIndex] = {}
    for step, name in enumerate(S.LOAD_ORDER, start=1):
        if tables is not None and name not in tables:
            continue
        if name in done:
            continue
        t = Tables(spark, root)
        before = t[name].count()
        _log(spark, root, run_id, step, name, "started", before, None)
        added = _seed_table(spark, t, name, int(sizes[name]), seed, as_of, indexes)
        _log(spark, root, run_id, step, name, "finished", before, added)
    return seed_summary(spark, root, run_id)


def _finished_steps(spark: SparkSession, root: str, run_id: str) -> set[str]:
    """Tables this run already wrote.

    A step logged as started but not finished counts as written when its
    table has grown past the logged row count: the write is one Spark job, so
    it either committed entirely or not at all.
    """
    log = read_seed_log(spark, root).where(F.col("run_id") == run_id)
    steps = log.groupBy("table_name").agg(
        F.max(F.when(F.col("phase") == "finished", 1)).alias("finished"),
        F.max("rows_before").alias("rows_before")).collect()
    done = set()
    for row in steps:
        if row["finished"]:
            done.add(row["table_name"])
        elif Tables(spark, root)[row["table_name"]].count() > row["rows_before"]:
            before = row["rows_before"]
            added = Tables(spark, root)[row["table_name"]].count() - before
            _log(spark, root, run_id, S.LOAD_ORDER.index(row["table_name"]) + 1,
                 row["table_name"], "finished", before, added)
            done.add(row["table_name"])
    return done


def seed_summary(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """One row per finished table step of a run, with the table's current size."""
    log = read_seed_log(spark, root).where(
        (F.col("run_id") == run_id) & (F.col("phase") == "finished"))
    sizes = [(name, Tables(spark, root)[name].count()) for name in S.LOAD_ORDER]
    current = spark.createDataFrame(sizes, "table_name string, rows_after bigint")
    return (log.join(current, "table_name")
            .select("run_id", "step", "table_name", "rows_before", "rows_added", "rows_after"))


def resume_seed(spark: SparkSession, root: str, run_id: str,
                sizes: dict[str, int] | None = None, seed: int = G.DEFAULT_SEED,
                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Finish a seed run that stopped partway: only tables not yet written are seeded."""
    return seed_database(spark, root, sizes, seed, as_of, run_id=run_id)


def reseed_database(spark: SparkSession, root: str, sizes: dict[str, int] | None = None,
                    seed: int = G.DEFAULT_SEED, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Empty all five tables, then seed them again from scratch."""
    truncate_tables(spark, root)
    return seed_database(spark, root, sizes, seed, as_of)
