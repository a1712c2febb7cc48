"""One warehouse run: raw tables in, a published build of nine outputs out.

The transaction split (fact or quarantine) is computed once and stored in
the shared folder; both outputs and the quality log read it from there.
The quality log is computed from the tables as written, not by rebuilding
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import checks
from ledgerloom.plans.star import STAGED_OUTPUTS, Star, build_dim_branch, build_dim_date, build_dim_product, quarantine_from_routed
from ledgerloom.schemas import STAGING_SCHEMAS
from ledgerloom.sources.csv import read_csv_typed, write_csv
from ledgerloom.sources.raw import RawTables
from ledgerloom.sources.warehouse import BuildStore
from ledgerloom.operators.quality import compare_results
from ledgerloom.session import stored

NINE_OUTPUTS = (*STAGED_OUTPUTS, "data_quality_log")


def materialize_split(star: Star) -> Star:
    """Store the routed transactions so the fact and the quarantine share one pass."""
    routed = stored(star.routed_transactions, "routed")
    star.__dict__.update(routed_transactions=routed, quarantine_transactions=quarantine_from_routed(routed))
    return star


def staged_outputs(star: Star) -> dict[str, DataFrame]:
    """The nine staging outputs of one run, in publication order."""
    out = dict(star.tables())
    out["data_quality_log"] = checks.quality_log(star)
    return out


def build_warehouse(spark: SparkSession, raw: RawTables, root: str) -> tuple[str, DataFrame]:
    """Build, write and publish the nine outputs; return (build id, row counts).

    Each table is computed once: what comes later reads it as it was written.
    """
    store = BuildStore(spark, root)
    build_id = store.new_build_id()
    star = Star(raw)

    def write(name: str, table: DataFrame) -> None:
        store.write_table(build_id, name, table)
        star.__dict__[name] = store.read(name, build_id)

    write("dim_branch", build_dim_branch(raw.branches))
    write("dim_product", build_dim_product(raw.products))
    write("dim_date", build_dim_date(raw.transactions, raw.loan_applications))
    write("dim_customer", star.dim_customer)
    write("dim_account", star.dim_account)
    materialize_split(star)
    for name in ("fact_transactions", "fact_loan_applications", "quarantine_transactions"):
        write(name, getattr(star, name))
    store.write_table(build_id, "data_quality_log", checks.quality_log(star))
    store.publish(build_id, list(NINE_OUTPUTS))
    parts = [store.read(n, build_id).agg(F.lit(n).alias("table_name"), F.count("*").alias("n_rows"))
             for n in NINE_OUTPUTS]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return build_id, counts


def csv_roundtrip(spark: SparkSession, outputs: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each output as a headered CSV folder, read it back typed, and
    report rows read and whether the content survived unchanged.

    ``root`` must be a folder this run owns: each table's folder under it is
    replaced if it exists.
    """
    parts = []
    for name, df in outputs.items():
        path = f"{root.rstrip('/')}/{name}"
        write_csv(df, path, mode="overwrite")
        back = read_csv_typed(spark, path, STAGING_SCHEMAS[name])
        n = back.agg(F.count("*").alias("n_rows"))
        diffs = compare_results(df.select(*back.columns), back).agg(F.count("*").alias("_d"))
        both = n.unionByName(diffs, allowMissingColumns=True).agg(
            F.max("n_rows").alias("n_rows"), F.max("_d").alias("_d"))
        parts.append(both.select(F.lit(name).alias("table_name"), "n_rows",
                                 (F.col("_d") == 0).alias("same_content")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB): the row counts a build, a load and a CSV round trip report.

def _count_sql(tables, extra: str = "") -> str:
    from ledgerloom.plans.star import STAR_CTES_SQL
    parts = [f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows{extra} FROM {t}" for t in tables]
    return STAR_CTES_SQL + " UNION ALL ".join(parts)


_STAR_SEVEN = ("dim_customer", "dim_branch", "dim_product", "dim_account", "dim_date", "fact_transactions",
               "fact_loan_applications")

BUILD_COUNTS_SQL = (_count_sql((*_STAR_SEVEN, "quarantine_transactions"))
                    + " UNION ALL SELECT 'data_quality_log', 11::BIGINT")
LOAD_COUNTS_SQL = _count_sql(_STAR_SEVEN)
CSV_ROUNDTRIP_SQL = (_count_sql((*_STAR_SEVEN, "quarantine_transactions"), ", true AS same_content")
                     + " UNION ALL SELECT 'data_quality_log', 11::BIGINT, true")
