"""Named jobs that check table ``accounts`` against its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators import tables as tb
from logflow.plans.changelog import restore_accounts
from logflow.session import run_folder
from logflow.sources.tables import read_table

TABLE = "accounts"


def _schema(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "schema_columns")


def choose_key(spark: SparkSession, folder: str) -> DataFrame:
    candidates = tb.key_candidates(_schema(spark, folder), TABLE)
    return tb.choose_key(read_table(spark, folder, "account_snapshot"), candidates)


def write_key_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Store accounts ordered by the chosen key; returns the stored table."""
    chosen = choose_key(spark, folder).filter("chosen").select("column_name").collect()
    if not chosen:
        raise ValueError("no candidate key is non-null and unique; nothing to order by")
    out = run_folder(spark, "accounts-by-key") + "/accounts"
    tb.write_key_ordered(read_table(spark, folder, "account_snapshot"), chosen[0][0], out)
    return spark.read.parquet(out)


def export(rows: DataFrame, schema_columns: DataFrame, table: str, key: str, out: str) -> DataFrame:
    """Store the rows that the declared schema allows in ``<out>/exported`` and return them; the others go to ``<out>/rejected``.

    Exported rows are in order of the first unique index without nulls and repeats
    among them, or of ``key``.  A rejected row stands once for each ``column_name`` and
    ``reason``.
    """
    spark = rows.sparkSession
    rows.withColumn("_problems", tb.schema_problems(rows, schema_columns, table)).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.select(*rows.columns, F.inline("_problems")).write.parquet(f"{out}/rejected")
    allowed = checked.where(F.size("_problems") == 0).drop("_problems")
    candidates = [c for c in tb.key_candidates(schema_columns, table) if c[1] in rows.columns]
    chosen = tb.choose_key(allowed, candidates).where("chosen").first()
    tb.write_key_ordered(allowed, chosen.column_name if chosen else key, f"{out}/exported")
    return spark.read.parquet(f"{out}/exported")


def account_export(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts restored to the cut-off, without the rows that their schema forbids."""
    return export(restore_accounts(spark, folder), _schema(spark, folder), TABLE, "id", run_folder(spark, "account-export"))


def audit_string_widths(spark: SparkSession, folder: str) -> DataFrame:
    widths = tb.string_columns(_schema(spark, folder), TABLE)
    return tb.audit_string_widths(read_table(spark, folder, "account_snapshot"), widths)


def width_violations(spark: SparkSession, folder: str) -> DataFrame:
    widths = tb.string_columns(_schema(spark, folder), TABLE)
    return tb.width_violations(read_table(spark, folder, "account_snapshot"), "id", widths)
