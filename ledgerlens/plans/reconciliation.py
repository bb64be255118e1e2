"""Does the loaded ledger hold exactly what its text exports say?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import field
from ledgerlens.operators import drop_header, filter_field_count
from ledgerlens.session import scratch_dir
from ledgerlens.sources import read_blocks, read_contracts, read_table, read_transactions
from ledgerlens.sources.lines import HEADER, WIDTH, of_kind, with_fields

#: The columns of each table in the order of its export, and the field that holds the block.
EXPORTED = {
    "transactions": (["block_number", "from_address", "to_address", "value", "gas", "gas_price", "block_ts"], 1),
    "contracts": (["address", "is_erc20", "is_erc721", "block_number", "block_ts"], 4),
    "blocks": (["block_number", "block_hash", "miner", "difficulty", "size", "gas_limit", "gas_used", "block_ts",
                "tx_count"], 1),
}
KEY = ["dataset", "block_number"]


def _as_exported(table: DataFrame, column: str) -> Column:
    """A value as the export writes it."""
    text = F.col(column).cast("string")
    return F.coalesce(F.initcap(text) if dict(table.dtypes)[column] == "boolean" else text, F.lit(""))


def export_reconciliation(lines: DataFrame, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Compare export lines with the typed rows loaded from them, block by block.

    A line matches one row with the same fields, so a repeated line needs as many rows.
    Lines and rows without a match go to ``folder/unmatched``, each once, with the numbers
    missing and extra.  Returns a row for each block that the exports name.
    """
    sides = []
    for kind, (columns, block) in EXPORTED.items():
        exported = filter_field_count(with_fields(of_kind(lines, kind)), WIDTH[kind])
        exported = drop_header(exported, field("fields", 1), HEADER[kind]).select("fields")
        loaded = tables[kind].select(F.array(*[_as_exported(tables[kind], c) for c in columns]).alias("fields"))
        sides += [rows.select(F.lit(kind).alias("dataset"), field("fields", block).alias("block_number"), "fields",
                              F.lit(in_text).alias("in_text")) for rows, in_text in ((exported, 1), (loaded, 0))]
    both = reduce(DataFrame.union, sides)
    surplus = F.sum(2 * F.col("in_text") - 1)
    unmatched = both.groupBy(*KEY, "fields").agg(
        F.greatest(surplus, F.lit(0)).alias("missing"), F.greatest(-surplus, F.lit(0)).alias("extra")).where(
        "missing + extra > 0")
    unmatched.write.mode("overwrite").parquet(f"{folder}/unmatched")
    differing = lines.sparkSession.read.schema(unmatched.schema).parquet(f"{folder}/unmatched").groupBy(*KEY).agg(
        F.sum("missing").alias("missing_rows"), F.sum("extra").alias("extra_rows"))
    # Only the block numbers are read for these counts; whole rows are shuffled once, above.
    counts = both.groupBy(*KEY).agg(F.sum("in_text").alias("text_lines"), F.sum(1 - F.col("in_text")).alias("table_rows"))
    return counts.where("text_lines > 0").join(differing, KEY, "left").select(
        *KEY, "text_lines", "table_rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("missing_rows", "extra_rows")])


def export_reconciliation_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    tables = {"transactions": read_transactions(spark, tables_dir), "contracts": read_contracts(spark, tables_dir),
              "blocks": read_blocks(spark, tables_dir)}
    return export_reconciliation(read_table(spark, tables_dir, "ledger_text"), tables,
                                 target or scratch_dir(spark, "reconciliation"))
