"""The sixteen core analyses, straight from raw text exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import field
from ledgerlens.operators import drop_header, filter_field_count
from ledgerlens.plans.loads import ANALYSES
from ledgerlens.session import scratch_dir
from ledgerlens.sources import read_scam_text
from ledgerlens.sources.lines import HEADER, WIDTH, line_integer, project_fields, read_text_places, with_fields

#: Where the fields that the analyses need stand in a line.
PLACES = {
    "transactions": {"from_address": 2, "to_address": 3, "value": 4, "gas_price": 6, "block_ts": 7},
    "contracts": {"address": 1, "block_number": 4},
    "blocks": {"block_number": 1, "miner": 3, "difficulty": 4, "size": 5, "gas_used": 7, "block_ts": 8},
}
NUMBERS = {"gas_price", "block_ts", "difficulty", "size", "gas_used"}

RESULT = "rank int, key string, total decimal(38,0), mean double"


def _typed(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """The fields that the analyses need from one folder of text files; block numbers stay text."""
    lines = filter_field_count(with_fields(read_text_places(spark, f"{folder}/{kind}")), WIDTH[kind])
    rows = drop_header(lines, field("fields", 1), HEADER[kind]).select(*project_fields("fields", PLACES[kind]))
    return rows.withColumns({c: line_integer(F.col(c)) for c in rows.columns if c in NUMBERS})


def _result_rows(result: DataFrame) -> DataFrame:
    """Any core result as (rank, key, total, mean), in its own order.

    Each has at most a row per month or status, or the first ten of a ranking.
    """
    value = result.columns[-1]
    is_mean = dict(result.dtypes)[value] == "double"
    key = "status" if "status" in result.columns else result.columns[0]
    order: list[Column] = [F.desc(value), F.asc_nulls_first(key)]
    if key == "month":
        order = [F.substring(key, 4, 4), F.substring(key, 1, 2)]
    total, mean = (F.lit(None), F.col(value)) if is_mean else (F.col(value), F.lit(None))
    return result.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), F.col(key).alias("key"),
                         total.cast("decimal(38,0)").alias("total"), mean.cast("double").alias("mean"))


def core_analyses_from_text(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Run the sixteen core analyses on text exports and write each to ``target/<name>``.

    ``folder`` holds ``transactions``, ``contracts``, ``blocks`` and ``scams``, each with
    text files of any size.  Every file is parsed once; the fields in use are kept as
    Parquet under ``target/_fields`` and feed all analyses.  A rerun replaces all outputs.
    Returns (analysis, rank, key, total, mean), ``rank`` counting the rows of each analysis.
    """
    parsed = {kind: _typed(spark, folder, kind) for kind in PLACES}
    parsed["scams"] = read_scam_text(spark, f"{folder}/scams")
    for kind, rows in parsed.items():
        path = f"{target}/_fields/{kind}"
        rows.write.mode("overwrite").parquet(path)
        parsed[kind] = spark.read.schema(rows.schema).parquet(path)
    tables = {"tx": parsed["transactions"], "contracts": parsed["contracts"], "blocks": parsed["blocks"],
              "scams": parsed["scams"]}
    results = []
    for name, build in ANALYSES.items():
        _result_rows(build(tables)).write.mode("overwrite").parquet(f"{target}/{name}")
        results.append(spark.read.schema(RESULT).parquet(f"{target}/{name}").select(F.lit(name).alias("analysis"), "*"))
    return reduce(DataFrame.union, results)


def core_analyses_from_text_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Run the sixteen core analyses on a folder of text exports."""
    return core_analyses_from_text(spark, tables_dir, target or scratch_dir(spark, "text_analyses"))
