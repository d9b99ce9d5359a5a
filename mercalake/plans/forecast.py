"""Monthly quantity forecast per product line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercalake.plans.sales import line_month_totals
from mercalake.session import StoredTables

RECENT = 6  # months whose total gives a line's present level


def forecast_quantities(line_month: DataFrame, year: int, month: int, months: int = 3) -> DataFrame:
    """Forecast and actual quantity of every line for `months` months from the first one given.

    A line's total of the last six months is carried forward by the season: what all lines sold in
    the same month of the year before, relative to the same six months of that year. Without
    sales back then every month counts as an average one. Later sales are never looked at.
    """
    first = year * 12 + month - 1
    sales = (line_month.where("str_linha IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL")
             .select("str_linha", (F.col("ano") * 12 + F.col("mes") - 1).alias("at"), F.coalesce("qtd", F.lit(0)).alias("qtd")))
    past = sales.where(F.col("at") < first)

    def total(start: int, end: int):
        return F.coalesce(F.sum(F.when(F.col("at").between(start, end), F.col("qtd"))), F.lit(0))

    ahead = range(first, first + months)
    year_before = {at: at - 12 * ((at - first) // 12 + 1) for at in ahead}
    seasons = past.agg(total(first - 12 - RECENT, first - 13), *(total(at, at) for at in year_before.values())).first()
    share = [sold / seasons[0] if seasons[0] > 0 else 1 / RECENT for sold in seasons[1:]]
    steps = F.array(*(F.struct(F.lit(at).alias("at"), F.lit(float(part)).alias("share")) for at, part in zip(ahead, share)))
    levels = past.groupBy("str_linha").agg(F.greatest(total(first - RECENT, first - 1), F.lit(0)).alias("level"))
    actual = sales.where(F.col("at").between(first, first + months - 1))
    return (levels.select("str_linha", "level", F.explode(steps).alias("step")).select("str_linha", "level", "step.*")
            .join(actual, ["str_linha", "at"], "left")
            .select("str_linha", F.floor(F.col("at") / 12).cast("int").alias("ano"),
                    (F.col("at") % 12 + 1).cast("int").alias("mes"), (F.col("level") * F.col("share")).alias("forecast"),
                    F.coalesce("qtd", F.lit(0)).cast("bigint").alias("actual")))


def forecast_line_sales(spark: SparkSession, tables_dir: str, year: int = 2020, month: int = 10,
                        months: int = 3) -> DataFrame:
    """Forecast each line's monthly quantity for the coming quarter, for stock planning."""
    # The forecast reads the totals several times; the sales behind them are deduplicated once.
    totals = StoredTables(spark, "forecast").store(line_month_totals(spark, tables_dir))
    return forecast_quantities(totals, year, month, months)
