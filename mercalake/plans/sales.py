"""Sales: bronze merge, silver typing and deduplication, gold summaries and rankings.

DataFrame functions (`bronze_sales_rows`, `silver_sales`, `sum_quantity`, ...) hold the
logic; the functions named after a query take `(spark, tables_dir)`, read the landed
sales, run the stage, write its table and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from mercalake import schemas
from mercalake.functions import composite_key, lenient_date, lenient_int, strip_spaces
from mercalake.operators import first_batch_rows, insert_missing, rank_within
from mercalake.operators.packed import rank_then_int, smallest_first, unpacked
from mercalake.plans.inputs import input_table
from mercalake.session import StoredTables, fresh_workspace
from mercalake.sources.tables import Lakehouse

RAW_KEY = ["ID_MARCA", "MARCA", "ID_LINHA", "LINHA", "DATA_VENDA"]
BRONZE_KEY = RAW_KEY + ["arquivo_origem"]
LANDED_COLUMNS = schemas.LANDED_SALES.fieldNames()
SILVER_COLUMNS = schemas.SILVER_SALES.fieldNames()
DIMENSION_COLUMNS = ["chave", "int_marca", "str_marca", "int_linha", "str_linha"]
# Silver sales are stored one folder per sale year, so period queries read only their years.
SILVER_PARTITIONS = ["ano"]

# Gold summaries: table name and grouping columns; each sums int_qtd_venda into qtd.
SUMMARIES = {
    "tabela1_ano_mes": ["ano", "mes"],
    "tabela2_marca_linha": ["str_marca", "str_linha"],
    "tabela3_marca_ano_mes": ["str_marca", "ano", "mes"],
    "tabela4_linha_ano_mes": ["str_linha", "ano", "mes"],
}


def lake_for(spark: SparkSession, lake: Lakehouse | None, label: str) -> Lakehouse:
    """The given lakehouse, or a new one under the session's shared folder."""
    return lake if lake is not None else Lakehouse(spark, fresh_workspace(spark, label))


# ---------------------------------------------------------------- bronze


def bronze_sales_rows(landed: DataFrame) -> DataFrame:
    """Bronze after merging every batch of `landed` in ascending load time.

    A batch is one (file, load time). It inserts the rows whose key (raw sale plus file,
    exact text, null equal to null) no stored row has; quantity is not in the key, so a
    later quantity for a stored key is dropped. Hence a row is kept exactly when no
    earlier batch holds its key. Files loaded once pass without a shuffle.
    """
    once, again = by_repeated_loads(landed)
    return once.unionByName(first_batch_rows(again, BRONZE_KEY, "data_carga"))


def by_repeated_loads(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed rows with a load time: those of files loaded once, and those of files loaded several times."""
    rows = landed.select(*LANDED_COLUMNS).where("data_carga IS NOT NULL")
    # Stored first, so that Spark knows its real size when it plans the joins.
    again = StoredTables(landed.sparkSession, "files-loaded-again").store(files_loaded_again(rows, None))
    same_file = F.col("arquivo_origem").eqNullSafe(F.col("file"))
    return rows.join(again, same_file, "left_anti"), rows.join(again, same_file, "left_semi")


def files_loaded_again(batches: DataFrame, stored: DataFrame | None) -> DataFrame:
    """(file) of `batches` with several load times there, or with rows in `stored`."""
    loads = batches.groupBy("arquivo_origem").agg((F.min("data_carga") < F.max("data_carga")).alias("_again"))
    if stored is not None:
        known = stored.select(F.col("arquivo_origem").alias("_known"), F.lit(True).alias("_stored")).distinct()
        loads = (loads.join(known, F.col("arquivo_origem").eqNullSafe(F.col("_known")), "left")
                 .withColumn("_again", F.col("_again") | F.coalesce("_stored", F.lit(False))))
    return loads.where("_again").select(F.col("arquivo_origem").alias("file"))


def merge_bronze_sales(lake: Lakehouse, batches: DataFrame, once: str | None = None) -> DataFrame:
    """Insert-only merge of one or more load batches into bronze `vendas`.

    Creates the table from the first run. Rerunning a merged batch adds nothing, because
    every one of its keys is already stored. The key holds the file, so only files that are
    loaded again are compared, with stored rows of the same files; all others pass without
    a shuffle. Returns the inserted rows.

    A stream may bring one load in several pieces. With a label `once` that names the piece, rows are
    compared with earlier loads only, not with the load's other pieces, and a piece is added once.
    """
    if once is not None and lake.appended("bronze", "vendas", once):
        return lake.read("bronze", "vendas").limit(0)
    batches = batches.select(*LANDED_COLUMNS).where("data_carga IS NOT NULL")
    stored = lake.read("bronze", "vendas")
    # Stored first, so that Spark knows its real size when it plans the joins.
    again = StoredTables(lake.spark, "files-loaded-again").store(files_loaded_again(batches, stored))

    def of_files(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(again, F.col("arquivo_origem").eqNullSafe(F.col("file")), how)

    known = None if stored is None else of_files(stored, "left_semi").select(*LANDED_COLUMNS)
    repeated = first_batch_rows(of_files(batches, "left_semi"), BRONZE_KEY, "data_carga")
    if once is None or known is None:
        compared = insert_missing(known, repeated, BRONZE_KEY)
    else:
        # Stored rows take part as the loads they came with; what was not stored yet is new.
        both = known.withColumn("_new", F.lit(False)).unionByName(repeated.withColumn("_new", F.lit(True)))
        compared = first_batch_rows(both, BRONZE_KEY, "data_carga").where("_new").drop("_new")
    new_rows = of_files(batches, "left_anti").unionByName(compared)
    lake.append(new_rows, "bronze", "vendas", once)
    return new_rows


# ---------------------------------------------------------------- silver


def numbered_loads(rows: DataFrame) -> DataFrame:
    """(load, file, loaded, again): every load of a file with its place in time, stored.

    Loads of one time are in the order of their file names. `again` is null for files loaded once; for
    the others it is the same number for all their loads. There are far fewer loads than sales.
    """
    loads = rows.select(F.col("arquivo_origem").alias("file"), F.col("data_carga").alias("loaded")).distinct()
    in_time = Window.orderBy(F.col("loaded").asc_nulls_first(), F.col("file").asc_nulls_first())
    of_file = Window.partitionBy("file")
    numbered = loads.select(F.row_number().over(in_time).alias("load"), "file", "loaded")
    again = F.when(F.count(F.lit(1)).over(of_file) > 1, F.min("load").over(of_file))
    return StoredTables(rows.sparkSession, "sales-loads").store(numbered.withColumn("again", again))


def first_file_loads(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Raw key, and load number and typed quantity as one code, of the rows that count: per file a sale's first load.

    That is the bronze rule, so landed rows and bronze rows give the same. The greatest code of a sale is its
    latest load with the greatest quantity there. Only rows of files loaded several times are compared.
    """
    placed = rows.join(F.broadcast(loads), F.col("arquivo_origem").eqNullSafe(F.col("file"))
                       & F.col("data_carga").eqNullSafe(F.col("loaded")))
    dated = F.col("loaded").isNotNull()
    code = rank_then_int(F.col("load"), F.when(dated, lenient_int(F.col("QTD_VENDA"))))
    once = placed.where("again IS NULL").select(*RAW_KEY, code.alias("code"))
    # A load without a time counts only where the file has no other.
    first = F.coalesce(smallest_first(F.min(F.when(dated, smallest_first(code)))), F.max(code))
    several = placed.where("again IS NOT NULL").groupBy(*RAW_KEY, "again").agg(first.alias("code"))
    return once.unionByName(several.drop("again"))


def with_load(coded: DataFrame, loads: DataFrame, code: str = "code") -> DataFrame:
    """`arquivo_origem`, `data_carga` and `int_qtd_venda` in place of a code of load and quantity."""
    load, quantity = unpacked(F.col(code))
    return (coded.withColumn("int_qtd_venda", quantity).withColumn("_load", load).drop(code)
            .join(F.broadcast(loads.select(F.col("load").alias("_load"), F.col("file").alias("arquivo_origem"),
                                           F.col("loaded").alias("data_carga"))), "_load", "left").drop("_load"))


def latest_raw_sales(rows: DataFrame) -> DataFrame:
    """One row per raw sale (raw key, exact text, null equal to null) from its latest load.

    Per raw key and file only the file's first load counts; among those the latest load wins,
    then the greatest file name, then the greatest typed quantity (nulls last). Two sales of
    one brand, line and day are duplicates: one is kept, not summed. Returns the raw key,
    `arquivo_origem`, `data_carga` and `int_qtd_venda` of the kept row.
    """
    loads = numbered_loads(rows)
    return with_load(first_file_loads(rows, loads).groupBy(*RAW_KEY).agg(F.max("code").alias("code")), loads)


def type_sales(raw: DataFrame) -> DataFrame:
    """Silver columns from raw text: lenient integers and dates, names trimmed of spaces."""
    brand = strip_spaces(F.col("MARCA"))
    line = strip_spaces(F.col("LINHA"))
    day = lenient_date(F.col("DATA_VENDA"))
    return raw.select(
        composite_key(brand, line).alias("chave"),
        lenient_int(F.col("ID_MARCA")).alias("int_marca"),
        brand.alias("str_marca"),
        lenient_int(F.col("ID_LINHA")).alias("int_linha"),
        line.alias("str_linha"),
        F.year(day).alias("ano"),
        F.month(day).alias("mes"),
        day.alias("dt_venda"),
        F.col("int_qtd_venda"),
        F.col("data_carga"),
    )


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Typed, trimmed, deduplicated sales. Raw keys that clean to equal values all stay."""
    return type_sales(latest_raw_sales(bronze))


def typed_keys(rows: DataFrame, keys: list[str] = RAW_KEY) -> DataFrame:
    """Silver rows without quantity and load time, from landed or bronze rows; keys left out are null.

    Silver keeps one row of every raw sale, so no loads need comparing to know the sales' names.
    """
    others = {name: "string" for name in RAW_KEY if name not in keys} | {"int_qtd_venda": "int", "data_carga": "timestamp"}
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in others.items()]
    return type_sales(rows.select(*keys).distinct().select("*", *missing))


def silver_sales_from_landed(landed: DataFrame) -> DataFrame:
    """Silver straight from landed batches: the bronze rule is applied inside the dedup."""
    return silver_sales(landed)


# ---------------------------------------------------------------- gold


def sum_quantity(sales: DataFrame, keys: list[str], measure: str = "int_qtd_venda") -> DataFrame:
    """Total quantity per group; null keys form a group and all-null groups sum to null."""
    return sales.groupBy(*keys).agg(F.sum(measure).cast("bigint").alias("qtd")).select(*keys, "qtd")


def summaries(silver: DataFrame) -> dict[str, DataFrame]:
    """The four gold summaries, derived from one brand, line, year and month total.

    Sums of partial sums equal the direct sums (null only when every value is null), so
    silver is aggregated once and the four results come from that small table.
    """
    base = sum_quantity(silver, ["str_marca", "str_linha", "ano", "mes"]).persist()
    return {name: sum_quantity(base, keys, "qtd") for name, keys in SUMMARIES.items()}


def brand_line_dimension_rows(silver: DataFrame) -> DataFrame:
    """Distinct key, ids and names; a name carried with two ids gives two rows."""
    return silver.select(*DIMENSION_COLUMNS).distinct()


def landed_dimension(landed: DataFrame) -> DataFrame:
    """The brand and product-line dimension of the silver sales made from landed or bronze rows."""
    return brand_line_dimension_rows(typed_keys(landed, RAW_KEY[:4]))


def sales_fact_rows(silver: DataFrame) -> DataFrame:
    """Silver without exact repeats over all ten columns, load time included."""
    return silver.select(*SILVER_COLUMNS).distinct()


def line_order() -> list[Column]:
    """Best first: highest total (null last), then line name by code point (null last)."""
    return [F.col("qtd").desc_nulls_last(), F.col("str_linha").asc_nulls_last()]


def rank_lines(line_month: DataFrame) -> DataFrame:
    """Position of each line within its year and month (null year or month its own group)."""
    ranked = rank_within(line_month, ["ano", "mes"], line_order(), "rank")
    return ranked.select("str_linha", "ano", "mes", "qtd", F.col("rank").cast("int"))


def best_lines(line_month: DataFrame, year: int | None = None,
               month: int | None = None) -> DataFrame:
    """The best-selling line of every month, or of one month; a month without sales has no row."""
    rows = line_month.where(F.col("ano").isNotNull() & F.col("mes").isNotNull()
                            & F.col("str_linha").isNotNull())
    if year is not None:
        rows = rows.where(F.col("ano") == year)
    if month is not None:
        rows = rows.where(F.col("mes") == month)
    ranked = rank_within(rows, ["ano", "mes"], line_order(), "_pos")
    return ranked.where(F.col("_pos") == 1).select("ano", "mes", "str_linha", "qtd")


def refresh_gold_sales(lake: Lakehouse) -> DataFrame | None:
    """Overwrite the six gold sales tables from silver and report what each holds.

    Returns None (and writes nothing) when silver is missing or empty.
    """
    silver = lake.read_non_empty("silver", "vendas")
    return None if silver is None else write_gold_sales(lake, silver)


def write_gold_sales(lake: Lakehouse, silver: DataFrame) -> DataFrame:
    """Overwrite the six gold sales tables from `silver` and report rows and totals of each."""
    report = []
    for name, table in summaries(silver).items():
        lake.overwrite(table, "gold", name)
        report.append((name, "qtd"))
    lake.overwrite(brand_line_dimension_rows(silver), "gold", "marca_linha", replace_schema=True)
    report.append(("marca_linha", None))
    lake.overwrite(sales_fact_rows(silver), "gold", "vendas")
    report.append(("vendas", "int_qtd_venda"))
    parts = []
    for name, measure in report:
        stored = lake.read("gold", name)
        total = F.sum(measure).cast("bigint") if measure else F.lit(None).cast("bigint")
        parts.append(stored.agg(F.lit(name).alias("table_name"),
                                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                                total.alias("qtd_total")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# ---------------------------------------------------------------- queries


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_table(spark, tables_dir, "landed_sales")


def bronze_sales_load(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Merge every landed batch into bronze `vendas` and return the stored rows."""
    lake = lake_for(spark, lake, "bronze-sales")
    merge_bronze_sales(lake, _landed(spark, tables_dir))
    return lake.read("bronze", "vendas")


def silver_sales_refresh(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Type and deduplicate bronze sales into silver `vendas` and return the stored rows.

    Without any sales the stored table stays as it is.
    """
    lake = lake_for(spark, lake, "silver-sales")
    _store_silver(lake, _landed(spark, tables_dir))
    return lake.read_or_empty("silver", "vendas", schemas.SILVER_SALES).select(*SILVER_COLUMNS)


def _store_silver(lake: Lakehouse, landed: DataFrame) -> bool:
    """Overwrite silver `vendas`; False, and nothing written, when there are no landed sales."""
    if landed.isEmpty():
        return False
    lake.overwrite(silver_sales_from_landed(landed), "silver", "vendas", partition_by=SILVER_PARTITIONS)
    return True


def _gold_summary(spark: SparkSession, tables_dir: str, name: str, lake: Lakehouse | None) -> DataFrame:
    lake = lake_for(spark, lake, f"gold-{name}")
    silver = silver_sales_from_landed(_landed(spark, tables_dir))
    lake.overwrite(sum_quantity(silver, SUMMARIES[name]), "gold", name)
    return lake.read("gold", name)


def sales_by_month(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Total quantity per year and month (gold `tabela1_ano_mes`)."""
    return _gold_summary(spark, tables_dir, "tabela1_ano_mes", lake)


def sales_by_brand_line(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Total quantity per brand and line name (gold `tabela2_marca_linha`)."""
    return _gold_summary(spark, tables_dir, "tabela2_marca_linha", lake)


def sales_by_brand_month(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Total quantity per brand, year and month (gold `tabela3_marca_ano_mes`)."""
    return _gold_summary(spark, tables_dir, "tabela3_marca_ano_mes", lake)


def sales_by_line_month(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Total quantity per line, year and month (gold `tabela4_linha_ano_mes`)."""
    return _gold_summary(spark, tables_dir, "tabela4_linha_ano_mes", lake)


def brand_line_dimension(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """The brand and line dimension (gold `marca_linha`, schema replaced on write)."""
    lake = lake_for(spark, lake, "gold-marca-linha")
    lake.overwrite(landed_dimension(_landed(spark, tables_dir)), "gold", "marca_linha", replace_schema=True)
    return lake.read("gold", "marca_linha")


def sales_fact(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """The gold sales fact (gold `vendas`): silver without exact repeats."""
    lake = lake_for(spark, lake, "gold-vendas")
    silver = silver_sales_from_landed(_landed(spark, tables_dir))
    lake.overwrite(sales_fact_rows(silver), "gold", "vendas")
    return lake.read("gold", "vendas")


def line_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sum_quantity(silver_sales_from_landed(_landed(spark, tables_dir)),
                        SUMMARIES["tabela4_linha_ano_mes"])


def rank_lines_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every month with its position by quantity sold."""
    return rank_lines(line_month_totals(spark, tables_dir))


def best_line_by_month(spark: SparkSession, tables_dir: str, year: int | None = None,
                       month: int | None = None) -> DataFrame:
    """The best-selling line of each month (or of the given month)."""
    return best_lines(line_month_totals(spark, tables_dir), year, month)


def gold_sales_refresh(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Rebuild silver, then the six gold sales tables, and report rows and totals of each."""
    lake = lake_for(spark, lake, "gold-sales")
    report = refresh_gold_sales(lake) if _store_silver(lake, _landed(spark, tables_dir)) else None
    if report is None:
        return spark.createDataFrame([], "table_name string, row_count bigint, qtd_total bigint")
    return report


def dimension_names(landed: DataFrame, column: str) -> DataFrame:
    """Distinct non-null brand (`str_marca`) or line (`str_linha`) names of the sales dimension,
    checkpointed: mention streams join every micro-batch against this small table."""
    return landed_dimension(landed).where(F.col(column).isNotNull()).select(column).distinct().checkpoint()
