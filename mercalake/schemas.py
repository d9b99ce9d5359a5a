"""Declared schemas of the inputs and of the stored tables.

Nothing is inferred: every read names its schema, so an empty or malformed batch
still has the columns and types the next stage expects.
"""

from pyspark.sql import types as T

S, L, I, TS, D = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.DateType()


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Listing of the shared folder that holds the sales workbooks.
SOURCE_FILES = struct(("path", S), ("name", S), ("is_dir", T.BooleanType()),
                      ("size_bytes", L), ("modified_at", TS))

# Sales lines as read from landed text files: every sales column is text, plus lineage.
LANDED_SALES = struct(("ID_MARCA", S), ("MARCA", S), ("ID_LINHA", S), ("LINHA", S),
                      ("DATA_VENDA", S), ("QTD_VENDA", S), ("arquivo_origem", S),
                      ("data_carga", TS))
RAW_SALES_COLUMNS = ["ID_MARCA", "MARCA", "ID_LINHA", "LINHA", "DATA_VENDA", "QTD_VENDA"]
BRONZE_SALES = LANDED_SALES

POST_USER = struct(("name", S), ("screen_name", S))
# Post records as delivered by the collector.
POSTS = struct(("id", L), ("created_at", TS), ("user", POST_USER), ("text", S),
               ("lang", S), ("received_at", TS))
FLAT_POSTS = struct(("id", L), ("usuario", S), ("mensagem", S), ("data", TS),
                    ("lang", S), ("received_at", TS))

# Search results taken at each sales load; also the bronze posts table.
SEARCH_HITS = struct(("id", L), ("usuario", S), ("mensagem", S), ("data", TS), ("marca", S),
                     ("linha", S), ("arquivo_origem", S), ("data_carga", TS))
BRONZE_POSTS = SEARCH_HITS

SENTIMENT_DOC = struct(("sentiment", S), ("positive", T.DoubleType()),
                       ("neutral", T.DoubleType()), ("negative", T.DoubleType()))
SCORER_REPLIES = struct(("id", L), ("language", S), ("sentiment", T.ArrayType(SENTIMENT_DOC)),
                        ("error", S), ("scored_at", TS))
SENTIMENT_LABELS = struct(("id", L), ("label", S), ("annotator", S), ("labelled_at", TS))
SENTIMENT_LEXICON = struct(("term", S), ("lang", S), ("polarity", S))

SILVER_SALES = struct(("chave", S), ("int_marca", I), ("str_marca", S), ("int_linha", I),
                      ("str_linha", S), ("ano", I), ("mes", I), ("dt_venda", D),
                      ("int_qtd_venda", I), ("data_carga", TS))
SILVER_POSTS = struct(("chave", S), ("id", L), ("usuario", S), ("msg", S), ("dt_tweet", D),
                      ("data_carga", TS))
GOLD_POSTS = struct(("chave", S), ("id", L), ("usuario", S), ("msg", S), ("sentiment", S),
                    ("dt_tweet", D), ("data_carga", TS))
TOP_LINE_POSTS = struct(("id", L), ("usuario", S), ("msg", S), ("dt_tweet", D), ("str_linha", S))

# Input tables by name, as stored in a folder of Parquet files.
INPUTS = {
    "workbooks": struct(("path", S), ("name", S), ("content", T.BinaryType())),
    "source_files": SOURCE_FILES,
    "landed_sales": LANDED_SALES,
    "posts": POSTS,
    "search_hits": SEARCH_HITS,
    "scorer_replies": SCORER_REPLIES,
    "sentiment_labels": SENTIMENT_LABELS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}

# Stored tables whose types must not be guessed: a partition column without a value shows none.
STORED = {("silver", "vendas"): SILVER_SALES}
