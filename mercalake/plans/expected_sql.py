"""DuckDB SQL stating what the queries return, used by the tests to check the Spark plans.

Each entry of ORACLE_SQL is one query over the input tables registered as views under
their names (`landed_sales`, `posts`, ...). The SQL restates each rule directly (window
functions, correlated logic) rather than following the Spark plan, so the two are
independent formulations of the same result.
"""

from __future__ import annotations


def _int(col: str) -> str:
    # Integer rule: trimmed text of optional minus, digits, optional point and digits; truncated.
    return (f"TRY_CAST(NULLIF(regexp_extract(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), "
            f"'^(-?[0-9]+)(\\.[0-9]+)?$', 1), '') AS INTEGER)")


def _date(col: str) -> str:
    # Date rule: trimmed text starting with an existing yyyy-M-d day, then a space or T and anything.
    return (f"CAST(TRY_STRPTIME(NULLIF(regexp_extract(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), "
            f"'(?s)^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})([ T].*)?$', 1), ''), '%Y-%m-%d') AS DATE)")


RAW_KEY = "ID_MARCA, MARCA, ID_LINHA, LINHA, DATA_VENDA"

BRONZE_SALES = f"""
SELECT ID_MARCA, MARCA, ID_LINHA, LINHA, DATA_VENDA, QTD_VENDA, arquivo_origem, data_carga
FROM (SELECT *, min(data_carga) OVER (PARTITION BY {RAW_KEY}, arquivo_origem) AS first_load
      FROM landed_sales)
WHERE data_carga = first_load
"""

KEPT_RAW_SALES = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY {RAW_KEY}
                               ORDER BY data_carga DESC, arquivo_origem DESC, q DESC NULLS LAST) AS rn
  FROM (SELECT *, {_int('QTD_VENDA')} AS q FROM ({BRONZE_SALES}))
) WHERE rn = 1
"""

SILVER_SALES = f"""
SELECT trim(MARCA, ' ') || ' - ' || trim(LINHA, ' ') AS chave,
       {_int('ID_MARCA')} AS int_marca, trim(MARCA, ' ') AS str_marca,
       {_int('ID_LINHA')} AS int_linha, trim(LINHA, ' ') AS str_linha,
       CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, d AS dt_venda,
       q AS int_qtd_venda, data_carga
FROM (SELECT *, {_date('DATA_VENDA')} AS d FROM ({KEPT_RAW_SALES}))
"""


def _summary(keys: str) -> str:
    return f"SELECT {keys}, CAST(sum(int_qtd_venda) AS BIGINT) AS qtd FROM ({SILVER_SALES}) GROUP BY {keys}"


LINE_MONTH = _summary("str_linha, ano, mes")

RANKED_LINES = f"""
SELECT str_linha, ano, mes, qtd,
       CAST(row_number() OVER (PARTITION BY ano, mes ORDER BY qtd DESC NULLS LAST, str_linha ASC NULLS LAST) AS INTEGER) AS rank
FROM ({LINE_MONTH})
"""

BEST_LINES = f"""
SELECT ano, mes, str_linha, qtd FROM (
  SELECT *, row_number() OVER (PARTITION BY ano, mes ORDER BY qtd DESC NULLS LAST, str_linha ASC) AS rn
  FROM ({LINE_MONTH}) WHERE ano IS NOT NULL AND mes IS NOT NULL AND str_linha IS NOT NULL
) WHERE rn = 1
"""

DIMENSION = f"SELECT DISTINCT chave, int_marca, str_marca, int_linha, str_linha FROM ({SILVER_SALES})"

SALES_FACT = f"SELECT DISTINCT * FROM ({SILVER_SALES})"

DIMENSION_CONFLICTS = f"""
SELECT chave, CAST(count(*) AS BIGINT) AS variants,
       list_sort(list_distinct(list(int_marca))) AS marca_ids,
       list_sort(list_distinct(list(int_linha))) AS linha_ids
FROM ({DIMENSION}) WHERE chave IS NOT NULL GROUP BY chave HAVING count(*) > 1
"""

DROPPED_DUPLICATES = f"""
WITH b AS (SELECT *, {_int('QTD_VENDA')} AS q FROM ({BRONZE_SALES})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {RAW_KEY}
                  ORDER BY data_carga DESC, arquivo_origem DESC, q DESC NULLS LAST) AS rn FROM b)
SELECT {RAW_KEY}, CAST(count(*) AS BIGINT) AS rows,
       max(CASE WHEN rn = 1 THEN q END) AS kept_qtd,
       CAST(sum(CASE WHEN rn > 1 THEN q END) AS BIGINT) AS dropped_qtd
FROM ranked GROUP BY {RAW_KEY} HAVING count(*) > 1
"""

IGNORED_CORRECTIONS = f"""
WITH b AS ({BRONZE_SALES}),
stored AS (
  SELECT {RAW_KEY}, arquivo_origem,
         coalesce(list_sort(list_distinct(list(QTD_VENDA) FILTER (WHERE QTD_VENDA IS NOT NULL))),
                  CAST([] AS VARCHAR[])) AS stored_qtd,
         bool_or(QTD_VENDA IS NULL) AS stored_null
  FROM b GROUP BY {RAW_KEY}, arquivo_origem
),
firsts AS (
  SELECT {RAW_KEY}, arquivo_origem, min(data_carga) AS first_load FROM landed_sales
  GROUP BY {RAW_KEY}, arquivo_origem
)
SELECT l.*, s.stored_qtd
FROM landed_sales l
JOIN firsts f ON l.ID_MARCA IS NOT DISTINCT FROM f.ID_MARCA AND l.MARCA IS NOT DISTINCT FROM f.MARCA
  AND l.ID_LINHA IS NOT DISTINCT FROM f.ID_LINHA AND l.LINHA IS NOT DISTINCT FROM f.LINHA
  AND l.DATA_VENDA IS NOT DISTINCT FROM f.DATA_VENDA AND l.arquivo_origem = f.arquivo_origem
JOIN stored s ON l.ID_MARCA IS NOT DISTINCT FROM s.ID_MARCA AND l.MARCA IS NOT DISTINCT FROM s.MARCA
  AND l.ID_LINHA IS NOT DISTINCT FROM s.ID_LINHA AND l.LINHA IS NOT DISTINCT FROM s.LINHA
  AND l.DATA_VENDA IS NOT DISTINCT FROM s.DATA_VENDA AND l.arquivo_origem = s.arquivo_origem
WHERE l.data_carga > f.first_load
  AND CASE WHEN l.QTD_VENDA IS NULL THEN NOT s.stored_null
           ELSE NOT list_contains(s.stored_qtd, l.QTD_VENDA) END
"""

NULL_KEY_SALES = f"""
SELECT *, concat_ws(',',
  CASE WHEN chave IS NULL THEN 'chave' END, CASE WHEN int_marca IS NULL THEN 'int_marca' END,
  CASE WHEN str_marca IS NULL THEN 'str_marca' END, CASE WHEN int_linha IS NULL THEN 'int_linha' END,
  CASE WHEN str_linha IS NULL THEN 'str_linha' END, CASE WHEN ano IS NULL THEN 'ano' END,
  CASE WHEN mes IS NULL THEN 'mes' END, CASE WHEN dt_venda IS NULL THEN 'dt_venda' END) AS null_columns
FROM ({SILVER_SALES})
WHERE chave IS NULL OR int_marca IS NULL OR str_marca IS NULL OR int_linha IS NULL
   OR str_linha IS NULL OR ano IS NULL OR mes IS NULL OR dt_venda IS NULL
"""

LOAD_LINEAGE = f"""
WITH l AS (SELECT arquivo_origem, CAST(count(DISTINCT data_carga) AS BIGINT) AS loads,
                  min(data_carga) AS first_load, max(data_carga) AS last_load,
                  CAST(count(*) AS BIGINT) AS landed_rows
           FROM landed_sales GROUP BY arquivo_origem),
b AS (SELECT arquivo_origem, count(*) AS n FROM ({BRONZE_SALES}) GROUP BY arquivo_origem),
s AS (SELECT arquivo_origem, count(*) AS n FROM ({KEPT_RAW_SALES}) GROUP BY arquivo_origem)
SELECT l.*, CAST(coalesce(b.n, 0) AS BIGINT) AS bronze_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows
FROM l LEFT JOIN b USING (arquivo_origem) LEFT JOIN s USING (arquivo_origem)
"""

QUARANTINE_SALES = f"""
SELECT * FROM (
  SELECT *, concat_ws(',',
    CASE WHEN {_int('ID_MARCA')} IS NULL THEN 'id_marca' END,
    CASE WHEN coalesce(trim(MARCA, ' '), '') = '' THEN 'marca' END,
    CASE WHEN {_int('ID_LINHA')} IS NULL THEN 'id_linha' END,
    CASE WHEN coalesce(trim(LINHA, ' '), '') = '' THEN 'linha' END,
    CASE WHEN {_date('DATA_VENDA')} IS NULL THEN 'data_venda' END,
    CASE WHEN {_int('QTD_VENDA')} IS NULL THEN 'qtd_venda' END) AS reasons
  FROM landed_sales
) WHERE reasons <> ''
"""

SEARCH_KEYS = """
SELECT DISTINCT arquivo_origem, MARCA AS marca, LINHA AS linha, MARCA || ' ' || LINHA AS phrase
FROM landed_sales WHERE MARCA IS NOT NULL AND LINHA IS NOT NULL
"""

GOLD_SALES_REPORT = f"""
SELECT 'tabela1_ano_mes' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(qtd) AS BIGINT) AS qtd_total FROM ({_summary('ano, mes')})
UNION ALL SELECT 'tabela2_marca_linha', count(*), sum(qtd) FROM ({_summary('str_marca, str_linha')})
UNION ALL SELECT 'tabela3_marca_ano_mes', count(*), sum(qtd) FROM ({_summary('str_marca, ano, mes')})
UNION ALL SELECT 'tabela4_linha_ano_mes', count(*), sum(qtd) FROM ({LINE_MONTH})
UNION ALL SELECT 'marca_linha', count(*), NULL FROM ({DIMENSION})
UNION ALL SELECT 'vendas', count(*), sum(int_qtd_venda) FROM ({SALES_FACT})
"""

MANIFEST = """
SELECT path, name, size_bytes, modified_at, replace(name, ' ', '_') || '.txt' AS arquivo_origem
FROM source_files
WHERE NOT is_dir AND name LIKE '%.xlsx' AND NOT starts_with(name, '~$')
"""

PENDING_FILES = f"""
SELECT path, name, arquivo_origem, modified_at FROM ({MANIFEST}) m
WHERE NOT EXISTS (SELECT 1 FROM landed_sales l WHERE l.arquivo_origem = m.arquivo_origem)
"""

FLAT_POSTS = """
SELECT id, "user".name AS usuario, text AS mensagem, created_at AS data, lang, received_at FROM posts
"""

SILVER_POSTS = """
SELECT trim(marca, ' ') || ' - ' || trim(linha, ' ') AS chave, id, usuario,
       regexp_replace(mensagem, '[\\r\\n]', ' ', 'g') AS msg,
       CAST(timezone('UTC', data) AS DATE) AS dt_tweet, max(data_carga) AS data_carga
FROM search_hits GROUP BY id, usuario, mensagem, data, marca, linha
"""

SEARCH_COUNTS = """
SELECT arquivo_origem, data_carga, marca, linha, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(DISTINCT id) AS BIGINT) AS posts, count(DISTINCT id) >= 50 AS capped
FROM search_hits GROUP BY arquivo_origem, data_carga, marca, linha
"""

UNSEEN_POSTS = f"""
SELECT * FROM ({SILVER_POSTS}) p WHERE NOT EXISTS (SELECT 1 FROM scorer_replies r WHERE r.id = p.id)
"""

QUARANTINE_POSTS = """
SELECT * FROM (
  SELECT id, created_at, received_at, concat_ws(',',
    CASE WHEN text IS NULL OR regexp_replace(text, '[\\s\\p{Z}]+', '', 'g') = '' THEN 'text' END,
    CASE WHEN lang IS NULL THEN 'lang' END,
    CASE WHEN "user" IS NULL OR "user".name IS NULL THEN 'user' END,
    CASE WHEN created_at > received_at THEN 'time' END) AS reasons
  FROM posts
) WHERE reasons <> ''
"""

FIRST_DELIVERIES = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at ASC, text DESC NULLS LAST,
                                "user".name DESC NULLS LAST, created_at DESC, lang DESC NULLS LAST,
                                "user".screen_name DESC NULLS LAST) AS rn FROM posts
) WHERE rn = 1
"""

LATE_POSTS = f"""
SELECT id, created_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(created_at)) / 60000000) AS BIGINT) AS delay_minutes
FROM ({FIRST_DELIVERIES}) WHERE epoch_us(received_at) - epoch_us(created_at) > 7200000000
"""

REPLY_LABELS = """
SELECT id, sentiment[1].sentiment AS label,
       CAST(CASE WHEN sentiment IS NULL THEN NULL ELSE len(sentiment) END AS INTEGER) AS n_documents, error
FROM scorer_replies
"""

FAILED_SCORES = """
SELECT id, error, CASE WHEN error IS NOT NULL THEN 'error' ELSE 'empty' END AS reason, scored_at
FROM scorer_replies WHERE error IS NOT NULL OR sentiment IS NULL OR len(sentiment) = 0
"""

LABEL_CONFLICTS = """
SELECT id, list_sort(list_distinct(list(label))) AS labels,
       list_sort(list_distinct(list(annotator))) AS annotators
FROM sentiment_labels GROUP BY id HAVING count(DISTINCT label) > 1
"""

POST_KEY_MISMATCH = f"""
SELECT chave, CAST(count(*) AS BIGINT) AS posts, CAST(count(DISTINCT id) AS BIGINT) AS ids
FROM ({SILVER_POSTS}) p
WHERE chave IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({DIMENSION}) d WHERE d.chave = p.chave)
GROUP BY chave
"""

GOLD_FROM_REPLIES = f"""
SELECT p.chave, p.id, p.usuario, p.msg, r.sentiment[1].sentiment AS sentiment, p.dt_tweet, p.data_carga
FROM ({SILVER_POSTS}) p LEFT JOIN scorer_replies r ON r.id = p.id
"""

EXPORT_LINE_MONTH = f"SELECT str_linha, ano, mes, CAST(qtd AS INTEGER) AS qtd FROM ({LINE_MONTH})"

EXPORT_SALES_FACT = f"""
SELECT chave, int_marca, str_marca, int_linha, str_linha, ano, mes, dt_venda, int_qtd_venda,
       strftime(timezone('UTC', data_carga), '%Y-%m-%d %H:%M:%S.%f') AS data_carga
FROM ({SALES_FACT})
"""

_WHITE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

LEXICON = f"""
SELECT trim(lang, {_WHITE}) AS lang, lower(nfc_normalize(trim(term, {_WHITE}))) AS term,
       bit_or(CASE lower(trim(polarity, {_WHITE})) WHEN 'positive' THEN 1 WHEN 'negative' THEN 2
                   WHEN 'negator' THEN 4 END) AS flags
FROM sentiment_lexicon
WHERE lower(trim(polarity, {_WHITE})) IN ('positive', 'negative', 'negator')
  AND trim(term, {_WHITE}) <> ''
GROUP BY 1, 2
"""


def _lexicon_scores(rows: str, key: str, text: str, lang: str) -> str:
    """Positives, negatives and label of `text` in language `lang` for each `key` of `rows`."""
    return f"""
WITH lex AS ({LEXICON}),
src AS (SELECT {key} AS k, {text} AS text, {lang} AS lang FROM ({rows})),
toks AS (SELECT k, lang, regexp_extract_all(lower(nfc_normalize(text)), '[\\p{{L}}\\p{{N}}]+') AS t
         FROM src WHERE text IS NOT NULL),
exploded AS (SELECT k, lang, generate_subscripts(t, 1) AS pos, unnest(t) AS tok FROM toks),
flagged AS (SELECT e.k, e.pos, coalesce(l.flags, 0) AS f FROM exploded e
            LEFT JOIN lex l ON l.lang = e.lang AND l.term = e.tok),
paired AS (SELECT k, f, coalesce(lag(f) OVER (PARTITION BY k ORDER BY pos), 0) AS p FROM flagged),
counts AS (
  SELECT k,
    sum(CASE WHEN (f & 1) <> 0 AND (p & 4) = 0 THEN 1 ELSE 0 END
        + CASE WHEN (f & 2) <> 0 AND (p & 4) <> 0 THEN 1 ELSE 0 END) AS positives,
    sum(CASE WHEN (f & 2) <> 0 AND (p & 4) = 0 THEN 1 ELSE 0 END
        + CASE WHEN (f & 1) <> 0 AND (p & 4) <> 0 THEN 1 ELSE 0 END) AS negatives
  FROM paired GROUP BY k)
SELECT src.k,
  CAST(CASE WHEN src.text IS NULL THEN NULL ELSE coalesce(c.positives, 0) END AS INTEGER) AS positives,
  CAST(CASE WHEN src.text IS NULL THEN NULL ELSE coalesce(c.negatives, 0) END AS INTEGER) AS negatives,
  CASE WHEN src.text IS NULL THEN NULL
       WHEN coalesce(c.positives, 0) > 0 AND coalesce(c.negatives, 0) > 0 THEN 'mixed'
       WHEN coalesce(c.positives, 0) > 0 THEN 'positive'
       WHEN coalesce(c.negatives, 0) > 0 THEN 'negative' ELSE 'neutral' END AS label
FROM src LEFT JOIN counts c ON c.k = src.k
"""


LATEST_POSTS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, text DESC NULLS LAST,
         "user".name DESC NULLS LAST, created_at DESC, lang DESC NULLS LAST,
         "user".screen_name DESC NULLS LAST) AS rn
  FROM posts
) WHERE rn = 1
"""

SCORED_POSTS = f"""
SELECT p.id, p.lang, s.label, s.positives, s.negatives
FROM ({LATEST_POSTS}) p JOIN ({_lexicon_scores(LATEST_POSTS, 'id', 'text', 'lang')}) s ON s.k = p.id
"""

_POST_MESSAGES = f"SELECT DISTINCT msg FROM ({SILVER_POSTS}) WHERE msg IS NOT NULL"

GOLD_POSTS_LEXICON = f"""
SELECT p.chave, p.id, p.usuario, p.msg, s.label AS sentiment, p.dt_tweet, p.data_carga
FROM ({SILVER_POSTS}) p LEFT JOIN ({_lexicon_scores(_POST_MESSAGES, 'msg', 'msg', "'pt'")}) s ON s.k = p.msg
"""

LEXICON_AGREEMENT = f"""
SELECT r.label AS service_label, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE s.label = r.label) AS BIGINT) AS agree,
       count(*) FILTER (WHERE s.label = r.label) / count(*) AS share
FROM ({SCORED_POSTS}) s JOIN ({REPLY_LABELS}) r ON r.id = s.id
WHERE s.label IS NOT NULL AND r.label IS NOT NULL
GROUP BY r.label
"""

SEARCH_GAPS = """
SELECT DISTINCT arquivo_origem, data_carga, MARCA AS marca, LINHA AS linha FROM landed_sales l
WHERE MARCA IS NOT NULL AND LINHA IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM search_hits h WHERE h.arquivo_origem = l.arquivo_origem AND h.data_carga = l.data_carga
    AND h.marca = l.MARCA AND h.linha = l.LINHA)
"""

_WORDS = "'[\\p{L}\\p{N}]+'"


def _words(text: str) -> str:
    return f"regexp_extract_all(lower(nfc_normalize({text})), {_WORDS})"


SEARCHABLE_POSTS = f"""
SELECT id, "user".name AS usuario, text AS mensagem, created_at AS data, {_words('text')} AS t
FROM ({LATEST_POSTS}) WHERE lang = 'pt' AND text IS NOT NULL
"""


def _newest_matches(keys: str, key_cols: str, phrase: str, k: int = 50) -> str:
    """The k newest searchable posts holding every token of `phrase`, per key of `keys`."""
    return f"""
SELECT * FROM (
  SELECT {key_cols}, p.id, p.usuario, p.mensagem, p.data,
         row_number() OVER (PARTITION BY {key_cols} ORDER BY p.data DESC, p.id DESC) AS rn
  FROM (SELECT *, list_distinct({_words(phrase)}) AS need FROM ({keys})) q
  JOIN ({SEARCHABLE_POSTS}) p ON list_has_all(p.t, q.need)
) WHERE rn <= {k}
"""


SEARCH_POSTS = f"""
SELECT marca, linha, id, usuario, mensagem, data FROM ({_newest_matches(
    "SELECT DISTINCT MARCA AS marca, LINHA AS linha FROM landed_sales WHERE MARCA IS NOT NULL AND LINHA IS NOT NULL",
    "marca, linha", "marca || ' ' || linha")})
"""

TOP_LINE_POSTS = f"""
SELECT id, usuario, regexp_replace(mensagem, '[\\r\\n]', ' ', 'g') AS msg,
       CAST(timezone('UTC', data) AS DATE) AS dt_tweet, str_linha
FROM ({_newest_matches(
    f"SELECT str_linha FROM ({BEST_LINES}) WHERE ano = 2019 AND mes = 12",
    "str_linha", "'Lumiara' || ' ' || str_linha")})
"""

BEST_LINE_SENTIMENT = f"""
WITH t AS (SELECT row_number() OVER () AS n, * FROM ({TOP_LINE_POSTS})),
s AS ({_lexicon_scores("SELECT DISTINCT msg FROM (" + TOP_LINE_POSTS + ") WHERE msg IS NOT NULL", 'msg', 'msg', "'pt'")})
SELECT t.str_linha, s.label, CAST(count(*) AS BIGINT) AS posts,
       count(*) / (SELECT count(*) FROM t) AS share
FROM t LEFT JOIN s ON s.k = t.msg
GROUP BY t.str_linha, s.label
"""

BRAND_SENTIMENT = f"""
WITH sales AS (SELECT str_marca, CAST(sum(qtd) AS BIGINT) AS qtd
               FROM ({_summary('str_marca, str_linha')}) WHERE str_marca IS NOT NULL GROUP BY str_marca),
brands AS (SELECT DISTINCT chave, str_marca FROM ({DIMENSION}) WHERE chave IS NOT NULL AND str_marca IS NOT NULL),
mentions AS (
  SELECT b.str_marca, count(*) AS posts,
         count(*) FILTER (WHERE g.sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE g.sentiment = 'negative') AS negative,
         count(*) FILTER (WHERE g.sentiment = 'mixed') AS mixed,
         count(*) FILTER (WHERE g.sentiment = 'neutral') AS neutral
  FROM ({GOLD_POSTS_LEXICON}) g JOIN brands b ON b.chave = g.chave GROUP BY b.str_marca)
SELECT coalesce(s.str_marca, m.str_marca) AS str_marca, s.qtd,
       CAST(coalesce(m.posts, 0) AS BIGINT) AS posts, CAST(coalesce(m.positive, 0) AS BIGINT) AS positive,
       CAST(coalesce(m.negative, 0) AS BIGINT) AS negative, CAST(coalesce(m.mixed, 0) AS BIGINT) AS mixed,
       CAST(coalesce(m.neutral, 0) AS BIGINT) AS neutral
FROM sales s FULL JOIN mentions m ON m.str_marca = s.str_marca
"""

LINE_SENTIMENT = f"""
SELECT d.str_linha, CAST(year(g.dt_tweet) AS INTEGER) AS ano, CAST(month(g.dt_tweet) AS INTEGER) AS mes,
       g.sentiment, CAST(count(*) AS BIGINT) AS posts, CAST(count(DISTINCT g.id) AS BIGINT) AS distinct_posts
FROM ({GOLD_POSTS_LEXICON}) g
JOIN (SELECT DISTINCT chave, str_linha FROM ({DIMENSION}) WHERE chave IS NOT NULL) d ON d.chave = g.chave
GROUP BY 1, 2, 3, 4
"""

EXPORT_GOLD_POSTS = f"""
SELECT chave, id, usuario, msg, sentiment, dt_tweet,
       strftime(timezone('UTC', data_carga), '%Y-%m-%d %H:%M:%S.%f') AS data_carga
FROM ({GOLD_POSTS_LEXICON})
"""

SQL_LOOKUP = f"""
SELECT str_linha, CAST(qtd AS INTEGER) AS qtd FROM ({BEST_LINES}) WHERE ano = 2019 AND mes = 12
"""

_FIRST_POSTS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at ASC, text DESC NULLS LAST,
         "user".name DESC NULLS LAST, created_at DESC, lang DESC NULLS LAST,
         "user".screen_name DESC NULLS LAST) AS rn
  FROM posts
) WHERE rn = 1
"""

STREAM_SCORES = f"""
SELECT p.id, p.created_at, p.lang, s.label, s.positives, s.negatives
FROM ({_FIRST_POSTS}) p JOIN ({_lexicon_scores(_FIRST_POSTS, 'id', 'text', 'lang')}) s ON s.k = p.id
"""

SESSIONS = f"""
WITH a AS (SELECT "user".screen_name AS screen_name, created_at FROM ({_FIRST_POSTS})
           WHERE "user".screen_name IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                       OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
      FROM a WINDOW w AS (PARTITION BY screen_name ORDER BY created_at)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY screen_name ORDER BY created_at
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT screen_name, min(created_at) AS session_start, max(created_at) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS posts
FROM n GROUP BY screen_name, session
"""

REFRESH_COUNTS = f"""
SELECT 'bronze' AS layer, 'vendas' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({BRONZE_SALES})
UNION ALL SELECT 'bronze', 'tweets', count(*) FROM search_hits
UNION ALL SELECT 'silver', 'vendas', count(*) FROM ({SILVER_SALES})
UNION ALL SELECT 'silver', 'tweets', count(*) FROM ({SILVER_POSTS})
UNION ALL SELECT 'gold', 'tabela1_ano_mes', count(*) FROM ({_summary('ano, mes')})
UNION ALL SELECT 'gold', 'tabela2_marca_linha', count(*) FROM ({_summary('str_marca, str_linha')})
UNION ALL SELECT 'gold', 'tabela3_marca_ano_mes', count(*) FROM ({_summary('str_marca, ano, mes')})
UNION ALL SELECT 'gold', 'tabela4_linha_ano_mes', count(*) FROM ({LINE_MONTH})
UNION ALL SELECT 'gold', 'marca_linha', count(*) FROM ({DIMENSION})
UNION ALL SELECT 'gold', 'vendas', count(*) FROM ({SALES_FACT})
UNION ALL SELECT 'gold', 'tweets', count(*) FROM ({SILVER_POSTS})
UNION ALL SELECT 'gold', 'tweets_linhas_mais_vendidas', count(*) FROM ({TOP_LINE_POSTS})
"""

def _mentions(column: str) -> str:
    """First deliveries holding every token of a dimension name in `column`."""
    return f"""
SELECT n.{column}, p.created_at, p.received_at, p."user".screen_name AS screen_name
FROM (SELECT DISTINCT {column}, list_distinct({_words(column)}) AS need FROM ({DIMENSION})
      WHERE {column} IS NOT NULL) n
JOIN (SELECT *, {_words('text')} AS t FROM ({_FIRST_POSTS}) WHERE text IS NOT NULL) p
  ON list_has_all(p.t, n.need)
"""


LINE_HOURS = f"""
SELECT str_linha, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_dropped
FROM (SELECT str_linha, date_trunc('hour', timezone('UTC', created_at)) AS window_start,
             timezone('UTC', received_at) > date_trunc('hour', timezone('UTC', created_at)) + INTERVAL 3 HOUR AS late
      FROM ({_mentions('str_linha')}))
GROUP BY str_linha, window_start
HAVING count(*) FILTER (WHERE NOT late) > 0
"""

BRAND_WINDOWS = f"""
SELECT str_marca, window_start, window_start + INTERVAL 24 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS posts, CAST(count(DISTINCT screen_name) AS BIGINT) AS authors
FROM (SELECT str_marca, screen_name,
             time_bucket(INTERVAL 6 HOUR, timezone('UTC', created_at)) - INTERVAL 6 HOUR * back AS window_start
      FROM ({_mentions('str_marca')}), range(4) r(back))
GROUP BY str_marca, window_start
"""

SILVER_INCREMENTAL = f"""
SELECT chave, int_marca, str_marca, int_linha, str_linha, ano, mes, dt_venda, int_qtd_venda, data_carga
FROM (SELECT *, row_number() OVER (PARTITION BY chave, int_marca, str_marca, int_linha, str_linha, ano, mes, dt_venda
                                   ORDER BY data_carga DESC, int_qtd_venda DESC NULLS LAST) AS rn
      FROM ({SILVER_SALES}))
WHERE rn = 1
"""

LINE_SALES_AND_MENTIONS = f"""
WITH sales AS (SELECT * FROM ({LINE_MONTH}) WHERE str_linha IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL),
lines AS (SELECT DISTINCT chave, str_linha FROM ({DIMENSION}) WHERE chave IS NOT NULL),
posts AS (
  SELECT l.str_linha, CAST(year(g.dt_tweet) AS INTEGER) AS ano, CAST(month(g.dt_tweet) AS INTEGER) AS mes,
         count(*) AS posts, count(*) FILTER (WHERE g.sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE g.sentiment = 'negative') AS negative
  FROM ({GOLD_POSTS_LEXICON}) g JOIN lines l ON l.chave = g.chave GROUP BY 1, 2, 3)
SELECT coalesce(s.str_linha, p.str_linha) AS str_linha, coalesce(s.ano, p.ano) AS ano,
       coalesce(s.mes, p.mes) AS mes, s.qtd,
       CAST(coalesce(p.posts, 0) AS BIGINT) AS posts, CAST(coalesce(p.positive, 0) AS BIGINT) AS positive,
       CAST(coalesce(p.negative, 0) AS BIGINT) AS negative
FROM sales s FULL JOIN posts p ON p.str_linha = s.str_linha AND p.ano = s.ano AND p.mes = s.mes
"""

QUANTITY_HISTORY = f"""
WITH per_load AS (
  SELECT *, coalesce(CAST(q AS VARCHAR), 'none') AS shown,
         row_number() OVER (PARTITION BY {RAW_KEY}, data_carga ORDER BY arquivo_origem DESC, q DESC NULLS LAST) AS rn
  FROM (SELECT *, {_int('QTD_VENDA')} AS q FROM ({BRONZE_SALES}))),
changes AS (
  SELECT *, lag(shown) OVER (PARTITION BY {RAW_KEY} ORDER BY data_carga) AS shown_before FROM per_load WHERE rn = 1)
SELECT {RAW_KEY}, q AS int_qtd_venda, data_carga AS valid_from,
       lead(data_carga) OVER (PARTITION BY {RAW_KEY} ORDER BY data_carga) AS valid_to
FROM changes WHERE shown_before IS DISTINCT FROM shown
"""

_LAST_FILE = "(SELECT arquivo_origem FROM landed_sales ORDER BY data_carga DESC, arquivo_origem DESC LIMIT 1)"
_KEPT_WITHOUT_LAST_FILE = KEPT_RAW_SALES.replace(
    "FROM landed_sales", f"FROM landed_sales WHERE arquivo_origem IS DISTINCT FROM {_LAST_FILE}")

RETRACTED_SALES = f"""
SELECT {", ".join("b." + column for column in RAW_KEY.split(", "))},
       b.q AS old_qtd, a.arquivo_origem AS new_file, a.q AS new_qtd
FROM ({KEPT_RAW_SALES}) b LEFT JOIN ({_KEPT_WITHOUT_LAST_FILE}) a
  ON {" AND ".join(f"a.{column} IS NOT DISTINCT FROM b.{column}" for column in RAW_KEY.split(", "))}
WHERE b.arquivo_origem IS NOT DISTINCT FROM {_LAST_FILE}
"""

NAME_SPELLINGS = f"""
WITH names AS (
  SELECT 'marca' AS kind, str_marca AS spelling FROM ({SILVER_SALES})
  UNION ALL SELECT 'linha', str_linha FROM ({SILVER_SALES})),
counted AS (
  SELECT kind, spelling, count(*) AS rows,
         trim(regexp_replace(lower(nfc_normalize(spelling)), '[\\s\\p{{Z}}]+', ' ', 'g'), ' ') AS name
  FROM names WHERE spelling IS NOT NULL GROUP BY kind, spelling)
SELECT kind, spelling, first_value(spelling) OVER (PARTITION BY kind, name ORDER BY rows DESC, spelling) AS unified, rows
FROM counted
"""

_PENDING_POSTS = f"""
SELECT p.id, max(p.msg) AS text FROM ({SILVER_POSTS}) p
WHERE p.id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM scorer_replies r WHERE r.id = p.id AND r.error IS NULL AND len(r.sentiment) > 0)
GROUP BY p.id
"""

PENDING_SCORES = f"""
SELECT p.id, 'pt-BR' AS language, CASE WHEN NOT p.empty THEN s.label END AS label,
       CASE WHEN p.empty THEN 'InvalidDocument: Document text is empty.' END AS error,
       EXISTS (SELECT 1 FROM ({FAILED_SCORES}) f WHERE f.id = p.id) AS retried
FROM (SELECT *, NOT regexp_matches(coalesce(text, ''), '[^\\s\\p{{Z}}]') AS empty FROM ({_PENDING_POSTS})) p
LEFT JOIN ({_lexicon_scores(_PENDING_POSTS, 'id', 'text', "'pt'")}) s ON s.k = p.id
"""

ERASED_POSTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) FILTER (WHERE gone) AS removed, count(*) FILTER (WHERE NOT gone) AS kept
FROM (SELECT EXISTS (SELECT 1 FROM posts e WHERE e.id = t.id AND e."user".screen_name = 'ofertas_relampago_br') AS gone
      FROM ({rows}) t)"""
    for name, rows in {**{name: f"SELECT id FROM {name}" for name in ("posts", "search_hits", "scorer_replies",
                                                                      "sentiment_labels")},
                       "silver_tweets": SILVER_POSTS, "gold_tweets": SILVER_POSTS,
                       "tweets_linhas_mais_vendidas": TOP_LINE_POSTS}.items())

ORACLE_SQL: dict[str, str] = {
    "score_pending_posts": PENDING_SCORES,
    "erase_author": ERASED_POSTS,
    "line_sales_and_mentions": LINE_SALES_AND_MENTIONS,
    "mentions_per_line_hourly": LINE_HOURS,
    "sliding_brand_mentions": BRAND_WINDOWS,
    "silver_sales_incremental": SILVER_INCREMENTAL,
    "posts_stream_scoring": STREAM_SCORES,
    "user_posting_sessions": SESSIONS,
    "search_posts_by_key": SEARCH_POSTS,
    "top_line_posts": TOP_LINE_POSTS,
    "best_line_sentiment": BEST_LINE_SENTIMENT,
    "brand_sentiment_vs_sales": BRAND_SENTIMENT,
    "score_posts_lexicon": SCORED_POSTS,
    "gold_posts_lexicon": GOLD_POSTS_LEXICON,
    "lexicon_vs_service_agreement": LEXICON_AGREEMENT,
    "line_sentiment_by_month": LINE_SENTIMENT,
    "bronze_sales_load": BRONZE_SALES,
    "silver_sales_refresh": SILVER_SALES,
    "sales_by_month": _summary("ano, mes"),
    "sales_by_brand_line": _summary("str_marca, str_linha"),
    "sales_by_brand_month": _summary("str_marca, ano, mes"),
    "sales_by_line_month": LINE_MONTH,
    "rank_lines_by_month": RANKED_LINES,
    "best_line_by_month": BEST_LINES,
    "brand_line_dimension": DIMENSION,
    "sales_fact": SALES_FACT,
    "gold_sales_refresh": GOLD_SALES_REPORT,
    "flatten_posts": FLAT_POSTS,
    "bronze_posts_load": "SELECT * FROM search_hits",
    "bronze_posts_stream": "SELECT * FROM search_hits",
    "bronze_sales_stream": BRONZE_SALES,
    "silver_posts_refresh": SILVER_POSTS,
    "posts_per_search_key": SEARCH_COUNTS,
    "unseen_posts": UNSEEN_POSTS,
    "quarantine_posts": QUARANTINE_POSTS,
    "late_posts_report": LATE_POSTS,
    "posts_stream_dedup": f"SELECT id, \"user\".name AS usuario, text AS mensagem, created_at AS data, lang, received_at FROM ({FIRST_DELIVERIES})",
    "first_label_of_replies": REPLY_LABELS,
    "failed_scores": FAILED_SCORES,
    "label_conflicts": LABEL_CONFLICTS,
    "post_key_mismatch": POST_KEY_MISMATCH,
    "gold_posts_from_replies": GOLD_FROM_REPLIES,
}
