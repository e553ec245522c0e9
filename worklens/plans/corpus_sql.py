"""DuckDB statements of the corpus queries, used by the tests as an independent statement of
what each query returns."""

_UNIQUE = """
unique_msgs AS (
  SELECT receive_time, report_time, spam_type, ad_type, content FROM (
    SELECT *, row_number() OVER (PARTITION BY content ORDER BY report_time NULLS LAST, receive_time NULLS LAST,
                                 spam_type NULLS LAST, ad_type NULLS LAST) AS rn
    FROM spam_corpus) WHERE rn = 1)"""

LABEL_COUNTS = """
SELECT 'spam_type' AS label_kind, spam_type AS label, count(*) AS count FROM spam_corpus GROUP BY spam_type
UNION ALL
SELECT 'ad_type', ad_type, count(*) FROM spam_corpus GROUP BY ad_type"""

AD_TYPES_BY_CHANNEL = """
SELECT spam_type, ad_type, count(*) AS count,
       CAST(row_number() OVER (PARTITION BY spam_type ORDER BY count(*) DESC, ad_type ASC NULLS LAST) AS INT) AS rank
FROM spam_corpus GROUP BY spam_type, ad_type"""

DEDUPE_MESSAGES = f"WITH {_UNIQUE} SELECT * FROM unique_msgs"

UNIQUE_AD_TYPE_COUNTS = f"""
WITH {_UNIQUE}
SELECT ad_type, false AS is_total, count(*) AS count FROM unique_msgs GROUP BY ad_type
UNION ALL SELECT NULL, true, count(*) FROM unique_msgs"""

MESSAGES_OF_SEGMENT = "SELECT * FROM spam_corpus WHERE ad_type = '주식'"

CORPUS_ROW_BATCHES = """
SELECT receive_time, report_time, spam_type, ad_type, content,
       CAST((row_number() OVER (ORDER BY report_time NULLS LAST, receive_time NULLS LAST, spam_type NULLS LAST,
                                ad_type NULLS LAST, content NULLS LAST) - 1) // 100000 AS INT) AS batch
FROM spam_corpus"""

CONSOLIDATE_MONTHLY_COMPLAINTS = """
WITH l AS (SELECT path, string_split(decode(line), '|') AS f FROM spam_dump_lines WHERE starts_with(path, 'monthly/202211/')),
ok AS (SELECT * FROM l WHERE path NOT IN (SELECT path FROM l WHERE len(f) > 6)),
r AS (SELECT f[1] AS kind, f[2] AS recv, f[3] AS rep, f[4] AS spam_type, f[5] AS ad_type, f[6] AS content FROM ok),
c AS (
  SELECT CASE WHEN recv IS NULL OR starts_with(recv, '010') THEN ''
              ELSE replace(CASE WHEN length(recv) = 16 THEN recv || ':00' ELSE recv END, '.', '-') END AS receive_time,
         CASE WHEN substr(rep, 1, 4) IN ('2020', '2021', '2022') THEN replace(rep, '.', '-') ELSE '' END AS report_time,
         spam_type, ad_type,
         CASE WHEN content IS NULL OR substr(content, 1, 4) IN ('2020', '2021', '2022') OR starts_with(content, '010')
              THEN '' ELSE content END AS content
  FROM r WHERE kind = '민원')
SELECT * FROM c WHERE receive_time <> '' AND report_time <> '' AND content <> ''"""

STRIP_MESSAGE_BOILERPLATE = f"""
WITH {_UNIQUE}
SELECT *, trim(regexp_replace(content,
  '\\[Web발신\\]|\\(광고\\)|\\[MMS\\]|KISA\\s*신고\\s*메시지|무료거부\\s*[0-9]+|[\\n()?!"%~/,.^#$_-]|무료수신거부\\s*[0-9]+|문자무료수신거부\\s*[0-9]+',
  '', 'g'), ' \\t\\n\\r') AS process_text
FROM unique_msgs"""
