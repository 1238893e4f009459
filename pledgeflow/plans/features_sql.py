"""DuckDB statements stating what the feature reports return, used to test them.

Each statement reads the tables as views named after them. Rows are numbered so
that repeated input rows stay separate documents.
"""

from __future__ import annotations

from pledgeflow.functions.stopwords import ENGLISH_STOP_WORDS

_STOP = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

_TOKENS = "list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[^A-Za-z0-9_]+'), lambda x: x <> '')"
_TERMS = f"list_filter({_TOKENS}, lambda x: NOT list_contains({_STOP}, lower(x)))"

_SPLIT = "CASE WHEN CAST('0x' || substr(md5('42:' || project_id), 1, 8) AS BIGINT) % 100 < 80 THEN 'train' ELSE 'test' END"

# Documents: one per input row, with its terms.
_DOCS = f"SELECT row_number() OVER () AS rid, *, {_TERMS} AS terms FROM training_set"
_OCC = f"SELECT rid, project_id, unnest(terms) AS term FROM ({_DOCS})"
_N = "(SELECT count(*) FROM training_set)"

TOKENIZE = f"SELECT project_id, {_TOKENS} AS tokens FROM training_set"
REMOVE_STOP_WORDS = f"SELECT project_id, {_TERMS} AS tokens FROM training_set"

TERM_COUNTS = f"""
SELECT project_id, term, CAST(count(*) AS BIGINT) AS count FROM ({_OCC}) GROUP BY rid, project_id, term"""

IDF_WEIGHTS = f"""
SELECT term, CAST(count(DISTINCT rid) AS BIGINT) AS doc_freq,
       ln(({_N} + 1.0) / (count(DISTINCT rid) + 1.0)) AS idf
FROM ({_OCC}) GROUP BY term"""

TF_IDF = f"""
SELECT c.project_id, c.term, c.count * w.idf AS tf_idf
FROM ({TERM_COUNTS.replace('SELECT project_id,', 'SELECT rid, project_id,')}) c JOIN ({IDF_WEIGHTS}) w USING (term)"""

TFIDF_TOP_TERMS = f"""
SELECT project_id, CAST(rank AS INTEGER) AS rank, term, tf_idf FROM (
  SELECT c.project_id, c.term, c.count * w.idf AS tf_idf,
         row_number() OVER (PARTITION BY c.rid ORDER BY c.count * w.idf DESC, c.term) AS rank
  FROM ({TERM_COUNTS.replace('SELECT project_id,', 'SELECT rid, project_id,')}) c JOIN ({IDF_WEIGHTS}) w USING (term))
WHERE rank <= 5"""

VOCABULARY_PRUNED = f"""
SELECT term, CAST(count(DISTINCT rid) AS BIGINT) AS doc_freq, CAST(count(*) AS BIGINT) AS total_count
FROM ({_OCC}) GROUP BY term HAVING count(DISTINCT rid) >= 2
ORDER BY total_count DESC, term LIMIT 10000"""

_FIXED = ["game", "album", "film", "music", "art", "book", "card", "design", "coffee", "community"]
TERM_COUNTS_FIXED = (
    "SELECT project_id, ["
    + ", ".join(f"CAST(len(list_filter(terms, lambda x: x = '{t}')) AS BIGINT)" for t in _FIXED)
    + f"] AS counts FROM ({_DOCS})"
)


def _index(col: str, source: str = "training_set") -> str:
    return f"""
SELECT '{col}' AS column_name, {col} AS value,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS DOUBLE) AS idx,
       CAST(count(*) AS BIGINT) AS n_rows
FROM {source} GROUP BY {col}"""


CATEGORY_INDEX = _index("country2") + " UNION ALL " + _index("currency2")

ONE_HOT = f"""
WITH ci AS ({_index('country2')}), cu AS ({_index('currency2')}),
     k AS (SELECT (SELECT count(*) FROM ci) AS kc, (SELECT count(*) FROM cu) AS ku)
SELECT t.project_id,
       CASE WHEN ci.idx < k.kc - 1 THEN CAST(ci.idx AS INTEGER) END AS country_slot, CAST(k.kc - 1 AS INTEGER) AS country_size,
       CASE WHEN cu.idx < k.ku - 1 THEN CAST(cu.idx AS INTEGER) END AS currency_slot, CAST(k.ku - 1 AS INTEGER) AS currency_size
FROM training_set t JOIN ci ON t.country2 = ci.value JOIN cu ON t.currency2 = cu.value, k"""

_SPLIT_ROWS = f"SELECT *, {_SPLIT} AS split FROM training_set WHERE final_status IN (0, 1)"

TRAIN_TEST_SPLIT = f"SELECT project_id, final_status, split FROM ({_SPLIT_ROWS})"

SPLIT_LABEL_COUNTS = f"""
SELECT split, final_status, CAST(count(*) AS BIGINT) AS n_rows FROM ({_SPLIT_ROWS}) GROUP BY 1, 2"""

ONE_HOT_KEEP = f"""
WITH s AS ({_SPLIT_ROWS}), tr AS (SELECT * FROM s WHERE split = 'train'),
     ci AS ({_index('country2', 'tr')}), cu AS ({_index('currency2', 'tr')})
SELECT s.project_id,
       CAST(ci.idx AS INTEGER) AS country_slot, CAST((SELECT count(*) FROM ci) AS INTEGER) AS country_size,
       CAST(cu.idx AS INTEGER) AS currency_slot, CAST((SELECT count(*) FROM cu) AS INTEGER) AS currency_size
FROM s LEFT JOIN ci ON s.country2 = ci.value LEFT JOIN cu ON s.currency2 = cu.value
WHERE s.split = 'test'"""

UNSEEN_CATEGORIES = " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS test_rows
FROM ({_SPLIT_ROWS}) s WHERE split = 'test'
  AND {c} NOT IN (SELECT {c} FROM ({_SPLIT_ROWS}) WHERE split = 'train')
GROUP BY {c}"""
    for c in ("country2", "currency2")
)

ASSEMBLE_FEATURES = f"""
WITH s AS (SELECT row_number() OVER () AS rid, *, {_TERMS} AS terms FROM ({_SPLIT_ROWS})),
     tr AS (SELECT * FROM s WHERE split = 'train'),
     occ AS (SELECT rid, unnest(terms) AS term FROM tr),
     idf AS (SELECT term, ln(((SELECT count(*) FROM tr) + 1.0) / (count(DISTINCT rid) + 1.0)) AS idf
             FROM occ GROUP BY term),
     cnt AS (SELECT rid, project_id, split, term, count(*) AS n
             FROM (SELECT rid, project_id, split, unnest(terms) AS term FROM s) GROUP BY ALL)
SELECT project_id, split, 'tf_idf:' || term AS feature, n * idf AS value FROM cnt JOIN idf USING (term)
WHERE n * idf <> 0
UNION ALL
SELECT project_id, split, 'days_campaign', CAST(coalesce(days_campaign, -1) AS DOUBLE) FROM s WHERE coalesce(days_campaign, -1) <> 0
UNION ALL
SELECT project_id, split, 'hours_prepa', CAST(coalesce(hours_prepa, -1) AS DOUBLE) FROM s WHERE coalesce(hours_prepa, -1) <> 0
UNION ALL
SELECT project_id, split, 'goal', CAST(coalesce(goal, -1) AS DOUBLE) FROM s WHERE coalesce(goal, -1) <> 0
UNION ALL
SELECT project_id, split, 'country2:' || country2, 1.0 FROM s WHERE country2 IN (SELECT country2 FROM tr)
UNION ALL
SELECT project_id, split, 'currency2:' || currency2, 1.0 FROM s WHERE currency2 IN (SELECT currency2 FROM tr)"""
