"""DuckDB statements stating what the word-count reports return, used to test them.

Each statement reads the tables as views named after them.
"""

# Case-folded word counts: split on single spaces, empty words kept, then lower-cased.
WORD_COUNT_FOLDED = """
SELECT lower(w) AS word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS w FROM text_lines)
GROUP BY 1
"""

# Case-sensitive word counts.
WORD_COUNT = """
SELECT w AS word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS w FROM text_lines)
GROUP BY 1
"""

# The ten most frequent case-folded words with their rank.
TOP_WORDS = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_FOLDED}) ORDER BY count DESC, word LIMIT 10
"""

# Top ten raw and folded words, as the word-count job reports them.
WORD_FREQUENCIES = f"""
SELECT 'raw' AS mode, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT}) QUALIFY rank <= 10
UNION ALL
SELECT 'folded', CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_FOLDED}) QUALIFY rank <= 10
"""

# Per-page case-folded counts.
WORD_COUNT_BY_FILE = """
SELECT path, lower(w) AS word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT path, unnest(string_split(value, ' ')) AS w FROM text_lines)
GROUP BY 1, 2
"""

# Distinct raw and folded words and total occurrences.
VOCABULARY_SIZE = """
SELECT CAST(count(DISTINCT w) AS BIGINT) AS raw_words,
       CAST(count(DISTINCT lower(w)) AS BIGINT) AS folded_words,
       CAST(count(*) AS BIGINT) AS total_words
FROM (SELECT unnest(string_split(value, ' ')) AS w FROM text_lines)
"""

# First ten lines of the shared handbook page, one per line number.
FIRST_LINES = """
SELECT line_no, any_value(value) AS value FROM text_lines
WHERE path = 'help/creator_handbook.md' GROUP BY line_no ORDER BY line_no LIMIT 10
"""

# Word counts over the merged campaign text; null texts contribute nothing.
CAMPAIGN_TEXT_WORD_COUNT = """
SELECT w AS word, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT unnest(string_split(lower(name) || ' ' || lower("desc") || ' ' || lower(keywords), ' ')) AS w
  FROM campaigns WHERE name IS NOT NULL AND "desc" IS NOT NULL AND keywords IS NOT NULL)
GROUP BY 1
"""

# Every line of every page once, after a write to per-page files and a read back.
TEXT_LINES_ROUNDTRIP = """
SELECT path, any_value(value) AS value FROM text_lines GROUP BY path, line_no
"""

# Map-and-reduce word counts: trailing empty words of each line dropped, '' kept
# as one empty word, a line of only spaces gives none.
_TRIMMED_WORDS = """
SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                   ELSE string_split(rtrim(value, ' '), ' ') END) AS w
FROM text_lines
"""

WORD_COUNT_TRIMMED = f"""
SELECT w AS word, CAST(count(*) AS BIGINT) AS count FROM ({_TRIMMED_WORDS}) GROUP BY 1
"""

# Every map-and-reduce word count with its dense rank by count, then word.
WORDS_SORTED = f"""
SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count FROM ({WORD_COUNT_TRIMMED})
"""
