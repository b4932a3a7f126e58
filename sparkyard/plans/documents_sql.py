"""Reference SQL (DuckDB) stating the results of the document jobs."""

LINES = r"""
lines AS (
  SELECT doc_id, CASE WHEN text IS NULL OR text = '' THEN []
                      WHEN regexp_matches(text, '(\r\n|\r|\n)$')
                      THEN list_slice(string_split_regex(text, '\r\n|\r|\n'), 1,
                                      len(string_split_regex(text, '\r\n|\r|\n')) - 1)
                      ELSE string_split_regex(text, '\r\n|\r|\n') END AS l
  FROM documents)
"""

DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS occurrences FROM (
  SELECT unnest(string_split_regex(text, '[ \n]')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word"""

NORMALIZED_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS occurrences FROM (
  SELECT unnest(regexp_extract_all(lower(text), '[\pL\pM\p{Nd}\p{Pc}]+')) AS word FROM documents
  WHERE text IS NOT NULL)
GROUP BY word"""

INVERTED_INDEX_SQL = r"""
SELECT word, count(DISTINCT doc_id) AS n_docs, list(DISTINCT doc_id ORDER BY doc_id) AS doc_ids FROM (
  SELECT doc_id, unnest(string_split_regex(text, '[ \n]')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word"""

DOCUMENT_LINE_COUNTS_SQL = "WITH " + LINES.strip() + "\nSELECT doc_id, CAST(len(l) AS BIGINT) AS lines FROM lines"

LINES_CONTAINING_TERM_SQL = "WITH " + LINES.strip() + """
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, line FROM (
  SELECT doc_id, unnest(range(1, len(l) + 1)) AS line_no, unnest(l) AS line FROM lines)
WHERE contains(line, 'data')"""

REFERENCE_SQL = {
}
