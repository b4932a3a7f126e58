"""Reference SQL (DuckDB) stating the results of the language-report jobs.

DuckDB reads the XML rows with regular expressions: a candidate is a
trimmed line ``<row name="value" ... />`` whose values hold no '<' and whose
'&' characters start entity references; attribute values are decoded for
the five named entities.
"""

from sparkyard.plans.bikeshare_sql import _with


def _attr(name: str) -> str:
    present = f"regexp_matches(text, '\\s{name}=\"')"
    raw = f"regexp_extract(text, '\\s{name}=\"([^\"]*)\"', 1)"
    decoded = (f"replace(replace(replace(replace(replace({raw}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
               f"'&apos;', ''''), '&amp;', '&')")
    return f"CASE WHEN {present} THEN {decoded} END"


POST_CTES = f"""
post_text AS (
  SELECT line_id, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS text FROM post_xml),
post_rows AS (
  SELECT line_id, text,
    regexp_full_match(text, '<row(\\s+[A-Za-z_:][A-Za-z0-9_:.-]*="([^"<&]|&(lt|gt|amp|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)*")*\\s*/>')
      AS well_formed,
    {_attr('Id')} AS a_id, {_attr('PostTypeId')} AS a_type, {_attr('CreationDate')} AS a_date,
    {_attr('Score')} AS a_score, {_attr('ViewCount')} AS a_views, {_attr('ParentId')} AS a_parent,
    {_attr('Body')} AS a_body, {_attr('Title')} AS a_title, {_attr('Tags')} AS a_tags
  FROM post_text WHERE starts_with(text, '<row ')),
post_typed AS (
  SELECT line_id, well_formed,
    CASE WHEN regexp_full_match(a_id, '-?[0-9]+') THEN try_cast(a_id AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(a_type, '-?[0-9]+') THEN try_cast(a_type AS INTEGER) END AS post_type_id,
    CASE WHEN regexp_full_match(a_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')
         THEN try_cast(replace(a_date, 'T', ' ') AS TIMESTAMP) END AS creation_date,
    CASE WHEN regexp_full_match(a_score, '-?[0-9]+') THEN try_cast(a_score AS INTEGER) END AS score,
    CASE WHEN regexp_full_match(a_views, '-?[0-9]+') THEN try_cast(a_views AS BIGINT) END AS view_count,
    CASE WHEN regexp_full_match(a_parent, '-?[0-9]+') THEN try_cast(a_parent AS BIGINT) END AS parent_id,
    a_body AS body, a_title AS title, a_tags AS tags
  FROM post_rows WHERE well_formed),
posts AS (
  SELECT id, post_type_id, creation_date, CAST(year(creation_date) AS INTEGER) AS year,
         coalesce(title, '') AS title, coalesce(tags, '') AS tags
  FROM post_typed WHERE id IS NOT NULL AND post_type_id IS NOT NULL AND creation_date IS NOT NULL),
question_tags AS (
  SELECT DISTINCT id, year, tag FROM (
    SELECT id, year, unnest(list_filter(list_transform(string_split_regex(tags, '&gt;|>'),
                                                       lambda p: regexp_replace(p, '&lt;|<', '', 'g')),
                                        lambda p: p <> '')) AS tag
    FROM posts WHERE post_type_id = 1 AND tags <> ''))
"""

ALIAS_CTES = r"""
lang_body AS (
  SELECT line FROM language_csv WHERE line_id <> (SELECT min(line_id) FROM language_csv) AND contains(line, ',')),
lang_named AS (
  SELECT regexp_replace(split_part(line, ',', 1), '^\s+|\s+$', '', 'g') AS name,
         regexp_replace(substr(line, strpos(line, ',') + 1), '^\s+|\s+$', '', 'g') AS url
  FROM lang_body),
lang_canon AS (
  SELECT CASE name WHEN 'C++ – ISO/IEC 14882' THEN 'C++'
                   WHEN 'Swift (Apple programming language)' THEN 'Swift'
                   WHEN 'Swift (parallel scripting language)' THEN 'Swift' ELSE name END AS canonical_name,
         CASE WHEN contains(url, '/wiki/') THEN substr(url, strpos(url, '/wiki/') + 6)
              ELSE regexp_extract(url, '([^/]*)$', 1) END AS raw_title
  FROM lang_named),
lang_title AS (
  SELECT canonical_name,
         CASE WHEN regexp_matches(raw_title, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL
              ELSE replace(url_decode(replace(raw_title, '+', ' ')), '_', ' ') END AS title
  FROM lang_canon WHERE NOT regexp_full_match(canonical_name, '\s*')),
lang_candidates AS (
  SELECT canonical_name, c FROM lang_title,
    unnest([canonical_name, split_part(canonical_name, '(', 1), title, split_part(title, '(', 1)]) AS t(c)
  WHERE c IS NOT NULL
  UNION ALL
  SELECT canonical_name, c FROM lang_title, unnest(CASE lower(canonical_name)
      WHEN 'go' THEN ['golang'] WHEN 'visual basic .net' THEN ['vb.net', 'visual-basic']
      WHEN 'assembly language' THEN ['assembly', 'assembly-language'] WHEN 'common lisp' THEN ['common-lisp']
      ELSE [] END) AS t(c)),
aliases AS (
  SELECT DISTINCT canonical_name, alias FROM (
    SELECT canonical_name, replace(lower(regexp_replace(c, '^\s+|\s+$', '', 'g')), ' ', '-') AS alias
    FROM lang_candidates) WHERE alias <> ''),
chosen AS (
  SELECT alias, min({'p': penalty, 'n': length(canonical_name), 'c': canonical_name}).c AS canonical_name
  FROM (SELECT alias, canonical_name,
               (CASE WHEN contains(canonical_name, '(') OR contains(canonical_name, ')') THEN 10 ELSE 0 END
              + CASE WHEN contains(canonical_name, ' – ') OR contains(canonical_name, ' - ') THEN 8 ELSE 0 END
              + CASE WHEN contains(canonical_name, ' and') THEN 6 ELSE 0 END) AS penalty
        FROM aliases)
  GROUP BY alias)
"""

MATCHES = """
matches AS (
  SELECT DISTINCT q.id, q.year, c.canonical_name AS language
  FROM question_tags q JOIN chosen c ON q.tag = c.alias WHERE q.year BETWEEN 2010 AND 2020),
matches_all AS (
  SELECT DISTINCT q.id, q.year, c.canonical_name AS language FROM question_tags q JOIN chosen c ON q.tag = c.alias)
"""

INGEST_POSTS_SQL = _with(POST_CTES) + "SELECT id, post_type_id, creation_date, year, title, tags FROM posts"

POSTS_XML_TO_PARQUET_SQL = _with(POST_CTES) + (
    "SELECT id, post_type_id, creation_date, score, view_count, parent_id, body, title, tags FROM post_typed")

EXPAND_ALIASES_SQL = _with(ALIAS_CTES) + "SELECT canonical_name, alias FROM aliases"

CHOOSE_CANONICAL_SQL = _with(ALIAS_CTES) + "SELECT alias, canonical_name FROM chosen"

EXPLODE_TAGS_SQL = _with(POST_CTES) + "SELECT id, year, tag FROM question_tags"

RESOLVE_TAGS_SQL = _with(POST_CTES, ALIAS_CTES, MATCHES) + "SELECT id, year, language FROM matches"

YEARLY_LANGUAGE_COUNTS_SQL = _with(POST_CTES, ALIAS_CTES, MATCHES) + (
    "SELECT year, language, count(*) AS questions_count FROM matches_all GROUP BY year, language")

TOP_LANGUAGES_BY_YEAR_SQL = _with(POST_CTES, ALIAS_CTES, MATCHES) + """
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY questions_count DESC, language) AS INTEGER) AS rank,
       language, questions_count
FROM (SELECT year, language, count(*) AS questions_count FROM matches GROUP BY year, language)
QUALIFY rank <= 10"""

LANGUAGE_SHARE_CHANGE_SQL = _with(POST_CTES, ALIAS_CTES, MATCHES) + """
, counts AS (SELECT year, language, count(*) AS questions_count FROM matches GROUP BY year, language)
SELECT c.year, c.language, c.questions_count,
       CASE WHEN c.year > 2010 THEN p.questions_count END AS prev_count,
       CASE WHEN c.year > 2010 THEN c.questions_count - p.questions_count END AS change
FROM counts c LEFT JOIN counts p ON p.language = c.language AND p.year = c.year - 1"""

POST_TAG_PAIRS_SQL = _with(POST_CTES) + """
, t AS (SELECT DISTINCT id, tag FROM question_tags)
SELECT a.id, a.tag AS tag_a, b.tag AS tag_b FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag"""

DROPPED_POSTS_SQL = _with(POST_CTES) + """
SELECT count(*) AS dropped_rows FROM post_rows r
WHERE r.line_id NOT IN (SELECT t.line_id FROM post_typed t
                        WHERE t.id IS NOT NULL AND t.post_type_id IS NOT NULL AND t.creation_date IS NOT NULL)"""

FIRST_POST_CTES = POST_CTES.replace("FROM post_typed WHERE", """, parent_id
  FROM (SELECT DISTINCT ON (id) * FROM post_typed WHERE post_type_id IS NOT NULL AND creation_date IS NOT NULL
        ORDER BY id, line_id) WHERE""")

LANGUAGE_ANSWER_REPORT_SQL = _with(FIRST_POST_CTES, ALIAS_CTES, MATCHES) + """
, waits AS (SELECT q.id, min(epoch_us(a.creation_date) - epoch_us(q.creation_date)) / 3.6e9 AS hours
            FROM posts q JOIN posts a ON a.parent_id = q.id AND a.creation_date >= q.creation_date
            WHERE q.post_type_id = 1 AND a.post_type_id = 2 GROUP BY 1)
SELECT year, language, count(*) AS questions, count(hours) AS answered, median(hours) AS median_hours
FROM matches LEFT JOIN waits USING (id) GROUP BY 1, 2"""

REFERENCE_SQL = {
}
