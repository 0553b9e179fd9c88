"""DuckDB reference queries for the corpus job columns that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_SECRET_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)"""

SECRET_COUNTS = f"""
SELECT doc_id,
       len(list_filter(regexp_extract_all(body, '{_SECRET_ASSIGNMENT_PATTERN}', 1), lambda v: length(v) >= 12)) AS n_assign,
       len(list_filter(regexp_extract_all(body, 'AKIA[A-Z0-9]+'), lambda v: length(v) >= 18)) AS n_access,
       len(list_filter(regexp_extract_all(body, '[0-9a-f]+'), lambda v: length(v) >= 16)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""

WORDS_BY_SOURCE = f"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (SELECT doc_id, source, len({_WORDS_SQL.format("coalesce(text, '')")}) AS size FROM documents)
"""

SIMILARITY_CLASSES = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS_SQL.format("lower(coalesce(text, ''))")} AS words FROM documents),
ngrams AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: coalesce(array_to_string(words[i:i + 4], ' '), '')
    )) AS ngram
    FROM worded
),
sizes AS (SELECT doc_id, count(*) AS size FROM ngrams GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM ngrams x JOIN ngrams y ON x.ngram = y.ngram AND x.doc_id != y.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 5 * common >= 4 * (x.size + y.size - common)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM reach
GROUP BY doc_id
"""


def build_digest_query(turns_table: str) -> str:
    return rf"""
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS role, coalesce(text, '') AS text,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn, role NULLS FIRST, text NULLS FIRST) AS place
    FROM {turns_table}
),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS spoken,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS trained,
           sum(24 + length(role) + length(text) + len(regexp_extract_all(text, '<\\*\|'))) AS formatted_chars
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256,
       CAST(formatted_chars AS BIGINT) AS formatted_chars
FROM joined
"""


CONVERSATION_DIGESTS = build_digest_query("conversations")

SPELLING_VARIANTS = """
WITH RECURSIVE
runs AS (SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents),
words AS MATERIALIZED (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM runs WHERE length(run) >= 7 GROUP BY ALL HAVING n >= 2
),
gaps AS MATERIALIZED (
    SELECT word, place, left(word, place) || word[place + 2:] AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
near AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word != b.word
    UNION SELECT a.word, b.word FROM gaps a JOIN words b ON a.rest = b.word
    UNION SELECT b.word, a.word FROM gaps a JOIN words b ON a.rest = b.word
),
forms AS MATERIALIZED (
    SELECT w.word, w.n, count(other) AS n_near, if(max(o.n) >= 10 * w.n, max(o.n), NULL) AS form_n,
           if(max(o.n) >= 10 * w.n, first(other ORDER BY o.n DESC, other), NULL) AS form
    FROM words w LEFT JOIN near ON near.word = w.word LEFT JOIN words o ON o.word = other
    GROUP BY w.word, w.n
),
rooted(word, root) AS (
    SELECT word, word FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN rooted ON form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN rooted USING (word)
"""
