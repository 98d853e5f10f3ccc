"""DuckDB SQL equivalents of the corpus jobs, excluding any columns that depend on a trained model."""

from rillgauge.llm.url_filters import BLOCKED_HOST_KEYWORDS

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_WORDS = _WORDS.format(_ASCII_LOWER.format("text"))

QUALITY_RULE_VERDICTS = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body, {_WORDS.format("text")} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM words WINDOW later AS (PARTITION BY doc ORDER BY place)
), repeats AS (
    SELECT doc, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc, unnest([place, place + 1, place + 2]) AS covered
        FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1)
    ) GROUP BY doc
), top_words AS (
    SELECT doc, max(n) AS top_word_count FROM (SELECT doc, count(*) AS n FROM words GROUP BY doc, word) GROUP BY doc
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(regexp_extract_all(body, '[0-9]')) AS n_digits,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len([w FOR w IN words IF regexp_matches(w, '\p{{Lu}}') AND NOT regexp_matches(w, '\p{{Ll}}')]) AS n_capitals,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(top_word_count, 0) AS top_word_count
    FROM docs LEFT JOIN repeats USING (doc) LEFT JOIN top_words USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND word_chars BETWEEN 2 * n_words AND 20 * n_words AND 4 * n_symbols <= n_words
        AND 2 * n_digits <= word_chars AND 10 * n_capitals <= 6 * n_words AND 2 * n_dup_lines <= n_lines
        AND 10 * top_word_count <= 3 * n_words AS kept
FROM measured
"""

UNIGRAM_SCORES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, held_out, list_append({_LOWER_WORDS}, '') AS tokens FROM documents
), tokens AS (
    SELECT doc, doc_id, held_out, unnest(tokens) AS token FROM docs
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (SELECT coalesce(sum(c), 0) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc, doc_id, held_out
"""
"""Omits the neural model's ``score``. DuckDB has no CRC-32, so ``documents`` must include a ``held_out`` column."""

URL_VERDICTS = rf"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS part
    FROM pages
), split AS (
    SELECT page_id, {_ASCII_LOWER.format("part.host")} AS host, part.path AS path, part.query AS query FROM parts
)
SELECT page_id, host, path,
    CASE
        WHEN ends_with('.' || host, '.www.example.com') AND starts_with(path, '/en/') THEN 'www.example.com/en/'
        WHEN ends_with('.' || host, '.example.com') AND starts_with(path, '/en/') THEN 'example.com/en/'
        WHEN ends_with('.' || host, '.net') AND left(path, 4) IN ('/es/', '/fr/') THEN 'net' || left(path, 4)
        WHEN ends_with('.' || host, '.com') AND starts_with(path, '/') THEN 'com/'
    END AS rule,
    CASE
        WHEN rule IN ('com/', 'www.example.com/en/') THEN 'allow'
        WHEN rule IS NOT NULL
            OR regexp_matches(host, '(^|[.-])({"|".join(BLOCKED_HOST_KEYWORDS)})[.-]')
            OR regexp_matches(path || query, '/(wp-admin|cgi-bin)/|/(wp-login\.php|checkout|logout)([^\w.%-]|$)')
            OR regexp_matches(host || path || query, '\.(apk|exe|torrent)$') THEN 'block'
        ELSE 'allow'
    END AS verdict
FROM split
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n
    FROM (SELECT doc_id, {_LOWER_WORDS} AS w FROM (SELECT DISTINCT doc_id, text FROM documents))
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later) AS shingle
    FROM words WINDOW later AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
    WHERE 100 * common >= 90 * (p.size + q.size - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM documents
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
