"""Straightforward reference queries (DuckDB dialect) for the corpus jobs that can be expressed in SQL."""

_LOWERCASED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LINE_DEDUP_REPORT = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (SELECT *, regexp_replace({_LOWERCASED_TEXT}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

NEAR_DUPLICATE_REPORT = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, if(len(words) = 0, [], list_distinct(
        [array_to_string(words[i : i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))])) AS shingles
    FROM worded),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

SOURCE_DIVERGENCE_REPORT = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source, {_LOWERCASED_TEXT} AS text
    FROM documents),
terms AS (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS lang_n FROM terms GROUP BY ALL HAVING count(DISTINCT row) >= 10),
groups AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, lang_n::HUGEINT AS lang_n, coalesce(n, 0)::HUGEINT AS n
    FROM groups JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM terms GROUP BY ALL) USING (lang, source, term)),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER own AS p,
              1 + 1000000000 * (lang_n + 2) // sum(lang_n + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
divergences AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM groups JOIN groups others(lang, item) USING (lang) LEFT JOIN divergences USING (lang, source, item)
    WHERE source <> item
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10"""

REPEATED_SPAN_REPORT = r"""
WITH worded AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT *, string_agg(word, ' ') OVER onward AS run
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

SPELLING_VARIANT_REPORT = rf"""
WITH RECURSIVE
words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all({_LOWERCASED_TEXT}, '[a-z\x{{C0}}-\x{{FF}}]+')) AS word FROM documents)
    WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
cuts AS (
    SELECT word, place, word[: place - 1] || word[place + 1 :] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)),
near AS (
    SELECT a.word, b.word AS other FROM cuts a JOIN cuts b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM cuts UNION SELECT rest, word FROM cuts),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN words ON other = words.word GROUP BY ALL),
forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 10 * n, best, NULL) AS form, if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)),
roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)"""
