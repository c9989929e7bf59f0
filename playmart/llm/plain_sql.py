"""DuckDB reference queries for the corpus reports, covering the columns expressible in SQL.

The queries read the ``documents`` and ``benchmark`` views and favour readability over scalability.
"""

_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 13) AS size
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, size, array_to_string(words[place:place + size - 1], ' ') AS wording
    FROM items, unnest(range(1, len(words) - size + 2)) AS places(place) WHERE size > 0
), runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[n:n + size - 1], ' ')
                   FOR n IN range(1, len(words) - size + 2)]) AS wording
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM runs JOIN windows USING (size, wording)
), found AS (
    SELECT doc_id, list(DISTINCT word) AS hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(hit), 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
       coalesce(len([word FOR word IN hit IF NOT list_contains(hit, word - 1)]), 0) AS n_spans
FROM docs LEFT JOIN found USING (doc_id)
"""

QUALITY_COUNTS = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, len(words) - 1)]) AS run
    FROM docs
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) AS s(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""

LICENSE_PHRASES = f"""
WITH docs AS (
    SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents
), phrases(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']),
           ('apache-2', ['apache', 'license', 'version', '2']),
           ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
    SELECT doc_id, label,
           unnest([n FOR n IN range(len(words)) IF words[n + 1:n + len(phrase)] = phrase]) AS place
    FROM docs, phrases
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""
