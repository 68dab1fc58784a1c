"""DuckDB reference queries for the text job outputs that can be expressed in SQL."""

_TEXTS_CTE = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS whole,
               regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
        FROM documents)"""

QUALITY_RULE_VERDICTS = _TEXTS_CTE + r""",
    places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts),
    windows AS (
        SELECT doc_id, i, list(word) OVER (
            PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
        FROM places QUALIFY len(run) = 8),
    repeats AS (
        SELECT doc_id, count(DISTINCT i + step) AS n
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) r(step)
        GROUP BY 1),
    measured AS (
        SELECT doc_id, len(words) AS n_words,
               length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(n, 0) AS n_repeat_words,
               len(lines) AS n_lines,
               len([x FOR x IN lines IF regexp_matches(x, '[.!?…。！？"''”»][\x20\x09-\x0D]*$')])
                   AS n_finished_lines,
               length(regexp_replace(whole, '\PL+', '', 'g')) AS n_letters,
               length(regexp_replace(whole, '\P{Lu}+', '', 'g')) AS n_capitals,
               len([x FOR x IN words IF NOT regexp_matches(x, '\pL')]) AS n_letterless_words
        FROM (SELECT *, [x FOR x IN string_split(whole, chr(10))
                         IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines FROM texts)
        LEFT JOIN repeats USING (doc_id)),
    judged AS (
        SELECT *, [n_words < 20, 100 * n_repeat_words > 30 * n_words, 4 * n_symbols > n_words,
                   2 * n_capitals > n_letters, 10 * n_dup_lines > 3 * n_lines,
                   word_chars < 3 * n_words OR word_chars > 10 * n_words,
                   5 * n_letterless_words > n_words, 25 * n_finished_lines < 3 * n_lines,
                   n_words > 100000]::INTEGER[] AS failed
        FROM measured)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           list_sum(failed[:2]) > 0 AS base_failed,
           list_sum(failed[:4]) = 0 AND list_sum(failed[5:]) <= 1 AS kept,
           n_lines, n_finished_lines, n_letters, n_capitals, n_letterless_words,
           list_sum([failed[b + 1] << b FOR b IN range(9)])::BIGINT AS failure_bits,
           'v2' AS policy_version
    FROM judged"""

EXACT_COPY_GROUPS = _TEXTS_CTE + r"""
    SELECT doc_id, first(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = keep_id AS kept, sha256(bare) AS text_sha256
    FROM (SELECT *, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare FROM texts)
    WINDOW equal AS (PARTITION BY bare ORDER BY length(whole) DESC, doc_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

# The language model's token counts and unigram baseline. The HMM score has no SQL equivalent.
UNIGRAM_SCORES = _TEXTS_CTE + r""",
    tokens AS (
        SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out,
               translate(unnest(list_append(words, ' ')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS token
        FROM texts),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY 1),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n"""
