WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), stop_words AS (
    SELECT flatten(list([word, upper(word[1]) || word[2:], upper(word)])) AS spellings
    FROM unnest(string_split(
        'the of and to a in is that it for on with as was be by at this are from have not '
        || 'der die das und den dem des zu mit von ist im nicht ein eine auf für sich als auch '
        || 'le la les de et un une du est en que qui dans pour pas sur au par avec ce '
        || 'el los las y del se por con no una para es al su lo como', ' ')) AS listed(word)
), repeated_windows AS (
    SELECT row_no, start
    FROM (SELECT row_no, start,
                 list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five_words
          FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts))
    WHERE len(five_words) = 5
    QUALIFY count(*) OVER (PARTITION BY row_no, five_words) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT place) AS n_repeated
    FROM (SELECT row_no, unnest(range(start, start + 5)) AS place FROM repeated_windows)
    GROUP BY row_no
), counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           len(lines) AS n_lines, len(regexp_extract_all(body, '!')) AS n_exclamations,
           len(list_filter(words, lambda word: list_contains(spellings, word))) AS n_stop_words
    FROM texts LEFT JOIN repeats USING (row_no), stop_words
), verdicts AS (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'n_words', NULL),
        if(word_chars / nullif(n_words, 0) NOT BETWEEN 2 AND 15, 'mean_word_length', NULL),
        if(n_symbols / nullif(n_words, 0) > 0.25, 'symbols_per_word', NULL),
        if(n_exclamations / nullif(n_words, 0) > 0.5, 'exclamations_per_word', NULL),
        if(n_words >= 50 AND n_stop_words / n_words < 0.03, 'stop_word_share', NULL),
        if(n_dup_lines / nullif(n_lines, 0) > 0.75, 'duplicate_line_share', NULL),
        if(n_repeat_words / nullif(n_words, 0) > 0.2, 'repeated_word_share', NULL)) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND failed_rules = '' AS kept, failed_rules
FROM verdicts
