WITH texts AS (
    -- The CRC-32 of the id's text, bit by bit: a byte goes in with the first of its eight steps.
    SELECT row_number() OVER () AS row_no, doc_id,
           coalesce(xor(list_reduce(
               [4294967295] || flatten(list_transform(string_split(doc_id::VARCHAR, ''),
                                                      lambda digit: [ascii(digit), 0, 0, 0, 0, 0, 0, 0])),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
           ), 4294967295) % 10 = 0, false) AND doc_id IS NOT NULL AS held_out,
           list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' end ') AS words
    FROM documents
), tokens AS (
    SELECT row_no, doc_id, held_out, word,
           lag(word, 1, ' end ') OVER in_order AS before,
           if(place = 1, NULL, lag(word, 2, ' end ') OVER in_order) AS two_before
    FROM (SELECT row_no, doc_id, held_out, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
), totals AS (
    SELECT count(*) AS train_tokens, count(DISTINCT word) AS n_types FROM tokens WHERE NOT held_out
), counted AS (
    SELECT row_no, doc_id, held_out,
           count(*) FILTER (NOT held_out) OVER (PARTITION BY word) AS n_word,
           count(*) FILTER (NOT held_out) OVER (PARTITION BY before) AS n_short_history,
           count(*) FILTER (NOT held_out) OVER (PARTITION BY before, word) AS n_pair,
           count(two_before) FILTER (NOT held_out) OVER (PARTITION BY two_before, before) AS n_history,
           count(two_before) FILTER (NOT held_out) OVER (PARTITION BY two_before, before, word) AS n_triple
    FROM tokens
), chances AS (
    SELECT *, (n_word + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (n_types + 1)) AS of_word,
           16 * pow(greatest(n_short_history, 1), 0.7) AS short_prior,
           (n_pair + short_prior * of_word) / (n_short_history + short_prior) AS of_pair,
           16 * pow(greatest(n_history, 1), 0.7) AS prior,
           (n_triple + prior * of_pair) / (n_history + prior) AS of_triple
    FROM counted, totals
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (n_word > 0) AS n_known, train_tokens,
       sum(log10(of_word)) AS base_score, sum(log10(of_triple)) AS score
FROM chances
GROUP BY row_no, doc_id, held_out, train_tokens
