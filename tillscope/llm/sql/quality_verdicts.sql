WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, count(DISTINCT place + shift) AS covered
    FROM (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
         range(3) AS shifts(shift)
    GROUP BY doc_id
),
measures AS (
    SELECT doc_id,
           length(whole) AS n_chars,
           len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(whole, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(whole, '\p{Lu}')) AS n_capitals,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(length(array_to_string(lines, '')) - length(array_to_string(list_distinct(lines), '')), 0)
               AS dup_line_chars,
           coalesce(covered, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeated USING (doc_id)
),
ledger AS (
    SELECT *,
           if(n_words < 50, 1, 0)
           + if(2 * n_repeat_words > n_words, 2, 0)
           + if(10 * n_symbols > n_words, 4, 0)
           + if(10 * n_dup_lines > 3 * n_lines AND 5 * dup_line_chars > n_chars, 8, 0)
           + if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 16, 0)
           + if(10 * n_capitals > 3 * n_letters, 32, 0)
           + if(10 * n_letters < 6 * word_chars, 64, 0)
           + if(10 * n_dup_lines > n_lines, 128, 0)
           + if(5 * n_repeat_words > n_words, 256, 0)
           + if(n_words > 100000, 512, 0) AS failures
    FROM measures
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures & 3 <> 0 AS base_failed, failures & 127 = 0 AS kept, failures::BIGINT AS failures
FROM ledger
