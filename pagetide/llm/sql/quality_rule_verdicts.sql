WITH split AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT n, start, count(*) OVER (PARTITION BY n, words[start:start + 4]) AS times
    FROM (SELECT n, words, unnest(range(1, len(words) - 3)) AS start FROM split)
), repeats AS (
    SELECT n, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT n, unnest(range(start, start + 5)) AS place FROM windows WHERE times > 1)
    GROUP BY n
), stop_words AS (
    SELECT unnest([word, upper(word[1]) || word[2:]]) AS word
    FROM (SELECT unnest(regexp_extract_all('
        the of and to a in is that it for was on with as be by are this at from have
        der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
        de la le et les des en un du une que est pour qui dans par avec sur pas au
        de la que el en y los del se las por un para con no una su al es lo', '\S+')) AS word)
), stops AS (
    SELECT n, count(*) AS n_stop_words
    FROM (SELECT n, unnest(words) AS word FROM split) SEMI JOIN stop_words USING (word)
    GROUP BY n
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_stop_words, 0) AS n_stop_words, len(lines) AS n_lines,
        len(list_filter(words, lambda w: regexp_matches(w, '\pL'))) AS n_letter_words,
        len(list_filter(lines, lambda l: regexp_matches(l, '^[\s\v]*[-*•‣◦][\s\v]'))) AS n_bullet_lines,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[\s\v]*$'))) AS n_ellipsis_lines
    FROM split LEFT JOIN repeats USING (n) LEFT JOIN stops USING (n)
), verdicts AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 20 * n_words THEN 'repeated_passages' END,
        CASE WHEN 100 * word_chars NOT BETWEEN 250 * n_words AND 1200 * n_words THEN 'odd_word_length' END,
        CASE WHEN 100 * n_symbols > 10 * n_words THEN 'many_symbols' END,
        CASE WHEN 100 * n_letter_words < 70 * n_words THEN 'few_letters' END,
        CASE WHEN 100 * n_stop_words < 3 * n_words AND n_words >= 30 THEN 'few_stop_words' END,
        CASE WHEN 100 * n_dup_lines > 50 * n_lines THEN 'repeated_lines' END,
        CASE WHEN 100 * n_bullet_lines > 90 * n_lines THEN 'mostly_bullets' END,
        CASE WHEN 100 * n_ellipsis_lines > 30 * n_lines THEN 'trailing_off' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM verdicts
