"""DuckDB versions of the reports expressible in SQL, comparing full lines and word n-grams instead of their hashes."""

LINE_FREQUENCY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size,
           trim(regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]+', '0', 'g'), ' ')
               AS plain
    FROM (SELECT doc_id, host, md5(body) AS version, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE size > 0),
frequent AS (SELECT host, plain FROM lines GROUP BY host, plain HAVING count(DISTINCT version) > 5),
removed AS (
    SELECT doc_id, count(*) AS lost_lines, sum(size) AS lost_words FROM lines NATURAL JOIN frequent GROUP BY ALL),
doubled AS (SELECT doc_id, count(*) - count(DISTINCT line) AS doubles FROM lines GROUP BY ALL),
windows AS (
    SELECT doc_id, start
    FROM (SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
          FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts))
    WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, start + unnest(range(5)) AS place FROM windows) GROUP BY ALL),
signals AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(doubles, 0) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(lost_lines, 0) AS n_lines_removed, (n_words - coalesce(lost_words, 0))::BIGINT AS n_words_left
    FROM texts LEFT JOIN doubled USING (doc_id) LEFT JOIN repeats USING (doc_id) LEFT JOIN removed USING (doc_id))
SELECT * EXCLUDE (n_lines_removed, n_words_left),
       NOT base_failed AND n_words_left >= greatest(10, n_words / 4) AS kept, n_lines_removed, n_words_left
FROM signals"""
