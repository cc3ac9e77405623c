"""DuckDB SQL that states the results of the corpus audits, where SQL can. The tests compare the two."""

_LOWER_ASCII_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWER_ASCII_TEXT}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER fifty AS content FROM placed
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50),
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
removed AS (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""
