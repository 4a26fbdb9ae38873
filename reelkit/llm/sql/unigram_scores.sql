-- The part of the language-model scores that needs no network: token counts and the add-one unigram log-probability.
WITH RECURSIVE crc (doc_id, digits, step, state) AS (
    -- CRC-32 of the id as text, one bit per step.
    SELECT doc_id, CAST(doc_id AS VARCHAR), 0, CAST(4294967295 AS BIGINT) FROM documents
    UNION ALL
    SELECT doc_id, digits, step + 1,
           xor(state >> 1, (xor(state, ascii(digits[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
    FROM crc
    WHERE step < 8 * length(digits)
),
folds AS (
    SELECT doc_id, xor(state, 4294967295) % 7 = 2 AS held_out FROM crc WHERE step = 8 * length(digits)
),
tokens AS (
    -- A space, which no word holds, stands for the end of a text.
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out,
       count(*) AS n_tokens,
       count(c) AS n_known,
       (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
