WITH tokens AS (
    SELECT doc_id,
           -- CRC-32 of the id as text, one bit at a time.
           xor(list_reduce(
               [(ascii((doc_id::VARCHAR)[1 + i // 8]) >> (i % 8)) & 1 FOR i IN range(8 * length(doc_id::VARCHAR))],
               lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384),
               4294967295
           ), 4294967295) % 5 = 1 AS held_out,
           unnest(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) || ['']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id,
       held_out,
       count(*) AS n_tokens,
       count(c) AS n_known,
       n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
