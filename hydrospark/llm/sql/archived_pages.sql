WITH payloads AS (
    SELECT page_id,
           coalesce(html, '') AS payload,
           sha1(coalesce(html, '')) AS digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       -- Ten hexadecimal digits are eight of base 32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, 1 + 10 * (i // 8), 10))::BIGINT >> (35 - 5 * (i % 8))) & 31)
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id <> first_id THEN first_id END AS refers_to
FROM payloads
