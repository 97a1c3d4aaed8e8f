"""Queries stated a second time, as plain SQL for DuckDB over views named like the tables."""

BALANCED_SHARDS = r"""
WITH RECURSIVE remainders(byte, step, value) AS (
  SELECT range, 0, range FROM range(256)
  UNION ALL
  SELECT byte, step + 1, xor(value >> 1, (value & 1) * 3988292384) FROM remainders WHERE step < 8
), crc AS (
  SELECT list(value ORDER BY byte) AS entries FROM remainders WHERE step = 8
), encoded AS (
  SELECT doc_id, list_transform(regexp_extract_all(hex(coalesce(text, '')), '..'),
                                lambda digits: CAST('0x' || digits AS BIGINT)) AS bytes
  FROM documents
), sized AS (
  SELECT doc_id, len(bytes) + 16 AS size,
         xor(list_reduce(list_prepend(4294967295, bytes),
                         lambda state, byte: xor(entries[xor(state, byte) % 256 + 1], state >> 8)),
             4294967295) AS text_crc32
  FROM encoded, crc
), cut AS (
  SELECT *, CAST((2 * sum(size) OVER (ORDER BY doc_id, text_crc32 ROWS UNBOUNDED PRECEDING) - size)
                 * 40 // (2 * sum(size) OVER ()) AS INTEGER) AS shard
  FROM sized
)
SELECT doc_id, size, text_crc32, 'bytes' AS law, shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id, text_crc32) - 1 AS slot,
       CAST(NULL AS INTEGER) AS grown_shard
FROM cut
"""

_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEMPLATE.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH texts AS (
  SELECT doc_id, coalesce({_WORDS}, []) AS words FROM documents
), items AS (
  SELECT CAST(item_id AS VARCHAR) AS item, {_WORDS} AS words, least(len(words), 10) AS size
  FROM benchmark WHERE len(words) > 0
), windows AS (
  SELECT item, size, array_to_string(words[start:start + size - 1], ' ') AS phrase
  FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items)
), places AS (
  SELECT doc_id, start, list(word) OVER (
           PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
  FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
), phrases AS (
  SELECT doc_id, start, size, array_to_string(ahead[1:size], ' ') AS phrase
  FROM places, (SELECT DISTINCT size FROM windows)
), hits AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
  FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS place
        FROM phrases JOIN windows USING (size, phrase))
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

LINE_DEDUP_STATS = rf"""
WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
  SELECT *,
         regexp_replace({_LOWERCASE_TEMPLATE.format('line')}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key
  FROM lines
), judged AS (
  SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 5
            AND doc_id < max(doc_id) OVER (PARTITION BY key) AS dropped
  FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
         AS kept_sha256
FROM judged
GROUP BY doc_id
"""
