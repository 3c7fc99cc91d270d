"""DuckDB reference queries for the parts of the corpus plans that SQL can express."""

# This query does not cover pages that reach a blocked URL only through a link.
URL_RULE_VERDICTS = """
WITH rules(verdict, host, path) AS (
  VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
         ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
located AS (
  SELECT row_number() OVER () AS row_no, page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, l.host, l.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located l
LEFT JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""

BASE_TEXT_STATISTICS = r"""
WITH split AS (
  SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
         list_filter(string_split(body, chr(10)),
                     lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
  FROM documents),
placed AS (SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
  SELECT row_no, place, list(word) OVER (
    PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
  FROM placed),
repeated AS (
  SELECT row_no, place FROM windows WHERE len(passage) = 8
  QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1),
covered AS (
  SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY 1)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""

_FOLDED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
  SELECT row_number() OVER () AS row_no, doc_id, {_FOLDED_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_FOLDED_WORDS} AS words FROM benchmark),
windows AS (
  SELECT item, least(len(words), 13) AS size,
         unnest(list_transform(range(1, greatest(len(words) - 11, 2)),
                               lambda i: words[i:i + 12])) AS passage
  FROM items WHERE len(words) > 0),
placed AS (SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
ahead AS (
  SELECT row_no, place, list(word) OVER (
    PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS onward
  FROM placed),
passages AS (
  SELECT row_no, place, onward[:size] AS passage
  FROM ahead, (SELECT DISTINCT size FROM windows)),
hits AS (
  SELECT row_no, count(DISTINCT place + step) AS hit, count(DISTINCT item) AS item_count,
         string_agg(DISTINCT item, ',' ORDER BY item) AS listed
  FROM passages JOIN windows USING (passage) JOIN range(13) steps(step) ON step < size
  GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(item_count, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""
