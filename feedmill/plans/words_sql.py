"""DuckDB reference queries for the word count plans."""

from feedmill.plans.common_sql import WORDS

WORD_COUNTS = f'SELECT word, count(*) AS "count" FROM {WORDS} GROUP BY word'

WORD_COUNT_LINES = f"SELECT word || ': ' || count(*) AS line FROM {WORDS} GROUP BY word"

TOP_WORDS_PER_FILE = f"""
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word)::INTEGER AS rank_no,
       word, n AS occurrences, count(*) OVER (PARTITION BY word) AS files_with_word,
       (n / sum(n) OVER (PARTITION BY file_name))
           / (sum(n) OVER (PARTITION BY word) / sum(n) OVER ()) AS lift
FROM (SELECT file_name, word, count(*) AS n FROM {WORDS} GROUP BY ALL)
QUALIFY rank_no <= 10
"""
