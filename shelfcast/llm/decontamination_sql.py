"""Brute-force DuckDB SQL equivalent of ``queries.benchmark_overlap`` that compares every window."""


def _words(table: str, id_col: str) -> str:
    lowercased = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    words = rf"regexp_extract_all(coalesce({lowercased}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
    return f"SELECT {id_col}, {words} AS words FROM {table}"


BENCHMARK_OVERLAP_SQL = f"""
    WITH texts AS ({_words("documents", "doc_id")}),
    items AS (SELECT *, least(len(words), 10) AS size FROM ({_words("benchmark", "item_id")})),
    item_windows AS (
        SELECT item_id, size,
               unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS passage
        FROM items WHERE size > 0),
    text_windows AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
               unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS passage
        FROM texts, (SELECT DISTINCT size FROM item_windows)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM text_windows JOIN item_windows USING (passage))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           count(word) > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""
