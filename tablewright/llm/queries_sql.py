"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_OVERLAP = f"""
    WITH texts AS MATERIALIZED (
        SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '{_NORMALIZED_WORD_PATTERN}') AS words FROM documents
    ),
    items AS (SELECT item_id, regexp_extract_all({_LOWER_TEXT_SQL}, '{_NORMALIZED_WORD_PATTERN}') AS words FROM benchmark),
    windows AS MATERIALIZED (
        SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width,
            unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
        FROM items WHERE len(words) > 0
    ),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
            unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
        FROM texts, (SELECT DISTINCT width FROM windows)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
        FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (run))
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
    WITH lines AS MATERIALIZED (
        SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
        FROM (
            SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
            FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
        )
    ),
    spread AS (SELECT content, content <> '' AND count(DISTINCT [source]) >= 10 AS goes FROM lines GROUP BY content),
    cleaned AS (
        SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
            coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '') AS text
        FROM lines JOIN spread USING (content) GROUP BY doc_id
    )
    SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, cleaned.text
    FROM documents LEFT JOIN cleaned USING (doc_id)
"""

CLOSE_COPY_GROUPS = f"""
    WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '{_WORD_PATTERN}') AS words FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest([words[i:i + 2] FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM texts WHERE len(words) > 0
    ),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    links AS MATERIALIZED (
        SELECT x, y
        FROM (
            SELECT a.doc_id AS x, b.doc_id AS y, count(*) AS n
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
        )
        JOIN sizes a ON a.doc_id = x JOIN sizes b ON b.doc_id = y
        WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
    ),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, y FROM reach JOIN links ON reached = x
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
