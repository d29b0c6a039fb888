WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        item_id,
        unnest([
            array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))
        ]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size
    FROM shingles
    WHERE doc_id IS NULL
),
matches AS (
    SELECT doc_id, items.item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle)
    GROUP BY doc_id, items.item_id, size
    HAVING share >= 0.8
)
SELECT
    doc_id,
    count(share) > 0 AS contaminated,
    count(share) AS n_items,
    coalesce(max(share), 0) AS containment,
    arg_max(item_id, (share, item_id)) AS item_id
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
