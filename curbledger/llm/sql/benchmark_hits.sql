WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), phrases AS (
    SELECT item_id, words[start:start + 9] AS phrase
    FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE len(words) > 0
), stretches AS (
    SELECT doc_id, unnest(list_transform(
        generate_series(1, len(words) - size + 1),
        lambda start: {'start': start, 'phrase': words[start:start + size - 1]}), max_depth := 2)
    FROM docs, (SELECT DISTINCT len(phrase) AS size FROM phrases)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_ids
    FROM stretches JOIN phrases USING (phrase),
        unnest(range(start, start + len(phrase))) AS places(place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
