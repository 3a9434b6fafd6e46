WITH tokenized AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM tokenized WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS first_word,
        unnest(list_transform(range(1, len(words) - n + 2),
            lambda i: array_to_string(words[i:i + n - 1], ' '))) AS passage
    FROM tokenized JOIN widths ON NOT is_item OR n = least(len(words), 10)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first_word, d.first_word + d.n)) AS word
    FROM stretches d JOIN stretches i USING (passage) WHERE i.is_item AND NOT d.is_item
), lengths AS (
    SELECT id, len(words) AS n_words FROM tokenized WHERE NOT is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM lengths LEFT JOIN hit_words USING (id) GROUP BY id, n_words
