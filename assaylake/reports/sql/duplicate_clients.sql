-- DuckDB's levenshtein counts bytes, so it only narrows the pairs; the slices count code points.
WITH RECURSIVE named AS (
    SELECT client_id, country, trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS folded
    FROM crm_clients
    WHERE country <> '' AND length(folded) >= 5
), links AS (
    SELECT a.client_id AS a, b.client_id AS b
    FROM named a JOIN named b ON a.country = b.country AND a.client_id <> b.client_id
    WHERE CASE WHEN abs(length(a.folded) - length(b.folded)) > 1 THEN false
               WHEN levenshtein(a.folded, b.folded) > 4 THEN false
               ELSE list_bool_or([
                   a.folded[:i - 1] = b.folded[:i - 1]
                   AND (a.folded[i + 1:] IN (b.folded[i + 1:], b.folded[i:])
                        OR a.folded[i:] = b.folded[i + 1:])
                   FOR i IN range(1, length(a.folded) + 2)]) END
), reach(client_id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT client_id, b FROM reach JOIN links ON other = a
)
SELECT client_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY client_id
