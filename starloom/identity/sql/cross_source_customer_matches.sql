-- DuckDB's levenshtein counts bytes, so each pair's code points are first renamed to one byte each.
WITH firms AS (
    SELECT sourcesystemkey, customer_id, trim(postalcode, ' ') AS postalcode,
           string_split(lower(trim(company, ' ')), '') AS letters
    FROM all_customers c
    WHERE trim(c.postalcode, ' ') <> '' AND trim(company, ' ') <> ''
),
pairs AS (
    SELECT m.customer_id AS music_customer_id, g.customer_id AS goods_customer_id,
           m.letters AS one, g.letters AS other, list_distinct(m.letters || g.letters) AS alphabet
    FROM firms m JOIN firms g USING (postalcode)
    WHERE m.sourcesystemkey = 'CHN' AND g.sourcesystemkey = 'NWD'
)
SELECT music_customer_id, goods_customer_id,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN other], ''))::INT
           AS distance
FROM pairs
WHERE distance <= 2
