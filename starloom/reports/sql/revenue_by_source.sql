WITH shops (sourcesystemkey, source_system_name, description) AS (
    VALUES ('CHN', 'Music store', 'Digital Music Store'),
           ('NWD', 'Goods store', 'Physical Goods Store')
),
totals AS (
    SELECT shops.*, count(DISTINCT document_id) AS documents, count(document_id) AS fact_rows,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(totalamount), 0) AS amount
    FROM shops LEFT JOIN sales USING (sourcesystemkey)
    GROUP BY ALL
)
SELECT *, amount::DOUBLE / nullif(documents, 0) AS amount_per_document,
       amount::DOUBLE / nullif(sum(amount) OVER (), 0)::DOUBLE AS share
FROM totals
