WITH invoices AS (
    SELECT DISTINCT invoiceid,
           CASE WHEN NOT isnan(total) THEN total::VARCHAR END::DECIMAL(18, 4) AS recorded_total
    FROM music_invoice
),
totals AS (
    SELECT invoiceid, recorded_total, count(invoicelineid) AS line_count,
           coalesce(sum(totalamount), 0) AS line_total
    FROM invoices
    LEFT JOIN (SELECT DISTINCT * FROM all_lines WHERE sourcesystemkey = 'CHN')
           ON document_id = invoiceid
    GROUP BY ALL
)
SELECT *, recorded_total - line_total AS difference
FROM totals
WHERE recorded_total IS NULL OR abs(recorded_total - line_total) > 0.01
