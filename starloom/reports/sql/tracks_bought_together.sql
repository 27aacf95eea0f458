WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY trackid) AS baskets
    FROM (SELECT DISTINCT invoiceid, trackid FROM music_invoiceline)
    WHERE invoiceid IS NOT NULL AND trackid IS NOT NULL
),
pairs AS (
    SELECT a.trackid AS track_a, b.trackid AS track_b, count(*) AS baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM items a JOIN items b ON a.invoiceid = b.invoiceid AND a.trackid < b.trackid
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, baskets * (SELECT count(DISTINCT invoiceid) FROM items) / (baskets_a * baskets_b) AS lift
FROM pairs
