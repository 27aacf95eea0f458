-- Without productkey, whose order is open.
SELECT product_id, left(productname, 255) AS productname,
       CASE sourcesystemkey WHEN 'CHN' THEN group_id END AS genrekey,
       CASE sourcesystemkey WHEN 'CHN' THEN left(product_group, 255) END AS genrename,
       CASE sourcesystemkey WHEN 'NWD' THEN group_id END AS categorykey,
       CASE sourcesystemkey WHEN 'NWD' THEN left(product_group, 255) END AS categoryname,
       left(composer, 255) AS composer
FROM all_products
