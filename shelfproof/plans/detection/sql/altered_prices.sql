-- uses: examinable_products
WITH drawn AS (
    SELECT seed::INT AS seed, product_id, price AS true_price, purchase_price, total_sales,
        md5(seed || '-' || product_id) AS ticket,
        round_even(price * 100, 0)::BIGINT AS cents,
        printf('%03d', cents) AS digits,
        CASE WHEN row_number() OVER (PARTITION BY seed ORDER BY ticket)
                <= count(*) OVER (PARTITION BY seed) * 40 // 714
            THEN ['virgule_haut', 'virgule_bas', 'inversion', 'colonne_confondue'][
                ('0x' || ticket[32])::INT % 4 + 1
            ]
        END AS error_type
    FROM examinable_products, range(20) AS seeds (seed)
)
SELECT * EXCLUDE (ticket, cents, digits),
    CASE error_type
        WHEN 'virgule_haut' THEN cents * 10 / 100
        WHEN 'virgule_bas' THEN round_even(cents / 10, 0) / 100
        WHEN 'inversion' THEN (digits[2] || digits[1] || digits[3:])::BIGINT / 100
        WHEN 'colonne_confondue' THEN round_even(purchase_price * 100, 0) / 100
        ELSE true_price
    END AS price
FROM drawn
