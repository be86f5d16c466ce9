-- uses: catalog_build
WITH
implausible AS (
    SELECT *, round_even(price * 100, 0)::BIGINT AS cents, printf('%03d', cents) AS digits
    FROM catalog_build WHERE purchase_price > 0 AND prix_suspect
),
proposals AS (
    SELECT product_id, unnest(['virgule_haut', 'virgule_bas', 'inversion']) AS error_type,
        price, purchase_price,
        unnest([
            round_even(cents / 10, 0), cents * 10, (digits[2] || digits[1] || digits[3:])::BIGINT
        ]) / 100 AS proposed_price
    FROM implausible
)
SELECT *, proposed_price / 1.2e0 / purchase_price AS proposed_coefficient
FROM proposals
WHERE proposed_coefficient > 1.05e0 AND proposed_coefficient <= 3
