-- A number is whole if only zeros follow its decimal point once the exponent has moved it.
WITH cells AS (
    SELECT
        row_id,
        stock_status,
        unnest(range(5)) AS place,
        unnest(['product_id', 'onsale_web', 'price', 'stock_quantity', 'purchase_price'])
            AS column_name,
        unnest(['bigint', 'int', 'double', 'int', 'double']) AS expected_type,
        unnest([product_id, onsale_web, price, stock_quantity, purchase_price]) AS cell_text
    FROM erp_staging
),
split AS (
    SELECT *,
        trim(cell_text, ' ') AS cell,
        regexp_extract(
            cell, '^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$',
            ['sign', 'whole', 'decimals', 'exponent']
        ) AS parts
    FROM cells
),
moved AS (
    SELECT *,
        parts.whole || parts.decimals AS digits,
        least(greatest(len(parts.whole) + coalesce(try_cast(parts.exponent AS DOUBLE), 0), 0), 999)
            ::INT AS point,
        CASE WHEN trim(digits[point + 1:], '0') = ''
            THEN try_cast(parts.sign || '0' || rpad(digits, point, '0') AS BIGINT)
        END AS as_bigint
    FROM split
)
SELECT row_id, stock_status, place, column_name, expected_type, cell_text,
    CASE WHEN digits = '' THEN NULL
        WHEN expected_type = 'bigint' THEN as_bigint
        WHEN expected_type = 'int' THEN try_cast(as_bigint AS INT)
    END AS whole_number,
    CASE WHEN digits <> '' AND expected_type = 'double' AND isfinite(try_cast(cell AS DOUBLE))
        THEN try_cast(cell AS DOUBLE)
    END AS real_number,
    cell <> '' AND whole_number IS NULL AND real_number IS NULL AS failed
FROM moved
