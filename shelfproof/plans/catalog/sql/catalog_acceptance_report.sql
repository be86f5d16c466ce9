-- uses: graded_versions, erp_clean, erp_corrections_register, altered_prices, price_typo_hypotheses
WITH
products AS (FROM graded_versions WHERE update_id IS NULL),
sound AS (FROM products WHERE tier <> 'block'),
planted AS (
    SELECT price / 1.2e0 / purchase_price AS multiple FROM altered_prices WHERE error_type NOT NULL
),
examined AS (FROM products SEMI JOIN examinable_products USING (product_id)),
criteria (criterion, measured, minimum, maximum) AS (
    SELECT 'products_not_delivered_once', count(*), NULL, 0
    FROM (FROM erp_products ANTI JOIN products USING (product_id))
    UNION ALL SELECT 'prices_not_positive', count(*), NULL, 0 FROM sound WHERE price <= 0
    UNION ALL SELECT 'negative_stocks', count(*), NULL, 0 FROM sound WHERE stock_quantity < 0
    UNION ALL SELECT 'inconsistent_statuses', count(*), NULL, 0
    FROM sound WHERE (stock_quantity = 0) <> (stock_status = 'outofstock')
    UNION ALL SELECT 'months_of_stock_beyond_limit', count(*), NULL, 0
    FROM sound WHERE mois_stock > 60
    UNION ALL SELECT 'markups_beyond_limit', count(*), NULL, 0
    FROM sound WHERE abs(taux_marque) > 100
    UNION ALL SELECT 'changes_not_in_register',
        coalesce(sum(corrections), 0) - (SELECT count(*) FROM erp_corrections_register), 0, 0
    FROM erp_clean
    UNION ALL SELECT 'coverage', count(sku) / nullif(count(*), 0), NULL, NULL FROM products
    UNION ALL SELECT 'price_rule_recall',
        count(*) FILTER (multiple <= 1.05e0 OR multiple > 3) / greatest(count(*), 1), 0.85e0, NULL
    FROM planted
    UNION ALL SELECT 'price_alerts', count(*), NULL, NULL FROM examined WHERE prix_suspect
    UNION ALL SELECT 'price_rule_false_alarm_rate',
        count(*) / greatest((SELECT count(*) FROM examined), 1), NULL, 3 / 714
    FROM examined ANTI JOIN price_typo_hypotheses USING (product_id)
    WHERE prix_suspect AND price NOT IN (0, purchase_price)
)
SELECT *,
    (measured BETWEEN coalesce(minimum, measured) AND coalesce(maximum, measured)) IS TRUE AS met
FROM criteria
