-- uses: cleaned_versions
SELECT update_id, entered_at, product_id, 'price' AS champ, 'prix négatif' AS anomalie,
    typed_price AS avant, price AS apres, NULL AS statut_avant, NULL AS statut_apres,
    'signe retiré, tenu pour une faute de frappe' AS traitement
FROM cleaned_versions WHERE typed_price < 0
UNION ALL
SELECT update_id, entered_at, product_id, 'stock_quantity', 'stock négatif',
    typed_quantity, 0, NULL, NULL, 'ramené à zéro, le plus petit stock possible'
FROM cleaned_versions WHERE typed_quantity < 0
UNION ALL
SELECT update_id, entered_at, product_id, 'stock_status', 'statut incohérent avec la quantité',
    NULL, NULL, typed_status, stock_status, 'remplacé par le statut que donne la quantité'
FROM cleaned_versions WHERE typed_status IS DISTINCT FROM stock_status
