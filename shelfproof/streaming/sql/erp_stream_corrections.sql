-- uses: corrected_cells
SELECT update_id, champ, product_id, entered_at, avant, apres, statut_avant, statut_apres
FROM corrected_cells
WHERE update_id IS NOT NULL
