-- uses: staging_cells
SELECT row_id, column_name, expected_type, cell_text FROM staging_cells WHERE failed
