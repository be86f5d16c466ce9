"""Build a validated catalog from the ERP extract, the link table and the shop export."""
