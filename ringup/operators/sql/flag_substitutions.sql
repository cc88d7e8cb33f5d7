-- uses: export_lines
SELECT *, (fulfilment_type IN ('Substitution Item', 'Substitution Item - special request'))::INT AS substituted
FROM export_lines
