-- uses: target_columns
SELECT * FROM target_columns
