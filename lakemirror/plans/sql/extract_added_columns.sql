-- uses: additions
SELECT * EXCLUDE (place) FROM additions
