-- uses: merged_txn
SELECT * FROM merged_txn
