-- uses: source_txn
SELECT txn_id,
    CASE WHEN r.txn_id IS NULL THEN 'missing' WHEN s.txn_id IS NULL THEN 'extra' ELSE 'different' END AS finding,
    CASE WHEN finding = 'different' THEN concat_ws(',',
        CASE WHEN s.member_id IS DISTINCT FROM r.member_id THEN 'member_id' END,
        CASE WHEN s.shop_id IS DISTINCT FROM r.shop_id THEN 'shop_id' END,
        CASE WHEN s.status IS DISTINCT FROM r.status THEN 'status' END,
        CASE WHEN s.quantity IS DISTINCT FROM r.quantity THEN 'quantity' END,
        CASE WHEN s.amount IS DISTINCT FROM r.amount THEN 'amount' END,
        CASE WHEN s.create_time IS DISTINCT FROM r.create_time THEN 'create_time' END,
        CASE WHEN s.pay_time IS DISTINCT FROM r.pay_time THEN 'pay_time' END,
        CASE WHEN s.note IS DISTINCT FROM r.note THEN 'note' END)
    END AS differing_columns
FROM source_txn s FULL JOIN txn_replica r USING (txn_id)
WHERE differing_columns IS DISTINCT FROM ''
