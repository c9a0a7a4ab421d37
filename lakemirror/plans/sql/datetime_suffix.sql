SELECT voucher_id,
    CASE WHEN lower(start_text) NOT IN ('', 'null') THEN start_text || if(start_text LIKE '%.0', '', '.0') END
        AS start_fixed,
    CASE WHEN lower(end_text) NOT IN ('', 'null') THEN end_text || if(end_text LIKE '%.0', '', '.0') END
        AS end_fixed
FROM vouchers
