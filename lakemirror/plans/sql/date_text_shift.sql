-- uses: voucher_times
SELECT voucher_id, texts[1] AS tomorrow_text, texts[2] AS yesterday_text, texts[3] AS days_before_text
FROM (
    SELECT voucher_id, fits['starts short']::DATE AS named,
        list_transform([named + 1, named - 1, coalesce(named, DATE '2024-01-15') - 7],
            lambda d: CASE WHEN year(d) BETWEEN 1 AND 9999 THEN strftime(d, '%Y%m%d') END) AS texts
    FROM voucher_times
)
