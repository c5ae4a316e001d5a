WITH lines AS (
    SELECT line_no,
        regexp_extract(line_text,
            '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d).*?Успешно обработан платеж YooKassa ([a-f0-9-]+).*?на (\d+(?:\.\d+)?)₽',
            ['clock', 'id', 'roubles']) AS payment,
        regexp_extract(line_text,
            '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d).*?Чек NaloGO создан для платежа ([a-f0-9-]+): [\pL\pN_]',
            ['clock', 'id']) AS receipt
    FROM text_lines WHERE file_kind = 'payments'
), payments AS (
    SELECT try_cast(payment.clock AS TIMESTAMP)::DATE AS payment_date,
        trunc(try_cast(payment.roubles AS DECIMAL(30, 12)) * 100) AS kopeks,
        payment.id NOT IN (SELECT receipt.id FROM lines WHERE try_cast(receipt.clock AS TIMESTAMP) IS NOT NULL)
            AS lacking
    FROM lines WHERE payment_date IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY payment.id)
)
SELECT payment_date, count(*) AS payments, count(*) FILTER (lacking) AS missing,
    sum(if(lacking, kopeks, 0))::BIGINT AS missing_kopeks
FROM payments GROUP BY ALL
