-- uses: delivered_logs
SELECT *, events / sum(events) OVER (PARTITION BY delivery_date) AS share
FROM (
    SELECT delivery_date, (delivery_date - event_date)::INTEGER AS days_late, count(*) AS events
    FROM (
        SELECT
            try_strptime(regexp_extract(file_path, '^logs/(\d{4}/\d\d/\d\d)/', 1), '%Y/%m/%d')::DATE
                AS delivery_date,
            make_timestamp(if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL) * 1000)
                ::DATE AS event_date
        FROM delivered_logs
    )
    GROUP BY ALL
)
