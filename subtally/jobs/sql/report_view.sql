-- The monthly report as a catalog view, which Spark can store only as SQL text. It follows
-- operators/report.py step by step, and the tests hold the two together.
WITH events AS (
    SELECT *,
        timestamp_seconds(86400L * unix_date(trunc(
            date_from_unix_date(int(floor(unix_seconds(event_timestamp) / 86400))), 'month'
        ))) AS report_month,
        if(event_type = 'SUBSCRIPTION_CANCELLED', 0D, amount) AS worth,
        if(renewal_period = 'yearly', 1BD, 12BD) AS times_a_year
    FROM {events}
), totals AS (
    SELECT report_month, platform, subscription_type, country_code AS country, currency,
        count_if(event_type = 'SUBSCRIPTION_STARTED') AS acquisitions,
        count_if(event_type = 'SUBSCRIPTION_RENEWED') AS renewals,
        count_if(event_type = 'SUBSCRIPTION_CANCELLED') AS cancellations,
        sum(cast(if(abs(worth) >= {exact_amounts}, 0, worth) AS {amount}) * times_a_year) AS annual,
        sum(if(abs(worth) < {exact_amounts}, 0, worth) * times_a_year) AS annual_rough
    FROM events
    GROUP BY report_month, platform, subscription_type, country_code, currency
), quotes AS (
    SELECT currency, rate_to_eur,
        timestamp_seconds(86400L * unix_date(trunc(
            date_from_unix_date(int(floor(unix_seconds(date) / 86400))), 'month'
        ))) AS report_month
    FROM {rates}
), rated AS (
    SELECT *, if(currency = 'EUR', 1D, rate_to_eur) AS rate
    FROM totals LEFT JOIN quotes USING (currency, report_month)
), converted AS (
    SELECT *, round(rate, 6) AS six_place_rate,
        if(abs(annual * round(rate, 6)) < {exact_products}, coalesce({products}), NULL) AS product
    FROM rated
    WHERE rate IS NOT NULL
), sums AS (
    SELECT report_month, platform, subscription_type, country,
        sum(acquisitions) AS acquisitions,
        sum(renewals) AS renewals,
        sum(cancellations) AS cancellations,
        coalesce(sum(product), 0) AS eur,
        sum((if(product IS NULL, annual, 0) + annual_rough) * six_place_rate) AS eur_rough
    FROM converted
    GROUP BY report_month, platform, subscription_type, country
)
SELECT report_month, platform, subscription_type, country, acquisitions, renewals, cancellations,
    coalesce(double(round(try_cast(eur AS {dividend}) / 12, 2)), double(eur) / 12) + eur_rough / 12
        AS mrr_eur
FROM sums
ORDER BY report_month NULLS LAST, platform NULLS LAST, country NULLS LAST, subscription_type NULLS LAST
