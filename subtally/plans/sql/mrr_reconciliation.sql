WITH reported AS (
    SELECT
        report_month,
        platform,
        count(*) AS report_rows,
        sum(acquisitions + renewals + cancellations)::BIGINT AS report_events,
        coalesce(sum(mrr_eur), 0) AS report_mrr
    FROM {{monthly_report}}
    GROUP BY ALL
),
facts AS (
    SELECT
        report_month,
        platform,
        count(*) FILTER (
            event_type IN ('SUBSCRIPTION_STARTED', 'SUBSCRIPTION_RENEWED', 'SUBSCRIPTION_CANCELLED')
        ) AS fact_events,
        coalesce(sum(mrr_eur), 0) AS fact_mrr
    FROM {{event_facts}}
    WHERE rate IS NOT NULL
    GROUP BY ALL
)
SELECT
    reported.report_month,
    reported.platform,
    report_events,
    fact_events,
    report_mrr,
    fact_mrr,
    report_events = fact_events AND abs(report_mrr - fact_mrr) <= 0.01 * report_rows AS reconciled
FROM reported
LEFT JOIN facts
    ON facts.platform = reported.platform
    AND facts.report_month IS NOT DISTINCT FROM reported.report_month
